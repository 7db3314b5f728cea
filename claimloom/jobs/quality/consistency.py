"""Consistency checks for stored keys, contract flags and paid amounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from claimloom.functions.keys import contract_key, section_key
from claimloom.functions.logic import any_of, is_true
from claimloom.model import load_model
from claimloom.operators.claims import CLAIM_KEY_COLUMNS, get_latest_monthly_reports
from claimloom.operators.joins import union_all
from claimloom.sources.tables import read_table
from claimloom.vocabulary import (
    MONEY_TOTAL,
    ROLES,
    STORED_CONTRACT_KEY,
    STORED_SECTION_KEY,
)

CONTRACT_FLAGS = ("bdx_status", "fcp_status", "billing_status")
PAID_MEASURES = ("indemnity", "fees")


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored keys that differ from keys recomputed from the row's codes, which makes the three reports disagree."""
    computed_keys = {
        "claims": {
            STORED_CONTRACT_KEY: contract_key(),
            STORED_SECTION_KEY: section_key(),
        },
        "contracts": {"umr_rc_sn": section_key("umr")},
        **{
            f"{role.lower()}_links": {STORED_SECTION_KEY: section_key("umr")}
            for role in ROLES
        },
    }

    def read_key_pairs(table: str, keys: dict[str, Column]) -> DataFrame:
        pairs = (
            struct(
                lit(name).alias("key_column"),
                col(name).alias("stored_key"),
                key.alias("computed_key"),
            )
            for name, key in keys.items()
        )
        return read_table(spark, data_dir, table).select(
            lit(table).alias("source_table"), inline(array(*pairs))
        )

    pairs = union_all(
        read_key_pairs(table, keys) for table, keys in computed_keys.items()
    )
    mismatches = pairs.where(~col("stored_key").eqNullSafe(col("computed_key")))
    return mismatches.groupBy(*pairs.columns).agg(count("*").alias("row_count"))


def contract_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract keys with conflicting flag values, which make their claims count as both active and inactive."""
    model = load_model(spark, data_dir)
    conflicts = {
        f"{flag}_conflicts": is_true(bool_or(flag) != bool_and(flag))
        for flag in CONTRACT_FLAGS
    }
    conflicting_keys = (
        model.contracts.where(isnotnull("umr_rc_cc_sn"))
        .groupBy(col("umr_rc_cc_sn").alias("contract_key"))
        .agg(
            count_distinct("id").alias("contract_ids"),
            *(flag.alias(name) for name, flag in conflicts.items()),
        )
        .where(any_of(map(col, conflicts)))
    )
    row_counts = model.claims.groupBy(
        col(STORED_CONTRACT_KEY).alias("contract_key")
    ).agg(count("*").alias("claim_rows"))
    return conflicting_keys.join(row_counts, "contract_key", "left").fillna(
        {"claim_rows": 0}
    )


def paid_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose 'previously paid' amounts don't match the previous month's cumulative paid amounts."""
    paid_columns = (
        f"{prefix}_{measure}"
        for prefix in ("previously_paid", "paid_this_month")
        for measure in PAID_MEASURES
    )
    monthly_reports = get_latest_monthly_reports(
        read_table(spark, data_dir, "claims"), *paid_columns
    )
    claim_window = Window.partitionBy(*CLAIM_KEY_COLUMNS).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(claim_window), 1) == col(
        "month_start"
    )

    def build_comparison(measure: str) -> Column:
        previously_paid = col(f"previously_paid_{measure}")
        expected = lag(previously_paid + col(f"paid_this_month_{measure}")).over(
            claim_window
        )
        return struct(
            lit(measure).alias("measure"),
            col("id"),
            expected.cast(MONEY_TOTAL).alias("expected"),
            previously_paid.cast(MONEY_TOTAL).alias("reported"),
        )

    return (
        monthly_reports.withColumn(
            "comparisons",
            when(is_consecutive, array(*map(build_comparison, PAID_MEASURES))),
        )
        .select(*CLAIM_KEY_COLUMNS, "month_start", inline("comparisons"))
        .withColumn("difference", (col("reported") - col("expected")).cast(MONEY_TOTAL))
        .where(col("difference") != 0)
    )
