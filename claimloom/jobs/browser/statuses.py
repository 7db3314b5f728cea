"""Contract reserve and claim status rollups across all principals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_distinct, when

from claimloom.model import load_model
from claimloom.operators.access import get_grants
from claimloom.operators.claims import (
    get_latest_reports,
    status_columns,
    select_status_flags,
    aggregate_status_flags,
)
from claimloom.operators.joins import join_lookup
from claimloom.plans.browse import status_digits
from claimloom.sources.tables import read_table
from claimloom.vocabulary import STORED_SECTION_KEY


def contract_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the reserved and open flags per contract key: true for no rows ('0'), some ('0,1') or all ('1')."""

    def roll_up_flag(flag: str) -> Column:
        return when(bool_and(flag), "1").when(bool_or(flag), "0,1").otherwise("0")

    grouped_flags = select_status_flags(read_table(spark, data_dir, "claims")).groupBy(
        "contract_key"
    )
    return grouped_flags.agg(
        roll_up_flag("reserved").alias("reserve_status"),
        roll_up_flag("open").alias("claim_status"),
    )


def principal_contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contracts visible to each principal in the browser, by active, reserve and claim status."""
    model = load_model(spark, data_dir)
    section_flags_df = aggregate_status_flags(
        select_status_flags(model.claims, STORED_SECTION_KEY), STORED_SECTION_KEY
    )
    visible_df = join_lookup(
        section_flags_df, get_grants(model), {"section_key": STORED_SECTION_KEY}
    )
    contract_counts_df = (
        model.contracts.dropna(subset=["bdx_status", "fcp_status"])
        .groupBy("umr_rc_cc_sn", "bdx_status")
        .agg(count_distinct("id").alias("contracts"))
    )
    return (
        join_lookup(
            aggregate_status_flags(visible_df, "party_role", "principal"),
            contract_counts_df,
            {"umr_rc_cc_sn": "contract_key"},
        )
        .withColumns(status_digits())
        .groupBy(
            "party_role", "principal", "bdx_status", "reserve_status", "claim_status"
        )
        .agg(F.sum("contracts").alias("total_records"))
    )


def stale_contract_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract keys that the browser shows as open or reserved only because of rows that have been superseded.

    The browser looks at every period, so these never turn up among the settled contracts although they may be closed.
    """
    claims_df = read_table(spark, data_dir, "claims")
    latest_df = get_latest_reports(claims_df, *status_columns())
    historical_df = aggregate_status_flags(
        select_status_flags(claims_df)
    ).withColumnsRenamed({"reserved": "ever_reserved", "open": "ever_open"})
    current_df = aggregate_status_flags(latest_df).withColumnsRenamed(
        {"reserved": "now_reserved", "open": "now_open"}
    )
    is_stale = (col("ever_reserved") != col("now_reserved")) | (
        col("ever_open") != col("now_open")
    )
    return historical_df.join(current_df, "contract_key").where(is_stale)
