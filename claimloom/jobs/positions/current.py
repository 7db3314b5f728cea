"""Reports on each claim's latest row, rather than its whole history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    percentile_approx,
)

from claimloom.functions.keys import (
    MISSING_CODE,
    normalize_code,
    normalized_columns,
    section_key,
)
from claimloom.functions.logic import is_true
from claimloom.functions.money import sum_amounts, null_to_zero
from claimloom.functions.status import is_open
from claimloom.model import load_model
from claimloom.operators.access import filter_granting_links
from claimloom.operators.claims import get_latest_reports, status_columns
from claimloom.operators.joins import join_lookup
from claimloom.operators.ranking import top_per_group
from claimloom.sources.tables import read_table
from claimloom.vocabulary import PERIOD, UNDERWRITER

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of claims divided by this value.
QUANTILE_ACCURACY = 10_000


def contract_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contract's current position: its total, open and reserved claim counts, and their amounts."""
    latest_reports = get_latest_reports(
        read_table(spark, data_dir, "claims"),
        *status_columns(),
        (null_to_zero("reserve_indemnity") + null_to_zero("reserve_fees")).alias(
            "outstanding"
        ),
        "total_incurred",
    )
    return latest_reports.groupBy("contract_key").agg(
        count("*").alias("claim_count"),
        count_if("open").alias("open_claims"),
        count_if("reserved").alias("reserved_claims"),
        sum_amounts("outstanding").alias("outstanding"),
        sum_amounts("total_incurred").alias("total_incurred"),
        F.max(PERIOD).alias("latest_period"),
    )


def largest_open_claims(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """List the top `size` open claims by total incurred for each UMR and currency."""
    columns = (
        *normalized_columns("settlement_currency"),
        is_open().alias("open"),
        "total_incurred",
    )
    latest_reports = get_latest_reports(read_table(spark, data_dir, "claims"), *columns)
    open_claims = latest_reports.where(col("open") & isnotnull("total_incurred"))
    group_columns = "umr", "settlement_currency"
    top_claims = top_per_group(
        open_claims,
        group_columns,
        [desc("total_incurred"), asc("claim_reference")],
        size,
    )
    return top_claims.select(
        *group_columns, "position", "claim_reference", PERIOD, "total_incurred"
    )


def catastrophe_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each underwriter's current claims by catastrophe and currency, split into lead and non-lead lines.

    Links don't record participation shares, so every underwriter on a section is assigned a claim's full amount.
    """
    model = load_model(spark, data_dir)
    latest_reports = get_latest_reports(
        model.claims,
        section_key().alias("section_key"),
        normalize_code("lloyds_cat_code").alias("cat_code"),
        *normalized_columns("settlement_currency"),
        "total_incurred",
    )
    section_totals = (
        latest_reports.where(col("cat_code") != MISSING_CODE)
        .groupBy("section_key", "cat_code", "settlement_currency")
        .agg(
            count("*").alias("claim_count"),
            F.sum("total_incurred").alias("total_incurred"),
        )
    )
    section_underwriters = (
        filter_granting_links(model.links.where(col("party_role") == UNDERWRITER))
        .groupBy("section_key", col("principal").alias("underwriter"))
        .agg(bool_or(is_true("is_lead")).alias("is_lead"))
    )
    return (
        join_lookup(section_totals, section_underwriters, ["section_key"])
        .groupBy("underwriter", "is_lead", "cat_code", "settlement_currency")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            sum_amounts("total_incurred").alias("total_incurred"),
        )
    )


def approx_incurred_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of claim size per risk code and currency, for setting referral limits."""
    group_columns = "risk_code", "settlement_currency"
    latest_reports = get_latest_reports(
        read_table(spark, data_dir, "claims"),
        *normalized_columns(*group_columns),
        "total_incurred",
    )
    quantiles = percentile_approx(
        "total_incurred", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        latest_reports.where(isnotnull("total_incurred"))
        .groupBy(*group_columns)
        .agg(count("*").alias("claim_count"), *quantile_columns)
    )
