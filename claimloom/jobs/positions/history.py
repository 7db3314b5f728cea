"""Reports that track claims and contracts month over month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
)

from claimloom.functions.keys import normalized_columns
from claimloom.functions.money import sum_amounts
from claimloom.functions.periods import month_start, month_range
from claimloom.functions.status import is_open
from claimloom.model import load_model
from claimloom.operators.claims import (
    CLAIM_KEY_COLUMNS,
    select_claim_reports,
    get_latest_monthly_reports,
)
from claimloom.operators.joins import join_lookup
from claimloom.sources.tables import read_table
from claimloom.vocabulary import PERIOD, UMR


def missing_bordereaux(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months for which an active contract has no listing, although its previous one still had open claims."""
    model = load_model(spark, data_dir)
    claims = model.claims.where(isnotnull(UMR) & isnotnull(PERIOD))
    claims_by_listing = claims.groupBy(
        col(UMR).alias("umr"), month_start().alias("month_start")
    )
    listings = claims_by_listing.agg(count_if(is_open()).alias("open_rows"))
    active_umrs = model.contracts.where("bdx_status").select("umr").distinct()
    missing_months = month_range(add_months("month_start", 1), col("superseded"))
    return (
        join_lookup(listings, active_umrs, ["umr"])
        .withColumn("superseded", _valid_to_month(claims, "umr"))
        .where(col("open_rows") > 0)
        .select(
            "umr",
            explode(missing_months).alias("missing_month"),
            "month_start",
            "open_rows",
        )
        .withColumnRenamed("month_start", "last_reported_month")
    )


def incurred_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claim counts and incurred amounts per year of account, risk code and currency.

    A claim's position is forward-filled until its next report. Positions with the same validity interval are
    aggregated before being exploded into months, which avoids generating a row for every claim in every month.
    """
    claims = read_table(spark, data_dir, "claims").where(isnotnull("total_incurred"))
    code_columns = "risk_code", "settlement_currency"
    cohort_columns = "year_of_account", *code_columns
    return (
        get_latest_monthly_reports(
            claims,
            "year_of_account",
            *normalized_columns(*code_columns),
            "total_incurred"
        )
        .withColumn(
            "superseded",
            _valid_to_month(select_claim_reports(claims), *CLAIM_KEY_COLUMNS),
        )
        .groupBy(*cohort_columns, "month_start", "superseded")
        .agg(
            count("*").alias("claim_count"),
            F.sum("total_incurred").alias("total_incurred"),
        )
        .withColumn(
            "month_start", explode(month_range(col("month_start"), col("superseded")))
        )
        .groupBy(*cohort_columns, "month_start")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            sum_amounts("total_incurred").alias("total_incurred"),
        )
    )


def _valid_to_month(claims: DataFrame, *key_columns: str) -> Column:
    """Return the key's next `month_start`, or the month after the last in `claims`. Needs one row per key and month."""
    end_month = claims.agg(add_months(month_start(F.max(PERIOD)), 1)).scalar()
    return coalesce(
        lead("month_start").over(
            Window.partitionBy(*key_columns).orderBy("month_start")
        ),
        end_month,
    )
