"""Streaming aggregations over billing transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from claimloom.functions.logic import all_of
from claimloom.functions.money import sum_amounts
from claimloom.functions.periods import month_start
from claimloom.operators.billing import get_anchor_month
from claimloom.sources.published import output_folder
from claimloom.sources.tables import read_table
from claimloom.streaming.runner import run_available_now, read_stream
from claimloom.streaming.upsert_table import UpsertTable
from claimloom.vocabulary import MONEY_TOTAL, PERIOD

MONTHLY_BILLING_SCHEMA = (
    f"umr string, month_start date, transactions bigint, amount {MONEY_TOTAL}"
)


def stream_billing_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain billing totals per UMR for the current, earlier and later months, and quarantine incomplete rows.

    The stream maintains monthly sums rather than the three totals. When new claims advance the current month, the next
    run recomputes the totals from those sums without reprocessing any transactions.
    """
    output_root = output_folder(spark, output_dir)
    monthly_table = UpsertTable(
        output_root.subfolder("monthly_billing"),
        ["umr", "month_start"],
        MONTHLY_BILLING_SCHEMA,
    )
    billing = read_stream(spark, data_dir, "billing")
    is_complete = all_of(map(isnotnull, ("umr", PERIOD, "amount")))
    monthly_sums = (
        billing.where(is_complete)
        .groupBy("umr", month_start().alias("month_start"))
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    quarantine_writer = (
        billing.where(~is_complete)
        .writeStream.format("parquet")
        .option("path", f"{output_root.root}/billing_set_aside")
    )
    run_available_now(
        output_root,
        monthly_billing=monthly_table.fed_by(monthly_sums),
        billing_set_aside=quarantine_writer,
    )

    anchor_month = get_anchor_month(read_table(spark, data_dir, "claims"))
    month = col("month_start")
    amount = col("amount")
    grouped_by_umr = monthly_table.read().groupBy("umr")
    totals = grouped_by_umr.agg(
        F.sum("transactions").alias("transactions"),
        sum_amounts(when(month == anchor_month, amount)).alias("current_month_sum"),
        sum_amounts(when(month < anchor_month, amount)).alias("previous_month_sum"),
        sum_amounts(when(month > anchor_month, amount)).alias("later_sum"),
    )
    return output_root.subfolder("billing_totals").replace(totals)
