"""Streaming aggregations over integrity check results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from claimloom.functions.periods import month_start
from claimloom.functions.severity import severity_label, severity_level
from claimloom.operators.joins import join_lookup
from claimloom.sources.monthly_table import MonthlyTable, month_partition
from claimloom.sources.published import output_folder
from claimloom.sources.scratch import stage
from claimloom.sources.tables import read_table
from claimloom.streaming.runner import (
    run_available_now,
    read_stream,
    within_batch_range,
)
from claimloom.streaming.upsert_table import UpsertTable
from claimloom.vocabulary import PERIOD, UMR

LISTING_KEY_COLUMNS = ["umr", "month_start"]
SEVERITY_SCHEMA = "umr string, month_start date, severity string, result_count bigint, checked_rows bigint"
LEDGER_SCHEMA = "id bigint, umr string, month_start date, results bigint, level int"


def stream_bordereau_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the highest severity per monthly bordereau, to show which bordereaux can be released.

    An exact distinct count of checked rows requires per-row state, which is kept in a month-partitioned ledger with
    one entry per claims row. Each batch merges its results into the affected partitions without reading any others,
    then recomputes the aggregates for the affected bordereaux.
    """
    output_root = output_folder(spark, output_dir)
    table = UpsertTable(
        output_root.subfolder("bordereau_severity"),
        LISTING_KEY_COLUMNS,
        SEVERITY_SCHEMA,
    )
    ledger = MonthlyTable(
        output_root.subfolder("checked_rows"),
        LEDGER_SCHEMA,
        month_partition("month_start"),
    )
    claims = read_table(spark, data_dir, "claims").where(
        isnotnull(UMR) & isnotnull(PERIOD)
    )
    bordereau_rows = claims.select(
        "id", col(UMR).alias("umr"), month_start().alias("month_start")
    )

    def merge_and_aggregate(batch_df: DataFrame, batch_id: int) -> DataFrame:
        row_stats = batch_df.groupBy("id").agg(
            count("*").alias("results"), F.max(severity_level()).alias("level")
        )
        batch_entries = stage(
            bordereau_rows.where(within_batch_range(batch_df, "id")).join(
                row_stats, "id"
            )
        )
        months = ledger.parts_of(batch_entries)
        run_id = f"batch-{batch_id}"
        # A batch replayed after a restart may already have been merged into the ledger.
        if months and ledger.folder.latest(run_id) is None:
            grouped_entries = (
                ledger.read(months)
                .unionByName(batch_entries)
                .groupBy("id", *LISTING_KEY_COLUMNS)
            )
            ledger.replace_parts(
                grouped_entries.agg(
                    F.sum("results").alias("results"), F.max("level").alias("level")
                ),
                run_id,
            )

        affected_entries = join_lookup(
            ledger.read(months),
            batch_entries.select(*LISTING_KEY_COLUMNS).distinct(),
            LISTING_KEY_COLUMNS,
        )
        return affected_entries.groupBy(*LISTING_KEY_COLUMNS).agg(
            severity_label(F.max("level")).alias("severity"),
            F.sum("results").alias("result_count"),
            count("*").alias("checked_rows"),
        )

    stream = read_stream(spark, data_dir, "integrity_results").withColumnRenamed(
        "data_row_id", "id"
    )
    run_available_now(
        output_root, bordereau_severity=table.fed_by(stream, merge_and_aggregate)
    )
    return table.read()
