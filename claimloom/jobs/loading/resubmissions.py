"""Upsert resubmissions and corrections into the deduplicated claims table, which has one row per claim and period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from claimloom.functions.logic import all_of
from claimloom.operators.claims import arrived_since
from claimloom.operators.joins import join_lookup, anti_join_sparse
from claimloom.sources.monthly_table import MonthlyTable, month_partition
from claimloom.sources.parallelism import (
    FULL_ROW_WEIGHT,
    bounded_tasks,
    ensure_min_parallelism,
)
from claimloom.sources.published import PublishedFolder, output_folder
from claimloom.sources.scratch import stage, staging_scope
from claimloom.sources.tables import read_table, table_schema
from claimloom.vocabulary import PERIOD, UMR

BUSINESS_KEY = (UMR, "claim_reference", PERIOD)
# The current row for a key is the one that sorts last by these columns.
RECENCY_COLUMNS = ("modified_on", "id")

# The table has one partition per month, plus this one for rows with an incomplete key.
QUARANTINE = "quarantine"


def merge_claim_resubmissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2024, 7, 1),
) -> DataFrame:
    """Upsert rows changed since a date into the deduplicated claims table, backfilling earlier rows if it is new."""
    claims = read_table(spark, data_dir, "claims")
    table = ClaimsTable(
        output_folder(spark, output_dir).subfolder("deduplicated_claims")
    )
    if table.folder.latest() is None:
        table.merge(claims.where(~arrived_since(since)))
    table.merge(claims.where(arrived_since(since)))
    position_columns = (
        "id",
        "modified_on",
        "claim_status",
        "reserve_indemnity",
        "total_incurred",
    )
    return (
        table.read()
        .select(*BUSINESS_KEY, *position_columns)
        .withColumnRenamed(UMR, "umr")
    )


class ClaimsTable:
    """The latest row for each `BUSINESS_KEY`, with all claims columns, backed by a `MonthlyTable`.

    Use `model.with_claims(table.read())` to run reports on it.
    """

    def __init__(self, folder: PublishedFolder):
        self.folder = folder
        partition = when(has_complete_key(), month_partition(PERIOD)).otherwise(
            QUARANTINE
        )
        self.months = MonthlyTable(folder, table_schema("claims"), partition)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new keys and replacing superseded rows. Only changed partitions are rewritten.

        The batch may contain multiple rows per key, but its ids must be unique, as in any claims table.
        """
        table = self.months
        existing = table.read(table.parts_of(batch))
        with staging_scope(), bounded_tasks(
            existing.select("id").union(batch.select("id")), FULL_ROW_WEIGHT
        ):
            superseded = stage(_find_superseded_rows(existing, batch))
            upserts = _drop_superseded_rows(
                ensure_min_parallelism(batch, "id"), superseded.where(~col("is_stored"))
            )
            if changed_partitions := table.parts_of(upserts):
                table.replace_parts(
                    _drop_superseded_rows(
                        table.read(changed_partitions), superseded.where("is_stored")
                    ).unionByName(upserts)
                )

    def read(self) -> DataFrame:
        """Return the current rows, excluding quarantined ones."""
        return self.months.read(self.months.parts().keys() - {QUARANTINE})

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null in their business key."""
        return self.months.read({QUARANTINE})


def get_latest_claims(claims: DataFrame) -> DataFrame:
    """Return the latest row for each complete business key, as `ClaimsTable` would, without writing a table."""
    valid_claims = claims.where(has_complete_key())
    with bounded_tasks(claims, FULL_ROW_WEIGHT):
        return _drop_superseded_rows(
            valid_claims,
            stage(_find_superseded_rows(valid_claims.limit(0), valid_claims)),
        )


def has_complete_key() -> Column:
    """Return whether every `BUSINESS_KEY` column is non-null."""
    return all_of(map(isnotnull, BUSINESS_KEY))


def _drop_superseded_rows(df: DataFrame, superseded: DataFrame) -> DataFrame:
    return anti_join_sparse(df, superseded, {"row": struct(*RECENCY_COLUMNS)})


def _find_superseded_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return `row` (the `RECENCY_COLUMNS`) and `is_stored` for each superseded row. Ties keep the existing row.

    Only keys are compared, and few rows are superseded. The wide rows are therefore never sorted by key, and aren't
    shuffled as long as the superseded set is small enough to broadcast.
    """
    # Add the id to incomplete keys so that quarantined rows are only deduplicated against their own copies.
    dedup_key = struct(
        *BUSINESS_KEY, when(~has_complete_key(), col("id")).alias("quarantined_id")
    )
    sort_key = struct(struct(*RECENCY_COLUMNS).alias("row"), "is_stored")
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        batch.withColumn("is_stored", lit(False))
    )
    row_keys = combined.select(dedup_key.alias("key"), sort_key.alias("rank"))
    key_stats = row_keys.groupBy("key").agg(
        F.max("rank").alias("best"), count("*").alias("rivals")
    )
    duplicates = join_lookup(row_keys, key_stats.where(col("rivals") > 1), ["key"])
    return duplicates.where(col("rank") < col("best")).select("rank.*")
