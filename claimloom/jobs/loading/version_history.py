"""SCD Type 2 history of each claim's report for a period, including the versions that deduplication discards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from claimloom.jobs.loading.resubmissions import (
    BUSINESS_KEY,
    RECENCY_COLUMNS,
    has_complete_key,
)
from claimloom.sources.catalogue import CATALOGUE
from claimloom.sources.published import output_folder
from claimloom.sources.tables import read_table
from claimloom.vocabulary import UMR

VERSION_COLUMNS = (
    "version",
    "id",
    "valid_from",
    "valid_to",
    "is_current",
    "submissions",
    "changed_columns",
)


def claim_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each claim's report for a period, with its validity interval and changed columns."""
    claims = read_table(spark, data_dir, "claims")
    output_root = output_folder(spark, output_dir)
    output_root.subfolder("claim_versions_quarantine").replace(
        claims.where(~has_complete_key())
    )
    history = output_root.subfolder("claim_versions").replace(
        claim_versions(claims.where(has_complete_key()))
    )
    return history.select(
        *BUSINESS_KEY, *VERSION_COLUMNS, "total_incurred"
    ).withColumnRenamed(UMR, "umr")


def claim_versions(claims: DataFrame) -> DataFrame:
    """Return the `VERSION_COLUMNS` and catalogue columns of each row that differs from the previous row for its key.

    An unchanged resubmission only increments `submissions`, while reverting to earlier values creates a new version.
    Rows are shuffled and sorted once, because every window partitions by claim and period with the same ordering.
    """
    key_window = Window.partitionBy(*BUSINESS_KEY).orderBy(*RECENCY_COLUMNS)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_columns = [name for name in CATALOGUE if name not in BUSINESS_KEY]
    submissions = claims.select(
        *BUSINESS_KEY, *RECENCY_COLUMNS, struct(*tracked_columns).alias("sent")
    ).withColumns(
        {
            "before": lag("sent").over(key_window),
            "turn": row_number().over(key_window),
            "turns": count("*").over(unbounded_window),
        }
    )
    diff_sql = ", ".join(
        f"if(sent.{name} <=> before.{name}, NULL, '{name}')" for name in tracked_columns
    )
    is_first = col("turn") == 1
    next_version_start = lead("turn").over(key_window)
    versions = submissions.where(is_first | (col("sent") != col("before"))).withColumns(
        {
            "version": row_number().over(key_window),
            "valid_from": col("modified_on"),
            "valid_to": lead("modified_on").over(key_window),
            "is_current": next_version_start.isNull(),
            "submissions": coalesce(next_version_start, col("turns") + 1) - col("turn"),
            "changed_columns": when(is_first, array()).otherwise(
                expr(f"array_compact(array({diff_sql}))")
            ),
        }
    )
    return versions.select(*BUSINESS_KEY, *VERSION_COLUMNS, "sent.*")
