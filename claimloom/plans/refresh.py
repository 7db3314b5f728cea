"""Refresh a delivered export and redeliver only the files whose rows have changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, lit, when

from claimloom.model import Model
from claimloom.operators.batch import Batch
from claimloom.operators.billing import BILLING_SUMS
from claimloom.operators.joins import join_lookup
from claimloom.plans.export import ExportRequest, export_rows, estimate_export_weight
from claimloom.sources.delivery import write_export_files
from claimloom.sources.export_store import StoredExport
from claimloom.sources.parallelism import bounded_tasks
from claimloom.sources.published import PublishedFolder
from claimloom.sources.scratch import staging_scope

FILE_KEY_COLUMNS = ("period_folder", "file_name")


def refresh_export(
    model: Model,
    request: ExportRequest,
    target: StoredExport,
    outbox: PublishedFolder,
    run_id: str,
) -> DataFrame:
    """Rebuild a stored export, write changed files to `<outbox>/files` and return the `find_changed_files` result.

    The table switches to the new rows only after delivery succeeds, so retrying an interrupted run compares the same
    two exports. Rerunning a completed `run_id` returns its original change list.
    """
    changes_folder = outbox.subfolder("changes")

    def deliver_changed_files(rebuilt_df: DataFrame) -> None:
        changes_df = changes_folder.replace(
            find_changed_files(target.folder.read(), rebuilt_df), run_id
        )
        file_key = array(*FILE_KEY_COLUMNS)
        changed_keys_df = changes_df.select(file_key.alias("file"))
        delivery_df = join_lookup(
            rebuilt_df,
            changed_keys_df,
            {"file": file_key},
            "left_semi",
            skewed_like=rebuilt_df,
        )
        write_export_files(delivery_df, outbox.subfolder("files"), run_id=run_id)

    if target.resume(run_id) is None:
        # Double the weight because the comparison processes rows from both exports.
        with staging_scope(), bounded_tasks(
            model.claims, 2 * estimate_export_weight(Batch.of(request))
        ):
            target.replace(
                export_rows(model, request), run_id, before_switch=deliver_changed_files
            )
    return outbox.spark.read.parquet(changes_folder.latest(run_id))


def find_changed_files(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the files that were 'added', 'changed' or 'removed' between two exports with the same columns.

    File numbers and billing sums are not compared because changes elsewhere in the export can affect them.
    """
    compare_cols = [
        name for name in new_df.columns if name not in ("file_number", *BILLING_SUMS)
    ]
    is_later = col("is_later")
    old_count = col("rows_before")
    new_count = col("rows_after")
    combined_df = old_df.withColumn("is_later", lit(False)).unionByName(
        new_df.withColumn("is_later", lit(True))
    )
    row_counts_df = combined_df.groupBy(*compare_cols).agg(
        count_if(~is_later).alias("rows_before"),
        count_if(is_later).alias("rows_after"),
        F.max(when(is_later, col("file_number"))).alias("file_number"),
    )
    diff_df = row_counts_df.groupBy(*FILE_KEY_COLUMNS).agg(
        bool_or(old_count != new_count).alias("differs"),
        F.sum(old_count).alias("rows_before"),
        F.sum(new_count).alias("rows_after"),
        F.max("file_number").alias("file_number"),
    )
    change = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return diff_df.where("differs").select(
        *FILE_KEY_COLUMNS, change.alias("change"), old_count, new_count, "file_number"
    )
