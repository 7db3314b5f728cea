"""Jobs that deliver exports as files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from claimloom.functions.money import null_to_zero
from claimloom.jobs.exports.standing import BY_UMR, export_by_catastrophe
from claimloom.model import load_model
from claimloom.operators.claims import arrived_since
from claimloom.operators.files import FILE_LABELS
from claimloom.plans.export import run_export
from claimloom.plans.refresh import refresh_export
from claimloom.sources.delivery import read_export_files, write_export_files
from claimloom.sources.export_store import StoredExport
from claimloom.sources.published import output_folder


def write_export_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catastrophe export as CSV files, then read them back and return control totals for verification."""
    base_folder = output_folder(spark, output_dir)
    export_df = export_by_catastrophe(spark, data_dir, base_folder.root)
    delivery_path = write_export_files(
        export_df, base_folder.subfolder("catastrophe_files")
    )
    return compute_control_totals(
        read_export_files(spark, delivery_path, export_df.schema)
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-file control totals so recipients can verify that no rows, amounts or notes were lost."""
    return df.groupBy(*FILE_LABELS, "file_number").agg(
        count("*").alias("row_count"),
        F.sum("total_incurred").alias("total_incurred"),
        null_to_zero(F.sum(length("notes"))).alias("notes_length"),
    )


def refresh_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivered_on: date = date(2025, 2, 1),
) -> DataFrame:
    """Refresh the export by UMR with rows that arrived since delivery, and list the files to resend."""
    model = load_model(spark, data_dir)
    base_folder = output_folder(spark, output_dir)
    target = StoredExport(base_folder, "by_umr_refreshed")
    baseline_run_id = f"before-{delivered_on}"
    if target.resume(baseline_run_id) is None:
        run_export(
            model.with_claims(model.claims.where(~arrived_since(delivered_on))),
            BY_UMR,
            target,
            baseline_run_id,
        )
    return refresh_export(
        model, BY_UMR, target, base_folder.subfolder("resent"), f"since-{delivered_on}"
    )
