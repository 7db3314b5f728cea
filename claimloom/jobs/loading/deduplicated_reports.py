"""End-to-end pipeline from the source tables to all three reports, via a stored model with deduplicated claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
)

from claimloom.arguments import Caller
from claimloom.functions.money import sum_amounts, null_to_zero
from claimloom.jobs.exports.standing import BY_UMR
from claimloom.jobs.loading.reporting_model import open_model, store_model
from claimloom.jobs.loading.resubmissions import get_latest_claims, has_complete_key
from claimloom.model import load_model
from claimloom.operators.billing import BILLING_SUMS
from claimloom.plans.browse import BrowseRequest, all_pages
from claimloom.plans.export import run_export
from claimloom.plans.facets import FacetRequest, filter_facets
from claimloom.sources.export_store import StoredExport
from claimloom.sources.published import output_folder
from claimloom.sources.scratch import staging_scope
from claimloom.vocabulary import ADMIN, UMR, UMR_FIELD


def reports_from_deduplicated_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the model with deduplicated claims, then build and reconcile its export, filter facets and browse pages."""
    source_model = load_model(spark, data_dir, verify=True)
    output_root = output_folder(spark, output_dir)
    model_folder = output_root.subfolder("deduplicated_model")
    admin = Caller(ADMIN)
    with staging_scope():
        output_root.subfolder("deduplicated_model_quarantine").replace(
            source_model.claims.where(~has_complete_key())
        )
        store_model(
            source_model.with_claims(get_latest_claims(source_model.claims)),
            model_folder,
        )
        model = open_model(model_folder)
        exported = run_export(
            model, BY_UMR, StoredExport(output_root, "by_umr_deduplicated")
        )
        facets = output_root.subfolder("deduplicated_filters").replace(
            filter_facets(model, FacetRequest(admin))
        )
        pages = output_root.subfolder("deduplicated_pages").replace(
            all_pages(model, BrowseRequest(admin))
        )
    return reconcile_reports(exported, facets, pages)


def reconcile_reports(
    exported: DataFrame, facets: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compare the by-UMR export, filter facets and browse pages, with one row for each UMR found in any of them."""
    facet_umrs = facets.where(col("field") == UMR_FIELD).select(
        col("field_name").alias("umr"), col("field")
    )
    browse_summary = pages.groupBy("umr").agg(
        count("*").alias("contract_count"),
        count_if(col("reserve_status") == "1").alias("reserved_contracts"),
        count_if(col("claim_status") == "1").alias("open_contracts"),
    )
    export_summary = exported.groupBy(col(UMR).alias("umr")).agg(
        count("*").alias("export_rows"),
        count_distinct(struct("period_folder", "file_name")).alias("file_count"),
        sum_amounts("paid_this_month_indemnity").alias("paid_indemnity"),
        *(F.max(name).alias(name) for name in BILLING_SUMS),
    )
    joined = (
        facet_umrs.join(browse_summary, "umr", "full")
        .join(export_summary, "umr", "full")
        .where(isnotnull("umr"))
    )
    count_columns = (
        "contract_count",
        "reserved_contracts",
        "open_contracts",
        "export_rows",
        "file_count",
    )
    metric_columns = (
        *(null_to_zero(name).alias(name) for name in count_columns),
        "paid_indemnity",
        *BILLING_SUMS,
    )
    return joined.select("umr", isnotnull("field").alias("offered"), *metric_columns)
