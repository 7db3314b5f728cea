"""Measure the claims and amounts lost when an export deduplicates rows on its selected columns."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from claimloom.functions.keys import normalize_code
from claimloom.functions.money import sum_amounts, null_to_zero
from claimloom.jobs.exports.standing import BY_UMR
from claimloom.model import Model, load_model
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.files import with_file_numbers
from claimloom.operators.parties import explode_party_names, with_party_names
from claimloom.plans.export import ExportRequest, get_labelled_claims
from claimloom.sources.parallelism import bounded_tasks
from claimloom.sources.scratch import stage
from claimloom.vocabulary import COVERHOLDER, PERIOD, TPA, UMR, UNDERWRITER

PAYMENT_COLUMNS = (
    "coverholder_name",
    "tpa_name",
    UMR,
    PERIOD,
    "settlement_currency",
    "claim_status",
    "paid_this_month_indemnity",
    "paid_this_month_fees",
)
MANIFEST_KEY = (
    PERIOD,
    "umr",
    "coverholder",
    "settlement_currency",
    "group_folder",
    "file_name",
)
ROW_COUNT_COLUMNS = ("claim_rows", "staged_rows")
# Each task buffers several copies of its rows, in a sort and in the subsequent aggregations.
TASK_WEIGHT = 8


def export_merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the claims and incurred amounts lost to deduplication in a payments export without claim references."""
    return build_export_manifest(
        load_model(spark, data_dir), replace(BY_UMR, columns=PAYMENT_COLUMNS)
    ).drop("group_folder")


def build_export_manifest(model: Model, request: ExportRequest) -> DataFrame:
    """Build an export manifest with one entry per file, period, UMR, resolved coverholder and currency.

    `claim_rows` counts the selected source rows, `staged_rows` counts each once per TPA/underwriter pair, and
    `exported_rows` is the count after deduplication. When distinct claims collapse into one exported row, the one with
    the highest incurred amount counts as retained; the others contribute to `hidden_claims` and `hidden_incurred`.
    """
    requests = Batch.of(request)
    with bounded_tasks(model.claims, TASK_WEIGHT):
        manifest = with_file_numbers(
            stage(_build_manifest_entries(model, requests, request)), requests
        )
    return manifest.select(
        *MANIFEST_KEY,
        "file_number",
        *ROW_COUNT_COLUMNS,
        "exported_rows",
        "hidden_claims",
        "hidden_incurred",
    )


def _build_manifest_entries(
    model: Model, requests: Batch[ExportRequest], request: ExportRequest
) -> DataFrame:
    """Aggregate the exported rows into manifest entries, without file numbers."""
    entry_key = (REQUEST_ID, *MANIFEST_KEY)
    count_aggs = [F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]
    latest_incurred = when(
        isnotnull("claim"), max_by("incurred", struct("modified_on", "id"))
    )
    return (
        _select_exported_rows(model, requests, request)
        .groupBy(*entry_key, "exported", "claim")
        .agg(
            count_distinct("id").alias("claim_rows"),
            F.sum("pairs").alias("staged_rows"),
            latest_incurred.alias("worth"),
        )
        .groupBy(*entry_key, "exported")
        .agg(
            *count_aggs,
            count("worth").alias("claims"),
            (F.sum("worth") - F.max("worth")).alias("hidden"),
        )
        .groupBy(*entry_key)
        .agg(
            *count_aggs,
            count("*").alias("exported_rows"),
            F.sum(greatest(col("claims") - 1, lit(0))).alias("hidden_claims"),
            sum_amounts("hidden").alias("hidden_incurred"),
        )
    )


def _select_exported_rows(
    model: Model, requests: Batch[ExportRequest], request: ExportRequest
) -> DataFrame:
    """Return one row per claims row and manifest entry, with its output values in the `exported` struct."""
    claims = get_labelled_claims(model, requests).where(isnotnull(PERIOD))
    pair_count = lit(1)
    if COVERHOLDER not in request.mode.roles:
        claims = explode_party_names(claims, model, COVERHOLDER)
    for role in sorted({TPA, UNDERWRITER} - request.mode.roles):
        claims = with_party_names(claims, model, role)
        pair_count *= coalesce(array_size(role.lower()), lit(1))
    has_claim_key = isnotnull(UMR) & isnotnull("claim_reference")
    return claims.select(
        REQUEST_ID,
        PERIOD,
        col(UMR).alias("umr"),
        "coverholder",
        normalize_code("settlement_currency").alias("settlement_currency"),
        "group_folder",
        "file_name",
        struct(*request.columns, "bdx_key").alias("exported"),
        when(has_claim_key, col("claim_reference")).alias("claim"),
        "id",
        "modified_on",
        null_to_zero("total_incurred").alias("incurred"),
        pair_count.alias("pairs"),
    )
