"""Jobs that run contract browser queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.arguments import Caller
from claimloom.model import Model, load_model
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.calls import BROWSE
from claimloom.operators.joins import union_or_empty
from claimloom.plans.browse import (
    BrowseRequest,
    all_pages,
    browse_batch,
    browse_contracts,
)
from claimloom.plans.requests import saved_batches
from claimloom.sources.published import output_folder
from claimloom.sources.tables import read_table
from claimloom.vocabulary import ADMIN, TPA

SAVED_PAGE_SCHEMA = (
    "request_id bigint, position bigint, total_records bigint, contract_id bigint, umr_rc_cc_sn string, "
    "reserve_status string, claim_status string"
)


def browse_open_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of a TPA's active contracts with both reserves and open claims, sorted by UMR."""
    request = BrowseRequest(
        Caller(TPA, ["Quorvane"]),
        "Active",
        reserve="True",
        claim_status="True",
        sort="umr",
    )
    return browse_contracts(load_model(spark, data_dir), request).rows


def browse_contract_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of contracts with 'gl' in their UMR or codes, most recently modified first."""
    request = BrowseRequest(
        Caller(ADMIN), search="gl", sort="modified_on desc", page=2, page_size=10
    )
    return browse_contracts(load_model(spark, data_dir), request).rows


def browse_settled_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of contracts that never had a reserve or an open claim and could be closed, oldest first."""
    request = BrowseRequest(
        Caller(ADMIN),
        reserve="False",
        claim_status="False",
        sort="created_on",
        page_size=50,
    )
    return all_pages(load_model(spark, data_dir), request)


def run_saved_browses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each valid saved contract search with its caller's permissions, and quarantine invalid requests."""
    model = load_model(spark, data_dir)
    quarantine = output_folder(spark, output_dir).subfolder("invalid_browses")
    batches = saved_batches(
        read_table(spark, data_dir, "saved_requests"), BROWSE, quarantine
    )
    return union_or_empty(
        spark,
        (_get_pages_with_totals(model, batch) for batch in batches),
        SAVED_PAGE_SCHEMA,
    )


def _get_pages_with_totals(model: Model, requests: Batch[BrowseRequest]) -> DataFrame:
    """Return each request's page. An empty page yields one placeholder row with only the request ID and total count."""
    results_df, totals = browse_batch(model, requests)
    contract_columns = (
        col("id").alias("contract_id"),
        "umr_rc_cc_sn",
        "reserve_status",
        "claim_status",
    )
    pages_df = results_df.select(
        REQUEST_ID, "position", "total_records", *contract_columns
    )
    page_starts = requests.choose(lambda request: lit(request.page_bounds[0]))
    empty_pages_df = (
        requests.fan_out(results_df.sparkSession.range(1, numPartitions=1))
        .select(REQUEST_ID, totals.choose(lit).alias("total_records"))
        .where(col("total_records") < page_starts)
    )
    return pages_df.unionByName(empty_pages_df, allowMissingColumns=True)
