"""Jobs that list the facet values available for a given caller and filter selection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.arguments import Caller, Dates, Selection
from claimloom.model import load_model
from claimloom.operators.calls import FACETS
from claimloom.operators.joins import union_or_empty
from claimloom.plans.facets import FacetRequest, facet_batch, filter_facets
from claimloom.plans.requests import saved_batches
from claimloom.sources.published import output_folder
from claimloom.sources.tables import read_table
from claimloom.vocabulary import ADMIN, TPA, UNDERWRITER


def filter_facets_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facet values available to an admin on active contracts, filtered by TPAs and an underwriter."""
    selection = Selection(tpas=["Quorvane", "Delmirrow"], underwriters=["Tavrenne"])
    return filter_facets(
        load_model(spark, data_dir), FacetRequest(Caller(ADMIN), "Active", selection)
    )


def filter_facets_tpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facet values available to a TPA on its lead-backed sections, for rows modified in a six-month range."""
    caller = Caller(TPA, ["Quorvane", "Delmirrow"])
    dates = Dates(modified_range=[date(2024, 1, 1), date(2024, 6, 30)])
    return filter_facets(load_model(spark, data_dir), FacetRequest(caller, dates=dates))


def filter_facets_underwriter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facet values available to an underwriter on its active following lines, over 12 reporting periods."""
    caller = Caller(UNDERWRITER, ["Tavrenne"], uw_option="Follow")
    dates = Dates(period_range=[date(2023, 7, 31), date(2024, 6, 30)])
    return filter_facets(
        load_model(spark, data_dir), FacetRequest(caller, "Active", dates=dates)
    )


def run_saved_facets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each valid saved facet request with its caller's permissions, and quarantine invalid requests."""
    model = load_model(spark, data_dir)
    quarantine = output_folder(spark, output_dir).subfolder("invalid_facets")
    batches = saved_batches(
        read_table(spark, data_dir, "saved_requests"), FACETS, quarantine
    )
    results = (facet_batch(model, batch) for batch in batches)
    return union_or_empty(
        spark, results, "request_id bigint, field string, field_name string"
    )
