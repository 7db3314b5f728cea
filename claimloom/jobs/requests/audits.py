"""Request log audits for selections that exceed the caller's access or match no data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    lower,
    sort_array,
)

from claimloom.functions.logic import is_true
from claimloom.functions.money import null_to_zero
from claimloom.functions.text import fold
from claimloom.model import load_model
from claimloom.operators.access import filter_granting_links
from claimloom.operators.calls import EXPORT, party_parameter, selection_values
from claimloom.operators.joins import join_lookup
from claimloom.sources.request_log import read_request_log
from claimloom.sources.scratch import stage
from claimloom.vocabulary import UMR_FIELD


def request_access_overreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports where the caller selected another party with the same role, and count the exposed sections."""
    model = load_model(spark, data_dir)
    selections = selection_values(
        read_request_log(spark, data_dir), "request_id", "report", "role", "role_value"
    )
    selected_name = col("selected_name")
    own_name = col("own_name")
    cross_party = (
        selections.where(
            (col("report") == EXPORT)
            & (col("parameter_name") == party_parameter("role"))
        )
        .where(~col("is_default"))
        .select(
            "request_id",
            lower("item").alias("selected_name"),
            col("role").alias("party_role"),
            fold("role_value").alias("own_name"),
        )
        .where((selected_name != "") & ~selected_name.eqNullSafe(own_name))
        .distinct()
    )
    # Callers can send any name as their own. Names that aren't principals own no sections, so they all map to null.
    principals = model.directory.select(
        "party_role", fold("parent_name").alias("own_name")
    ).distinct()
    joined = join_lookup(
        cross_party,
        principals.withColumn("principal", own_name),
        ["party_role", "own_name"],
        "left",
    )
    staged_selections = stage(
        joined.withColumn("own_name", col("principal")).drop("principal")
    )

    # Group sections by their set of principals and deduplicate the lookup keys, so exposure is computed once per key.
    section_counts = (
        filter_granting_links(model.links)
        .groupBy("party_role", "section_key")
        .agg(sort_array(collect_set("principal")).alias("principals"))
        .groupBy("party_role", "principals")
        .count()
        .withColumn("selected_name", explode("principals"))
    )
    lookup_key = array("party_role", selected_name, own_name)
    distinct_keys = staged_selections.select(
        "party_role", selected_name, own_name
    ).distinct()
    exposure = (
        join_lookup(section_counts, distinct_keys, ["party_role", "selected_name"])
        .where(~is_true(array_contains("principals", own_name)))
        .groupBy(lookup_key.alias("question"))
        .agg(F.sum("count").alias("exposed_sections"))
    )
    with_exposure = join_lookup(
        staged_selections, exposure, {"question": lookup_key}, "left"
    )
    return with_exposure.drop("own_name").withColumn(
        "exposed_sections", null_to_zero("exposed_sections")
    )


def request_dead_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find selected names and UMRs that have no match, causing an empty export or failing to narrow the filters."""
    model = load_model(spark, data_dir)
    selections = (
        selection_values(
            read_request_log(spark, data_dir), "request_id", "requested_at"
        )
        .where(~col("is_default"))
        .groupBy("parameter_name", lower("item").alias("item"))
        .agg(
            count_distinct("request_id").alias("request_count"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    names = model.links.select(
        party_parameter("party_role").alias("parameter_name"),
        fold("parent_name").alias("item"),
    )
    umrs = model.contracts.select(
        lit(UMR_FIELD).alias("parameter_name"), fold("umr").alias("item")
    )
    return join_lookup(
        selections,
        names.unionByName(umrs).distinct(),
        ["parameter_name", "item"],
        "left_anti",
    )
