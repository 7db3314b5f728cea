"""Detect duplicate claims that report the same loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from claimloom.functions.text import fold
from claimloom.operators.claims import CLAIM_KEY_COLUMNS
from claimloom.operators.components import connected_components
from claimloom.operators.joins import join_lookup
from claimloom.sources.scratch import stage
from claimloom.sources.tables import read_table
from claimloom.vocabulary import UMR

# Two claims match if they have the same date of loss and the same value in any of these columns.
MATCH_COLUMNS = ("certificate_reference", "claimant_name")


def same_loss_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster claims that report the same loss under different references or contracts, to detect double counting."""
    return cluster_claims(read_table(spark, data_dir, "claims"))


def cluster_claims(claims: DataFrame) -> DataFrame:
    """Return each claim's `cluster_id` (the minimum row id in its connected component) and `cluster_size`."""
    valid_claims = claims.where(isnotnull(UMR) & isnotnull("claim_reference"))
    match_key = explode(array(*map(_loss_match_key, MATCH_COLUMNS)))
    claim_match_keys = stage(
        valid_claims.select(
            col(UMR).alias("umr"), "claim_reference", "id", match_key.alias("loss")
        )
        .groupBy(*CLAIM_KEY_COLUMNS, "loss")
        .agg(F.min("id").alias("id"))
    )
    nodes = claim_match_keys.groupBy(*CLAIM_KEY_COLUMNS).agg(F.min("id").alias("node"))
    valid_match_keys = claim_match_keys.where(isnotnull("loss"))
    node_match_keys = join_lookup(valid_match_keys, nodes, CLAIM_KEY_COLUMNS)

    # Linking each claim to one hub node per match key connects them all without generating every pair.
    hubs = node_match_keys.groupBy("loss").agg(
        F.min("node").alias("neighbour"), count("*").alias("claims")
    )
    edges = join_lookup(node_match_keys, hubs.where(col("claims") > 1), ["loss"])
    components = connected_components(edges.select("node", "neighbour"))

    cluster_sizes = components.groupBy("component").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    with_sizes = join_lookup(
        clustered, cluster_sizes, ["component"], "left", skewed_like=components
    ).fillna({"cluster_size": 1})
    return with_sizes.select(
        *CLAIM_KEY_COLUMNS, col("component").alias("cluster_id"), "cluster_size"
    )


def _loss_match_key(column: str) -> Column:
    """Build a match key from the date of loss and `column`. It is null if the date is missing or the value is blank."""
    value = fold(column)
    column_tag = lit(f":{MATCH_COLUMNS.index(column)}:")
    return concat(
        col("date_of_loss_from").cast("string"), column_tag, when(value != "", value)
    )
