"""Resolve parties to their root group in hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from claimloom.operators.joins import join_lookup
from claimloom.sources.scratch import stage

# Outcomes of traversing a parent chain: it reaches a root group, references a missing parent, or enters a cycle.
ROOTED = "rooted"
DANGLING = "dangling"
LOOP = "loop"


def resolve_party_roots(parties: DataFrame) -> DataFrame:
    """Return each party's `outcome` and, for rooted parties, the `root_id`, `root_name` and `depth`.

    Uses pointer jumping: each iteration replaces a party's ancestor with that ancestor's ancestor, doubling the distance
    covered. A terminating chain has members at every distance from its end, so once an iteration resolves no new chains,
    all remaining chains must lead to a cycle.
    """
    is_root = isnull("parent_id")
    chains = parties.select(
        "party_role",
        col("id").alias("party_id"),
        when(is_root, ROOTED).alias("outcome"),
        coalesce("parent_id", "id").alias("ancestor"),
        when(is_root, col("party_name")).alias("root_name"),
        when(is_root, 0).otherwise(1).alias("depth"),
    )
    prev_unresolved_count = None
    while True:
        chains = stage(_jump_pointers(chains))
        unresolved_count = chains.where(isnull("outcome")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count

    is_rooted = col("outcome") == ROOTED
    return chains.select(
        "party_role",
        "party_id",
        coalesce("outcome", lit(LOOP)).alias("outcome"),
        when(is_rooted, col("ancestor")).alias("root_id"),
        "root_name",
        when(is_rooted, col("depth")).alias("depth"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Extend each chain with its ancestor's chain. Roots point to themselves, so rooted chains are unchanged."""
    chain_state = struct("outcome", "ancestor", "root_name", "depth")
    ancestor_lookup = chains.select("party_role", "party_id", chain_state.alias("next"))
    return join_lookup(
        chains,
        ancestor_lookup,
        {"party_role": "party_role", "party_id": "ancestor"},
        "left",
    ).select(
        "party_role",
        "party_id",
        when(isnull("next"), DANGLING).otherwise(col("next.outcome")).alias("outcome"),
        "next.ancestor",
        "next.root_name",
        (col("depth") + col("next.depth")).alias("depth"),
    )
