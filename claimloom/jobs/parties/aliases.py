"""List the party directory's existing aliases and suggest missing ones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lower, struct, when

from claimloom.functions.money import null_to_zero
from claimloom.functions.text import fold, normalize_whitespace
from claimloom.model import load_model
from claimloom.operators.joins import join_lookup
from claimloom.operators.similar_names import fuzzy_join_names
from claimloom.sources.scratch import checkpoint
from claimloom.vocabulary import REPORTED_NAME_COLUMNS

REPORTED_NAME_KEY = ["party_role", "reported_name"]


def group_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aliases that each group expands to when selected, with their section and reported row counts.

    An alias with rows but no sections is missing its links, and one with neither can be retired. Underwriters' names
    aren't reported in claims, so their `reported_rows` is null.
    """
    model = load_model(spark, data_dir)
    role = col("party_role")
    party_key = ["party_role", "party_id"]
    aliases = model.directory.where("parent_is_group").withColumn(
        "reported_name", fold("party_name")
    )
    section_counts = model.party_contracts.groupBy(*party_key).agg(
        count_distinct("section_key").alias("section_count")
    )
    alias_counts = aliases.join(section_counts, party_key, "left").join(
        _count_reported_names(model.claims, fold), REPORTED_NAME_KEY, "left"
    )
    return alias_counts.select(
        role,
        col("parent_id").alias("group_id"),
        col("parent_name").alias("group_name"),
        col("party_id").alias("alias_id"),
        col("party_name").alias("alias_name"),
        null_to_zero("section_count").alias("section_count"),
        when(role.isin(*REPORTED_NAME_COLUMNS), null_to_zero("claim_rows")).alias(
            "reported_rows"
        ),
    )


def suggest_party_aliases(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """For each reported name missing from the directory, suggest the known name with the smallest edit distance."""
    model = load_model(spark, data_dir)
    reporting_parties = model.parties.where(
        col("party_role").isin(*REPORTED_NAME_COLUMNS)
    )
    known_names = reporting_parties.withColumn(
        "known_name", _clean_name("party_name")
    ).where(col("known_name") != "")
    reported_names = checkpoint(_count_reported_names(model.claims, _clean_name)).where(
        col("reported_name") != ""
    )
    unmatched_names = join_lookup(
        reported_names,
        known_names.select("party_role", "known_name")
        .toDF(*REPORTED_NAME_KEY)
        .distinct(),
        REPORTED_NAME_KEY,
        "left_anti",
    )
    best_matches = (
        fuzzy_join_names(
            unmatched_names,
            "reported_name",
            known_names,
            "known_name",
            "party_role",
            max_distance,
        )
        .groupBy(*REPORTED_NAME_KEY)
        .agg(
            F.min(struct("distance", col("id").alias("party_id"), "party_name")).alias(
                "best"
            )
        )
    )
    suggestion_columns = "best.party_id", "best.party_name", "best.distance"
    return unmatched_names.join(best_matches, REPORTED_NAME_KEY, "left").select(
        *REPORTED_NAME_KEY, "claim_rows", *suggestion_columns
    )


def _count_reported_names(
    claims: DataFrame, normalize: Callable[[str], Column]
) -> DataFrame:
    """Count `claim_rows` per role and normalized name, pre-aggregating so each spelling is normalized only once."""
    return (
        claims.select(
            *(col(column).alias(role) for role, column in REPORTED_NAME_COLUMNS.items())
        )
        .unpivot([], list(REPORTED_NAME_COLUMNS), "party_role", "spelling")
        .groupBy("party_role", "spelling")
        .count()
        .groupBy("party_role", normalize("spelling").alias("reported_name"))
        .agg(F.sum("count").alias("claim_rows"))
    )


def _clean_name(name: str) -> Column:
    return lower(normalize_whitespace(name))
