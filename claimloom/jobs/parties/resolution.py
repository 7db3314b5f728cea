"""Resolve the parties for each claims row, and list the reported names that are unresolved or ambiguous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    lit,
    size,
    upper,
    when,
)

from claimloom.functions.keys import broker, name_key, section_key
from claimloom.model import Model, load_model
from claimloom.operators.joins import union_all
from claimloom.operators.parties import (
    MISSING_NAME,
    explode_party_names,
    with_party_names,
)
from claimloom.vocabulary import (
    COVERHOLDER,
    REPORTED_NAME_COLUMNS,
    TPA,
    UMR,
    UNDERWRITER,
)


def claim_canonical_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row's reported coverholder and TPA to every group that the name maps to on its section."""
    model = load_model(spark, data_dir)
    resolved = explode_party_names(
        explode_party_names(model.claims, model, COVERHOLDER), model, TPA
    )
    return resolved.select("id", "coverholder", "tpa")


def claim_underwriters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each row with its broker and every underwriter on its section, whether lead or not."""
    model = load_model(spark, data_dir)
    return explode_party_names(model.claims, model, UNDERWRITER).select(
        "id", "underwriter", broker().alias("broker")
    )


def party_name_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported names that misroute export rows: those resolving to no party, 'Missing' or multiple groups."""
    model = load_model(spark, data_dir)
    return union_all(
        _find_resolution_exceptions(model, role) for role in REPORTED_NAME_COLUMNS
    )


def _find_resolution_exceptions(model: Model, role: str) -> DataFrame:
    group_columns = section_key().alias("section_key"), upper(
        REPORTED_NAME_COLUMNS[role]
    ).alias("reported_name")
    name_counts = (
        model.claims.where(isnotnull(UMR))
        .groupBy(*group_columns, name_key(role).alias("name_key"))
        .count()
    )
    resolved_names = col(role.lower())
    problem = (
        when(resolved_names.isNull(), "unlinked")
        .when(size(resolved_names) > 1, "ambiguous")
        .when(array_contains(resolved_names, MISSING_NAME), "missing")
    )
    classified = with_party_names(name_counts, model, role, "name_key").select(
        lit(role).alias("party_role"),
        "section_key",
        "reported_name",
        problem.alias("problem"),
        coalesce(resolved_names, array()).alias("resolved_names"),
        col("count").alias("claim_rows"),
    )
    return classified.where(isnotnull("problem"))
