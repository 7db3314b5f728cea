"""Audits of party links for excessive, insufficient or missing access."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimloom.functions.money import null_to_zero
from claimloom.functions.text import fold
from claimloom.model import load_model
from claimloom.operators.access import get_grants
from claimloom.operators.hierarchy import resolve_party_roots
from claimloom.operators.joins import join_lookup
from claimloom.vocabulary import (
    COVERHOLDER,
    REPORTED_NAME_COLUMNS,
    STORED_SECTION_KEY,
    TPA,
    UMR,
)

PRINCIPAL_KEY = ["party_role", "principal"]
PARTY_KEY = ["party_role", "party_id"]


def principal_claim_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sections, rows and UMRs visible to each principal, and the rows reported under another party's name."""
    model = load_model(spark, data_dir)
    role = col("party_role")
    grants_df = get_grants(model)
    reported_names = (
        fold(column).alias(column) for column in REPORTED_NAME_COLUMNS.values()
    )
    counts_df = model.claims.groupBy(STORED_SECTION_KEY, UMR, *reported_names).count()
    visible_df = join_lookup(counts_df, grants_df, {"section_key": STORED_SECTION_KEY})

    own_names_df = model.directory.select(
        role,
        fold("parent_name").alias("principal"),
        fold("party_name").alias("name"),
        lit(True).alias("is_own"),
    )
    name = coalesce(
        *(
            when(role == party_role, col(column))
            for party_role, column in REPORTED_NAME_COLUMNS.items()
        )
    )
    metrics_df = (
        join_lookup(
            visible_df.withColumn("name", name),
            own_names_df.distinct(),
            [*PRINCIPAL_KEY, "name"],
            "left",
        )
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            F.sum("count").alias("visible_rows"),
            count_distinct(UMR).alias("visible_umrs"),
            F.sum(when(isnull("is_own"), col("count"))).alias("foreign_rows"),
        )
    )
    principals_df = grants_df.groupBy(*PRINCIPAL_KEY).agg(
        count("*").alias("section_count")
    )
    foreign_rows = when(role.isin(*REPORTED_NAME_COLUMNS), col("foreign_rows"))
    return (
        principals_df.join(metrics_df, PRINCIPAL_KEY, "left")
        .fillna(0)
        .withColumn("foreign_rows", foreign_rows)
    )


def section_link_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sections that lack a TPA, a coverholder or exactly one lead underwriter, with affected row counts."""
    model = load_model(spark, data_dir)
    role = col("party_role")
    is_lead = col("is_lead")
    party_counts_df = (
        model.party_contracts.where(isnotnull("party_id"))
        .select("section_key", *PARTY_KEY, is_lead)
        .distinct()
        .groupBy("section_key")
        .agg(
            count_if(role == TPA).alias("tpa_count"),
            count_if(role == COVERHOLDER).alias("coverholder_count"),
            count_if(is_lead).alias("lead_count"),
            count_if(~is_lead).alias("follow_count"),
        )
    )
    sections_df = (
        model.contracts.select(col("umr_rc_sn").alias("section_key"))
        .dropna()
        .distinct()
    )
    return (
        sections_df.join(party_counts_df, "section_key", "left")
        .join(_count_rows_per_section(model.claims), "section_key", "left")
        .fillna(0)
        .where(
            (col("tpa_count") == 0)
            | (col("coverholder_count") == 0)
            | (col("lead_count") != 1)
        )
    )


def party_root_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each party's root group and count the rows in the party's sections that the root can't access.

    A group can access only its direct children's sections, so links on deeper descendants or on itself are hidden.
    """
    model = load_model(spark, data_dir)
    roots_df = resolve_party_roots(model.parties)
    links_df = (
        model.party_contracts.select(*PARTY_KEY, "section_key").dropna().distinct()
    )
    sections_df = join_lookup(
        links_df, roots_df.select(*PARTY_KEY, "root_id", "depth"), PARTY_KEY
    )

    # After deduplication, a section has at most one row per party, so the party directory bounds the partition size.
    is_visible_to_root = bool_or(col("depth") == 1).over(
        Window.partitionBy("section_key", "party_role", "root_id")
    )
    metrics_df = (
        sections_df.join(_count_rows_per_section(model.claims), "section_key", "left")
        .withColumn("hidden_rows", when(~is_visible_to_root, col("claim_rows")))
        .groupBy(*PARTY_KEY)
        .agg(
            count("*").alias("section_count"), F.sum("hidden_rows").alias("hidden_rows")
        )
    )
    hidden_rows = when(isnotnull("root_id"), null_to_zero("hidden_rows"))
    joined_df = roots_df.join(metrics_df, PARTY_KEY, "left")
    return joined_df.withColumns(
        {"section_count": null_to_zero("section_count"), "hidden_rows": hidden_rows}
    )


def _count_rows_per_section(claims_df: DataFrame) -> DataFrame:
    return claims_df.groupBy(col(STORED_SECTION_KEY).alias("section_key")).agg(
        count("*").alias("claim_rows")
    )
