"""Precomputed indexes and counts that serve the filter UI without rescanning claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from claimloom.functions.periods import month_start
from claimloom.model import load_model
from claimloom.operators.access import filter_granting_links, get_grants
from claimloom.operators.claims import (
    CLAIM_KEY_COLUMNS,
    select_claim_reports,
    filter_contract_status,
)
from claimloom.operators.joins import join_lookup
from claimloom.vocabulary import (
    PERIOD,
    ROLES,
    STORED_CONTRACT_KEY,
    STORED_SECTION_KEY,
    UMR,
)

# HyperLogLog sketches with 2^13 registers estimate distinct claims with a standard error of about 1%.
HLL_LG_CONFIG_K = 13


def contract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the known contract keys and the periods for which they have claims rows."""
    model = load_model(spark, data_dir)
    periods = model.claims.groupBy(STORED_CONTRACT_KEY, PERIOD).agg(
        F.min(UMR).alias("umr"),
        F.min(STORED_SECTION_KEY).alias("section_key"),
        count("*").alias("claim_rows"),
    )
    matched_periods = filter_contract_status(periods, model.contracts, "All")
    return matched_periods.withColumnRenamed(STORED_CONTRACT_KEY, "contract_key")


def party_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sections, UMRs and rows on active contracts for each combination of at most one party per role."""
    model = load_model(spark, data_dir)
    role_columns = [role.lower() for role in ROLES]
    counts = model.claims.groupBy(STORED_CONTRACT_KEY, STORED_SECTION_KEY, UMR).count()
    active_counts = filter_contract_status(counts, model.contracts, "Active")
    section_counts = active_counts.groupBy(STORED_SECTION_KEY, UMR).agg(
        F.sum("count").alias("count")
    )

    # Collect each section's principals per role, and append null to represent no filter on that role.
    principals = (
        collect_set(when(col("party_role") == role, col("principal"))) for role in ROLES
    )
    option_aggs = (
        array_append(names, lit(None).cast("string")).alias(role)
        for role, names in zip(role_columns, principals)
    )
    section_options = (
        filter_granting_links(model.links).groupBy("section_key").agg(*option_aggs)
    )
    combinations = join_lookup(
        section_counts, section_options, {"section_key": STORED_SECTION_KEY}
    )
    for role in role_columns:
        combinations = combinations.withColumn(role, explode(role))
    return (
        combinations.dropna(how="all", subset=role_columns)
        .groupBy(*role_columns)
        .agg(
            count_distinct(STORED_SECTION_KEY).alias("section_count"),
            count_distinct(UMR).alias("umr_count"),
            F.sum("count").alias("claim_rows"),
        )
    )


def approx_facet_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's approximate distinct claim count and exact row count by month, by year and overall.

    HyperLogLog sketches are built once per section and month. They merge without double counting, so they can be
    rolled up to principals and longer time spans without shuffling claims rows.
    """
    model = load_model(spark, data_dir)
    sketches = (
        select_claim_reports(model.claims, STORED_SECTION_KEY)
        .groupBy(STORED_SECTION_KEY, month_start().alias("month"))
        .agg(
            count("*").alias("claim_rows"),
            hll_sketch_agg(xxhash64(*CLAIM_KEY_COLUMNS), HLL_LG_CONFIG_K).alias(
                "claims"
            ),
        )
    )
    rollup_aggs = F.sum("claim_rows").alias("claim_rows"), hll_union_agg(
        "claims"
    ).alias("claims")
    time_buckets = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        join_lookup(sketches, get_grants(model), {"section_key": STORED_SECTION_KEY})
        .groupBy("party_role", "principal", "month")
        .agg(*rollup_aggs)
        .withColumn("span", explode(time_buckets))
        .groupBy("party_role", "principal", "span")
        .agg(*rollup_aggs)
        .withColumn("approx_claims", hll_sketch_estimate("claims"))
        .drop("claims")
    )
