"""Per-party exports of active contracts, built from a single scan of claims.

Recipients are modelled as rows rather than requests, so the query plan does not grow with the number of parties.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from claimloom.functions.keys import SECTION_CODES, contract_key, section_key
from claimloom.functions.money import null_to_zero
from claimloom.functions.periods import DEFAULT_ANCHOR_MONTH, month_start
from claimloom.functions.text import fold
from claimloom.jobs.exports.standing import BY_UMR
from claimloom.model import Model, load_model
from claimloom.operators.access import get_links_with_lead_flag
from claimloom.operators.batch import Batch
from claimloom.operators.billing import BILLING_SUMS, billing_totals_by
from claimloom.operators.claims import CONTRACT_JOIN_KEYS
from claimloom.operators.files import (
    FILE_LABELS,
    with_export_paths,
    file_stem,
    with_export_key,
    with_label_names,
)
from claimloom.operators.joins import join_distinct, join_lookup, join_skewed
from claimloom.operators.parties import with_party_names
from claimloom.operators.ranking import number_in_groups
from claimloom.sources.delivery import safe_folder_name
from claimloom.sources.parallelism import repartition_for_write, bounded_tasks
from claimloom.sources.published import output_folder
from claimloom.sources.scratch import stage, staging_scope
from claimloom.vocabulary import (
    COVERHOLDER,
    PERIOD,
    STORED_CONTRACT_KEY,
    TPA,
    UMR,
    UNDERWRITER,
)

RECIPIENT_KEY = ["party_role", "recipient"]
# Together with the stored contract key, these exported columns determine a claims row's recipients and coverholder.
ROUTING_COLUMNS = [UMR, *SECTION_CODES, "bdx_key", "coverholder_name", "tpa_name"]
MODES = Batch.of(BY_UMR.mode)
# Each claims row fans out to several recipients, and the file label columns double its size.
TASK_WEIGHT = 8


def export_to_every_party(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each TPA, coverholder and underwriter export to its own partition and return a per-file summary."""
    folder = output_folder(spark, output_dir).subfolder("party_exports")
    partition_columns = ("party_role", "folder")
    model = load_model(spark, data_dir)
    with staging_scope(), bounded_tasks(model.claims, TASK_WEIGHT):
        exports = party_exports(model).withColumn(
            "folder", safe_folder_name("recipient")
        )
        path = folder.publish(exports.write.partitionBy(*partition_columns).parquet)
    published = spark.read.schema(exports.schema).parquet(path)
    by_file = published.groupBy(
        *RECIPIENT_KEY, "period_folder", "file_name", "file_number"
    )
    billing_aggs = (F.max(name).alias(name) for name in BILLING_SUMS)
    return by_file.agg(
        count("*").alias("row_count"),
        F.sum("total_incurred").alias("total_incurred"),
        *billing_aggs
    )


def party_exports(model: Model) -> DataFrame:
    """Build a by-UMR export for each `party_role` and `recipient` (normalized group name), limited to its own rows.

    Recipients, file numbers and billing are computed per route, a combination of routing values shared by many rows.
    Rows therefore fan out in a single join, and file labels are added only after repartitioning by recipient.
    """
    dated_claims = model.claims.where(isnotnull(PERIOD)).withColumn(
        "bdx_key", contract_key()
    )
    # Use a struct as a null-safe join key: null fields inside structs compare equal.
    route = struct(*ROUTING_COLUMNS).alias("route")
    payload_columns = [name for name in BY_UMR.columns if name not in ROUTING_COLUMNS]
    # Sorting by route greatly improves shuffle compression.
    staged_claims = stage(
        dated_claims.sortWithinPartitions(*ROUTING_COLUMNS).select(
            route, STORED_CONTRACT_KEY, *payload_columns
        )
    )
    routes = staged_claims.select("route.*", STORED_CONTRACT_KEY, PERIOD)
    routes = routes.groupBy(*ROUTING_COLUMNS, STORED_CONTRACT_KEY).agg(
        collect_set(PERIOD).alias("periods")
    )
    destination_columns = *RECIPIENT_KEY, "coverholder", "export_key"
    routes = stage(
        with_export_key(_get_recipient_routes(routes, model), MODES).select(
            *routes.columns, *destination_columns
        )
    )

    enriched_routes = _add_billing_and_file_numbers(routes, model).select(
        route, STORED_CONTRACT_KEY, *destination_columns, "file_number", *BILLING_SUMS
    )
    # Default to 1 because a null file name sorts first.
    file_number = coalesce(try_element_at("file_number", col(PERIOD)), lit(1))
    routed_claims = join_distinct(
        staged_claims,
        enriched_routes,
        ["route"],
        STORED_CONTRACT_KEY,
        {"file_number": file_number},
    )
    # Stage first: range partitioning samples its input, which would otherwise run the join and deduplication twice.
    routed_claims = stage(routed_claims.select("*", "route.*").drop("route"))
    labelled = with_export_paths(
        repartition_for_write(routed_claims, *RECIPIENT_KEY, UMR), MODES
    )
    return labelled.select(
        *RECIPIENT_KEY,
        "file_number",
        *FILE_LABELS,
        *BY_UMR.columns,
        "bdx_key",
        *BILLING_SUMS
    )


def _get_recipient_routes(routes: DataFrame, model: Model) -> DataFrame:
    """Return the routes on each recipient's active contracts. TPAs and underwriters only get routes that name them."""
    role = col("party_role")
    recipient = fold("parent_name").alias("recipient")
    is_alias = col("parent_is_group") & isnotnull("parent_name")
    links = get_links_with_lead_flag(model).where(
        is_alias & ((role != TPA) | col("lead_backed"))
    )
    sections = links.select(
        "party_role", recipient, section_key("umr").alias("umr_rc_sn")
    ).distinct()
    active_contracts = model.contracts.where("bdx_status").select(
        "umr_rc_sn", "umr_rc_cc_sn"
    )
    recipient_contracts = (
        join_lookup(active_contracts, sections, ["umr_rc_sn"])
        .drop("umr_rc_sn")
        .distinct()
    )
    # The size of each alias set is bounded by the party directory.
    alias_set = collect_set(fold("party_name")).alias("aliases")
    aliases = model.directory.where(is_alias).groupBy(role, recipient).agg(alias_set)

    named_routes = with_label_names(routes, model, MODES)
    matched_routes = join_lookup(
        with_party_names(named_routes, model, UNDERWRITER),
        recipient_contracts,
        CONTRACT_JOIN_KEYS,
    )
    candidates = join_lookup(matched_routes, aliases, RECIPIENT_KEY)
    party_names = when(role == TPA, array("tpa_name")).otherwise(col("underwriter"))
    return candidates.where(
        (role == COVERHOLDER) | arrays_overlap(transform(party_names, fold), "aliases")
    )


def _add_billing_and_file_numbers(routes: DataFrame, model: Model) -> DataFrame:
    """Add billing totals and `file_number`, a map from period to file number (named files only), to each route.

    The current billing month is the month of each recipient's latest period.
    """
    anchors = routes.groupBy(*RECIPIENT_KEY).agg(
        month_start(F.max(array_max("periods"))).alias("anchor")
    )
    anchor_range = [
        month or DEFAULT_ANCHOR_MONTH
        for month in anchors.agg(F.min("anchor"), F.max("anchor")).first()
    ]
    totals = billing_totals_by(
        RECIPIENT_KEY,
        join_lookup(routes, anchors, RECIPIENT_KEY),
        model.billing,
        MODES,
        anchor_range,
    )
    with_billing = join_skewed(routes, totals, [*RECIPIENT_KEY, "export_key"], "left")

    numbered = join_skewed(
        with_billing,
        _assign_file_numbers(routes),
        {"series": array(*RECIPIENT_KEY, _file_name_prefix())},
        "left",
    )
    route_file_numbers = map_filter(
        "numbers", lambda period, _: array_contains("periods", period)
    )
    return numbered.withColumns(
        {
            "file_number": route_file_numbers,
            **{name: null_to_zero(name) for name in BILLING_SUMS},
        }
    )


def _assign_file_numbers(routes: DataFrame) -> DataFrame:
    """Return `numbers`, a map from period to file number, for each `series` (recipient and file name prefix)."""
    # A null file name gets a single number, regardless of how many periods it covers.
    route_periods = routes.withColumn(
        PERIOD, explode_outer(when(isnotnull("coverholder"), col("periods")))
    )
    series = route_periods.groupBy(
        *RECIPIENT_KEY, _file_name_prefix().alias("name_start")
    ).agg(
        F.min(struct("coverholder", "export_key")).alias("named_after"),
        collect_set(PERIOD).alias("periods"),
    )
    files = series.select(
        *RECIPIENT_KEY,
        "name_start",
        "named_after.*",
        explode_outer("periods").alias(PERIOD)
    )
    file_names = with_export_paths(files, MODES).select(
        *RECIPIENT_KEY, "name_start", PERIOD, "file_name"
    )
    numbered = number_in_groups(
        file_names, RECIPIENT_KEY, ["file_name"], "file_number"
    ).where(isnotnull(PERIOD))
    numbers_by_period = map_from_entries(
        collect_list(struct(PERIOD, "file_number"))
    ).alias("numbers")
    return numbered.groupBy(array(*RECIPIENT_KEY, "name_start").alias("series")).agg(
        numbers_by_period
    )


def _file_name_prefix() -> Column:
    """Return the file name up to the reporting period. Different coverholders and keys can produce the same prefix."""
    return concat("coverholder", lit("-"), file_stem("export_key"))
