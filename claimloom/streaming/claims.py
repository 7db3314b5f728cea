"""Streaming jobs over incoming claims rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, isnotnull

from claimloom.functions.keys import broker
from claimloom.functions.periods import month_start
from claimloom.model import Model, load_model
from claimloom.operators.access import filter_granting_links
from claimloom.operators.claims import (
    CLAIM_KEY_COLUMNS,
    select_claim_reports,
    select_status_flags,
    filter_contract_status,
)
from claimloom.operators.joins import join_lookup
from claimloom.plans.browse import status_digits
from claimloom.sources.delivery import safe_folder_name
from claimloom.sources.parallelism import repartition_for_write
from claimloom.sources.published import output_folder
from claimloom.sources.scratch import stage, staging_scope
from claimloom.sources.tables import read_table
from claimloom.streaming.runner import run_available_now, read_appended, read_stream
from claimloom.streaming.upsert_table import UpsertTable
from claimloom.vocabulary import (
    PERIOD,
    STORED_CONTRACT_KEY,
    STORED_SECTION_KEY,
    UNDERWRITER,
)

STATUS_SCHEMA = (
    "contract_id bigint, umr_rc_cc_sn string, reserve_status string, claim_status string, claim_rows bigint, "
    "last_modified timestamp_ntz"
)
ARRIVALS_SCHEMA = "arrival_date date, broker string, claim_rows bigint, late_rows bigint, max_lag_days int"
FEED_SCHEMA = (
    f"underwriter string, umr string, claim_reference string, {PERIOD} date, claim_status string, "
    "total_incurred decimal(18,2), folder string, month date"
)
FEED_PARTITION_COLUMNS = ("folder", "month")

# The claim values reported to underwriters. A change in either is delivered as a new row.
POSITION_COLUMNS = ("claim_status", "total_incurred")

# A row is late if it arrives more than this many days after the end of its reporting period.
LATE_AFTER_DAYS = 30


def stream_contract_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each contract's reserve and claim status, so that browse queries can skip the claims scan."""
    output_root = output_folder(spark, output_dir)
    table = UpsertTable(
        output_root.subfolder("contract_status"), ["contract_id"], STATUS_SCHEMA
    )
    contracts = read_table(spark, data_dir, "contracts").select(
        col("id").alias("contract_id"), "umr_rc_cc_sn"
    )
    grouped_by_contract = select_status_flags(
        read_stream(spark, data_dir, "claims"), "modified_on"
    ).groupBy("contract_key")
    statuses = grouped_by_contract.agg(
        bool_or("reserved").alias("reserved"),
        bool_or("open").alias("open"),
        count("*").alias("claim_rows"),
        F.max("modified_on").alias("last_modified"),
    )

    def build_contract_updates(batch_df: DataFrame, _: int) -> DataFrame:
        # Stage first: Spark commits a partition's state only once it is fully consumed, which a join doesn't guarantee.
        matched = join_lookup(
            contracts, stage(batch_df), {"contract_key": "umr_rc_cc_sn"}
        )
        return matched.withColumns(status_digits()).drop("reserved", "open").distinct()

    run_available_now(
        output_root, contract_status=table.fed_by(statuses, build_contract_updates)
    )
    return table.read()


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts and arrival lag of inserted or updated claims rows, per day and broker."""
    output_root = output_folder(spark, output_dir)
    table = UpsertTable(
        output_root.subfolder("daily_arrivals"),
        ["arrival_date", "broker"],
        ARRIVALS_SCHEMA,
    )
    arrival_date = col("modified_on").cast("date")
    lag_days = datediff(arrival_date, PERIOD)
    arrivals = (
        read_stream(spark, data_dir, "claims")
        .where(isnotnull("modified_on"))
        .groupBy(arrival_date.alias("arrival_date"), broker().alias("broker"))
        .agg(
            count("*").alias("claim_rows"),
            count_if(lag_days > LATE_AFTER_DAYS).alias("late_rows"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
    run_available_now(output_root, daily_arrivals=table.fed_by(arrivals))
    return table.read()


def stream_underwriter_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each new or corrected claim position on an active contract to its lead underwriters' folders exactly once.

    Each batch is deduplicated against the existing feed before it is appended. This drops rows that are resent
    unchanged, however late, and makes batch replays after a restart idempotent. Each underwriter's folder is
    partitioned by month, and a batch reads only the months that it contains.
    """
    model = load_model(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    feed_path = f"{output_root.root}/underwriter_feed"

    def append_new_positions(batch_df: DataFrame, _: int) -> None:
        with staging_scope():
            positions = stage(_get_lead_underwriter_positions(batch_df, model))
            months = [
                month for (month,) in positions.select("month").distinct().collect()
            ]
            new_positions = positions.subtract(
                read_appended(spark, feed_path, FEED_SCHEMA).where(
                    col("month").isin(months)
                )
            )
            repartition_for_write(new_positions, *FEED_PARTITION_COLUMNS).write.mode(
                "append"
            ).partitionBy(*FEED_PARTITION_COLUMNS).parquet(feed_path)

    # Spark can't push column pruning through foreachBatch, so select the columns on the stream.
    stream = select_claim_reports(
        read_stream(spark, data_dir, "claims"),
        STORED_CONTRACT_KEY,
        STORED_SECTION_KEY,
        *POSITION_COLUMNS,
    )
    run_available_now(
        output_root,
        underwriter_feed=stream.writeStream.foreachBatch(append_new_positions),
    )
    return read_appended(spark, feed_path, FEED_SCHEMA).drop(*FEED_PARTITION_COLUMNS)


def _get_lead_underwriter_positions(reports: DataFrame, model: Model) -> DataFrame:
    """Return the distinct claim positions on active contracts, with one row per position and lead `underwriter`."""
    lead_links = filter_granting_links(
        model.links.where((col("party_role") == UNDERWRITER) & col("is_lead"))
    )
    lead_underwriters = lead_links.select(
        "section_key", col("principal").alias("underwriter")
    ).distinct()
    recipients = lead_underwriters.withColumn("folder", safe_folder_name("underwriter"))
    active_reports = filter_contract_status(reports, model.contracts, "Active")
    joined = join_lookup(
        active_reports, recipients, {"section_key": STORED_SECTION_KEY}
    )
    return joined.select(
        "underwriter",
        *CLAIM_KEY_COLUMNS,
        PERIOD,
        *POSITION_COLUMNS,
        "folder",
        month_start().alias("month"),
    ).distinct()
