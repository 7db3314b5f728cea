"""Jobs that decode logged requests using the same parsing rules as the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, posexplode_outer, when
from pyspark.sql.types import DecimalType

from claimloom.functions.logic import any_of
from claimloom.functions.severity import INCLUDED_LEVELS_BY_FLAGS, LEVEL_NAMES
from claimloom.operators.calls import (
    EXPORT,
    FACETS,
    decode_calls,
    selection_values,
    with_columns,
    with_date_filter,
    with_flags,
    with_kind_and_role,
    with_parameters,
)
from claimloom.sources.published import output_folder
from claimloom.sources.request_log import read_request_log
from claimloom.sources.tables import read_table


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each call's first invalid argument, and write the full records to passed and quarantine partitions."""
    calls = read_request_log(spark, data_dir)
    outcome = when(isnull("bad_argument"), "passed").otherwise("quarantine")
    validated = decode_calls(calls).select(
        *calls.columns, "bad_argument", outcome.alias("outcome")
    )
    folder = output_folder(spark, output_dir).subfolder("validated_requests")
    output_path = folder.publish(validated.write.partitionBy("outcome").parquet)
    return (
        spark.read.schema(validated.schema)
        .parquet(output_path)
        .select("request_id", "bad_argument")
    )


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each call's JSON parameters into rows of raw values, distinguishing lists from scalars."""
    calls = with_parameters(read_request_log(spark, data_dir))
    return _explode_with_position(calls, "parameters", "sent").select(
        "request_id",
        "position",
        col("sent.name").alias("parameter_name"),
        col("sent.type").alias("parameter_type"),
        "sent.is_list",
        col("sent.items").alias("value_items"),
    )


def request_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's cleaned party and UMR selections. Exports default to the caller's own group."""
    return selection_values(read_request_log(spark, data_dir), "request_id")


def request_date_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective date filter for each export or filter call."""
    calls = with_date_filter(
        with_parameters(_read_calls_by_kind(spark, data_dir, EXPORT, FACETS))
    )
    kind = col("filter_kind")
    dates = col("filter_dates")
    is_range = kind.isin("modified_range", "period_range")
    return calls.where(isnotnull("parameters")).select(
        "request_id",
        kind,
        when(is_range, dates[0]).alias("start_date"),
        when(is_range, dates[1]).alias("end_date"),
        when(kind == "period_list", dates).alias("periods"),
    )


def request_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved claims columns for each export call, with their position and whether they are numeric."""
    schema = read_table(spark, data_dir, "claims").schema
    is_numeric = col("column_name").isin(
        [field.name for field in schema if isinstance(field.dataType, DecimalType)]
    )
    calls = with_columns(_read_calls_by_kind(spark, data_dir, EXPORT))
    return _explode_with_position(calls, "export_columns", "column_name").withColumn(
        "is_numeric", is_numeric
    )


def request_severity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which severity levels each export call includes, or all nulls if its flags are invalid."""

    def matches_flags(critical: int | None, non_critical: int | None) -> Column:
        return col("flags.critical").eqNullSafe(critical) & col(
            "flags.non_critical"
        ).eqNullSafe(non_critical)

    def includes(level: int | None) -> Column:
        settings = [
            (None, None),
            *(
                setting
                for setting, levels in INCLUDED_LEVELS_BY_FLAGS.items()
                if level in levels
            ),
        ]
        return when(
            isnotnull("flags"), any_of(matches_flags(*setting) for setting in settings)
        )

    calls = with_flags(_read_calls_by_kind(spark, data_dir, EXPORT))
    return calls.select(
        "request_id",
        *(
            includes(level).alias(f"keeps_{name}")
            for level, name in LEVEL_NAMES.items()
        ),
    )


def _read_calls_by_kind(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return with_kind_and_role(read_request_log(spark, data_dir)).where(
        col("report").isin(*kinds)
    )


def _explode_with_position(
    calls: DataFrame, array_column: str, output_column: str
) -> DataFrame:
    """Explode an array column into one row per call and element, with a 1-based `position`."""
    # With a non-outer explode, Spark would add a non-empty filter that decodes the array two more times.
    exploded = calls.select(
        "request_id", posexplode_outer(array_column).alias("position", output_column)
    )
    return exploded.where(isnotnull("position")).withColumn(
        "position", col("position") + 1
    )
