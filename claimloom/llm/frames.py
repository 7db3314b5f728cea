"""Helpers for reading corpus tables and isolating input columns from an operator's intermediate columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from claimloom.sources.parallelism import ensure_min_parallelism

ROW_COLUMN = "row"


def read_table(
    spark: SparkSession, folder: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet table. If `spread_by` is set and the table is too small to use every core, repartition by it."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return ensure_min_parallelism(df, spread_by) if spread_by else df


def pack_columns(df: DataFrame) -> DataFrame:
    """Pack all columns into a single `row` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias(ROW_COLUMN))


def unpack_columns(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the `row` struct and append `result_columns`, which replace any packed columns with the same names."""
    passthrough = [
        name
        for name in packed_df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in passthrough), *result_columns
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops duplicates before the shuffle, which a join on the key can reuse."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.withColumn("_occurrence", row_number)
        .where(col("_occurrence") == 1)
        .drop("_occurrence")
    )
