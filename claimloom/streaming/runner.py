"""Helpers for reading source tables as streams and running queries with the `availableNow` trigger."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from claimloom.sources.jvm import SharedPath
from claimloom.sources.published import PublishedFolder
from claimloom.sources.tables import table_path, table_schema

# Process a backlog in micro-batches of this size to limit the work lost to an interruption.
BYTES_PER_BATCH = 256 * 1024**3
# By default Spark ignores files over a week older than the newest it has seen, which could skip files moved in late.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    # A file stream's path must be a directory or a glob. A glob with one alternative also matches a single file.
    path_glob = re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, table))
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(table_schema(table)).parquet(path_glob)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only Parquet directory, or return an empty DataFrame if it doesn't exist yet."""
    reader = spark.read.schema(schema)
    empty_df = reader.parquet()
    return (
        reader.parquet(path).select(*empty_df.columns)
        if SharedPath(spark, path).exists()
        else empty_df
    )


def within_batch_range(batch_df: DataFrame, column: str) -> Column:
    """Return a predicate limiting `column` to the batch's min/max range, enabling data skipping on large tables."""
    return col(column).between(*batch_df.agg(F.min(column), F.max(column)).first())


def run_available_now(
    output_root: PublishedFolder, **writers: DataStreamWriter
) -> None:
    """Run streaming queries concurrently over all available data, each with a checkpoint named after its keyword."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{output_root.root}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
