"""Reader for the request log."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.parallelism import ensure_min_parallelism
from claimloom.sources.tables import read_table


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log with enough partitions to decode it in parallel.

    Its JSON compresses so well that even a small file can take minutes to parse.
    """
    return ensure_min_parallelism(read_table(spark, data_dir, "requests"), "request_id")
