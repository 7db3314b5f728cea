"""Builders for literal arrays and tables that are too large to pass to Spark one value at a time."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit, split


def constant_array(items: Iterable[str | int], element_type: str = "string") -> Column:
    """Build an array that Spark constant-folds at planning time. Requires one or more items, none containing commas."""
    return split(lit(",".join(map(str, items))), ",").cast(f"array<{element_type}>")


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Build a DataFrame from literal rows. Unlike `createDataFrame`, this needs no Python workers on the executors."""
    values = from_json(
        lit(json.dumps(list(rows), separators=(",", ":"), default=str)),
        "array<array<string>>",
    )
    columns = (
        col("values")[index].cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(column_types.items())
    )
    return (
        spark.range(0, 1, 1, 1).select(explode(values).alias("values")).select(*columns)
    )
