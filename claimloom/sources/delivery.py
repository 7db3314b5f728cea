"""Read and write export delivery files, partitioned by period folder, group folder and file name."""

import os
from collections.abc import Iterable
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    substring,
    to_csv,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimloom.sources.jvm import SharedPath
from claimloom.sources.parallelism import repartition_for_write
from claimloom.sources.published import PublishedFolder

# Maps each partition column to the label column it is derived from.
PARTITION_LEVELS = {
    "period": "period_folder",
    "group": "group_folder",
    "file": "file_name",
}

FORMAT_OPTIONS = {
    # Quotes are escaped by doubling (RFC 4180). An unquoted empty field is null; a quoted one is an empty string.
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
    "parquet": {},
}

MAX_SLUG_LENGTH = 120

# URI scheme Spark uses for a file system mounted on every node.
MOUNTED = "file:"


def safe_folder_name(label: str, readable_length: int = MAX_SLUG_LENGTH) -> Column:
    """Build a folder name that is unique to the label and safe on any file system.

    Labels come from the data and may be null, empty, very long, '..' or differ only in case. The name therefore combines
    a truncated ASCII slug with a hash of the full label. The original labels are kept as columns in the files.
    """
    slug = substring(regexp_replace(label, r"[^A-Za-z0-9()-]", "_"), 1, readable_length)
    return coalesce(concat(slug, lit("~"), F.hex(xxhash64(label))), lit("unnamed"))


def write_export_files(
    rows: DataFrame,
    folder: PublishedFolder,
    file_format: str = "csv",
    run_id: str | None = None,
    rows_per_part: int = 1_000_000,
    readable_length: int = MAX_SLUG_LENGTH,
) -> str:
    """Replace a delivery with the rows of a stored export and return the new delivery's path.

    Each export file gets its own partition directory. Multiline CSV isn't splittable on read, so large files are
    written in parts of at most `rows_per_part` rows. Directory names include up to `readable_length` characters of the
    label, which together with the hash must fit within the file system's name length limit.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"A delivery is one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    partition_cols = {
        level: safe_folder_name(label, readable_length)
        for level, label in PARTITION_LEVELS.items()
    }
    output_df = repartition_for_write(rows, *PARTITION_LEVELS.values()).withColumns(
        partition_cols
    )
    writer = output_df.write.format(file_format).options(
        **FORMAT_OPTIONS[file_format], maxRecordsPerFile=rows_per_part
    )

    def write(path: str) -> None:
        qualified_path = str(SharedPath(folder.spark, path))
        if file_format == "csv" and qualified_path.startswith(MOUNTED):
            _write_mounted_csv(
                output_df, qualified_path.removeprefix(MOUNTED), rows_per_part
            )
        else:
            writer.partitionBy(*PARTITION_LEVELS).save(path)

    return folder.publish(write, run_id)


def read_export_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a delivery into a DataFrame, preserving the values as written."""
    # The CSV reader parses empty fields and `nullValue` as null. A sentinel that never occurs preserves empty strings.
    options = {
        **FORMAT_OPTIONS[file_format],
        "nullValue": uuid4().hex,
        "recursiveFileLookup": True,
    }
    return spark.read.format(file_format).schema(schema).options(**options).load(path)


def _write_mounted_csv(df: DataFrame, root: str, rows_per_part: int) -> None:
    """Write Spark-formatted CSV lines directly from each task to a mounted file system.

    On a mounted file system, Hadoop's writer spawns a process to set permissions on every directory, file and checksum,
    and the driver then moves them sequentially. With many small files, this overhead dominates the write time. Here,
    part files appear atomically and task retries are idempotent: they write the same lines to the same paths.
    """
    options = FORMAT_OPTIONS["csv"]
    columns = df.drop(*PARTITION_LEVELS).columns
    header = (
        df.sparkSession.range(1)
        .select(to_csv(struct(*map(lit, columns)), options))
        .first()[0]
    )
    location = concat_ws(
        "/", *(concat(lit(f"{level}="), level) for level in PARTITION_LEVELS)
    )
    lines_df = df.select(
        location.alias("location"), to_csv(struct(*columns), options).alias("line")
    )
    remaining_rows = rows_per_part - 1 if rows_per_part > 0 else None

    def write_partition(rows: Iterable[Row]) -> None:
        task = TaskContext.get()
        for subdir, file_rows in groupby(rows, itemgetter(0)):
            os.makedirs(f"{root}/{subdir}", exist_ok=True)
            lines, temp_path = (
                map(itemgetter(1), file_rows),
                f"{root}/{subdir}/.attempt-{task.taskAttemptId()}",
            )
            for part_number, first_line in enumerate(lines):
                with open(temp_path, "w", encoding="utf-8", newline="") as part:
                    part.writelines(
                        f"{line}\n"
                        for line in chain(
                            [header, first_line], islice(lines, remaining_rows)
                        )
                    )
                os.replace(
                    temp_path,
                    f"{root}/{subdir}/part-{task.partitionId():05d}-c{part_number:03d}.csv",
                )

    lines_df.sortWithinPartitions("location", "line").foreachPartition(write_partition)
