"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.jvm import SharedPath

# Plain-encoded pages are faster to write, and their size better reflects the in-memory size of a broadcast.
STAGING_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[SharedPath] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may fall back on a temporary one."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        scratch_root = tempfile.mkdtemp(prefix="claimloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/claimloom/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows, preserving their partitioning and order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the rows as a Parquet staging table.

    This costs more than `checkpoint`, but enables column and partition pruning and gives the planner an accurate
    size. The table is deleted when the enclosing `staging_scope` exits or, without one, when the application does.
    """
    staged_df, staged_path = _write_staged(rows, partition_by)
    if (scope := _staged_in_scope.get()) is not None:
        scope.append(staged_path)
    return staged_df


@contextmanager
def briefly_staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage one large table and delete it on exit. Other tables staged inside the block are unaffected."""
    staged_df, staged_path = _write_staged(rows)
    try:
        yield staged_df
    finally:
        staged_path.delete()


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the tables that `stage` wrote inside the block. Results must be written out before then."""
    staged_paths: list[SharedPath] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            path.delete()


def _write_staged(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, SharedPath]:
    """Write a staging table and return its DataFrame and path.

    Shuffle files aren't needed after the write, so they are cleaned up without waiting for garbage collection.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "staging")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        rows.write.options(**STAGING_OPTIONS).partitionBy(*partition_by).parquet(
            staging_dir
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    staged_path = SharedPath(spark, staging_dir)
    staged_path.delete_on_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir), staged_path
