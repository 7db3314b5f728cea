"""Versioned outputs that are published atomically.

Each run writes a new version alongside the existing ones and adds a completion marker; readers use the latest version
with a marker. An interrupted run therefore leaves the previous version current, and nothing is ever overwritten.

A run that publishes repeatedly, such as a stream, deletes its own older versions. Versions from earlier runs are never
deleted, since they may still have readers; `superseded` lists them for a retention policy.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.jvm import SharedPath
from claimloom.sources.scratch import new_scratch_path

COMPLETE_MARKER = "_PUBLISHED"
VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d{8})-(?P<run_id>[\w-]+)", re.ASCII)
# Retain the current version, plus the previous one for in-flight readers.
RETAINED_VERSIONS = 2

OUTPUT_ROOT_SETTING = "spark.claimloom.outputDir"


class PublishedFolder:
    """A versioned output, with one subfolder per version named by version number and run id."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kept_versions: int | None = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.root = root
        self.kept_versions = kept_versions
        self._own_versions: list[str] = []

    def subfolder(self, name: str) -> "PublishedFolder":
        """Return a separate versioned output nested under this root."""
        return PublishedFolder(self.spark, f"{self.root}/{name}", self.kept_versions)

    def versions(self) -> list[str]:
        """Return the paths of the complete versions, oldest first."""
        return list(self._complete(self._version_names()))

    def superseded(self) -> list[str]:
        """Return the paths of all versions, complete or not, that are older than the current one."""
        paths = [f"{self.root}/{match[0]}" for match in self._version_names()]
        current = self.latest()
        return paths[: paths.index(current)] if current else []

    def latest(self, run_id: str | None = None) -> str | None:
        """Return the path of the latest complete version, optionally filtered by `run_id`, or None if there is none."""
        matches = (
            match
            for match in reversed(self._version_names())
            if run_id in (None, match["run_id"])
        )
        return next(self._complete(matches), None)

    def current(self) -> str:
        """Return the path of the current version, raising `FileNotFoundError` if nothing has been published."""
        path = self.latest()
        if path is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return path

    def publish(
        self, write_fn: Callable[[str], None], run_id: str | None = None
    ) -> str:
        """Write a new version with `write_fn`, mark it complete and return its path."""
        version_number = 1 + max(
            (int(match["number"]) for match in self._version_names()), default=0
        )
        version_name = f"v{version_number:08d}-{run_id or uuid4().hex}"
        if not VERSION_NAME_PATTERN.fullmatch(version_name):
            raise ValueError(
                f"A run id holds only letters, digits, '_' and '-', not {run_id!r}"
            )
        path = f"{self.root}/{version_name}"
        write_fn(path)
        SharedPath(self.spark, f"{path}/{COMPLETE_MARKER}").touch()
        self._own_versions.append(path)
        if self.kept_versions and len(self._own_versions) > self.kept_versions:
            SharedPath(self.spark, self._own_versions.pop(0)).delete()
        return path

    def replace(self, rows: DataFrame, run_id: str | None = None) -> DataFrame:
        """Publish the rows as a new Parquet version and return a DataFrame that reads from it."""
        return self.spark.read.schema(rows.schema).parquet(
            self.publish(rows.write.parquet, run_id)
        )

    def read(self) -> DataFrame:
        """Read the current version as Parquet."""
        return self.spark.read.parquet(self.current())

    def _complete(self, matches: Iterable[re.Match]) -> Iterator[str]:
        paths = (f"{self.root}/{match[0]}" for match in matches)
        return (
            path
            for path in paths
            if SharedPath(self.spark, f"{path}/{COMPLETE_MARKER}").exists()
        )

    def _version_names(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    VERSION_NAME_PATTERN.fullmatch,
                    SharedPath(self.spark, self.root).children(),
                ),
            )
        )


def output_folder(spark: SparkSession, output_dir: str | None) -> PublishedFolder:
    """Resolve a job's output folder from `output_dir`, falling back to the `spark.claimloom.outputDir` setting.

    A job rerun with the same folder replaces its output or resumes. If neither is set, the job starts in a new scratch
    folder, which is only suitable for trial runs.
    """
    root = (
        output_dir
        or spark.conf.get(OUTPUT_ROOT_SETTING, None)
        or new_scratch_path(spark, "output")
    )
    return PublishedFolder(spark, str(SharedPath(spark, root)))
