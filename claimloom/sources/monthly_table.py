"""A month-partitioned table that supports partition-level reads and overwrites."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format

from claimloom.sources.jvm import SharedPath
from claimloom.sources.published import RETAINED_VERSIONS, PublishedFolder

PARTITION_COLUMN = "part"


def month_partition(date_col: Column | str) -> Column:
    """Return the monthly partition value (yyyy-MM) for a date column."""
    return date_format(date_col, "yyyy-MM")


class MonthlyTable:
    """A versioned table with the given schema, partitioned by `partition_expr`.

    Each write publishes a version containing only the affected partitions, and each partition is read from the latest
    version that contains it. Other partitions are neither read nor rewritten, and an interrupted write has no effect.
    Concurrent writes are not supported. Like `PublishedFolder`, an instance deletes only superseded data that it wrote.
    """

    def __init__(self, folder: PublishedFolder, schema: str, partition_expr: Column):
        self.folder = PublishedFolder(folder.spark, folder.root, kept_versions=None)
        self.part = partition_expr
        self._schema = schema
        self._own_copies: dict[str, list[str]] = defaultdict(list)

    def parts(self) -> dict[str, str]:
        """Return a mapping from each partition value to its current path."""
        return {
            partition: path
            for version in self.folder.versions()
            for partition, path in self._parts_in(version).items()
        }

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def read(self, partitions: Iterable[str]) -> DataFrame:
        """Read the current rows of the given partitions."""
        paths = self.parts()
        return self.folder.spark.read.schema(self._schema).parquet(
            *(paths[partition] for partition in partitions if partition in paths)
        )

    def replace_parts(self, df: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        version = self.folder.publish(
            df.withColumn(PARTITION_COLUMN, self.part)
            .write.partitionBy(PARTITION_COLUMN)
            .parquet,
            run_id,
        )
        for partition, path in self._parts_in(version).items():
            self._own_copies[partition].append(path)
            if len(self._own_copies[partition]) > RETAINED_VERSIONS:
                SharedPath(
                    self.folder.spark, self._own_copies[partition].pop(0)
                ).delete()

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, for a retention policy to delete."""
        paths = {
            path
            for version in self.folder.versions()
            for path in self._parts_in(version).values()
        }
        return sorted(paths - set(self.parts().values()))

    def _parts_in(self, version: str) -> dict[str, str]:
        prefix = f"{PARTITION_COLUMN}="
        children = SharedPath(self.folder.spark, version).children()
        return {
            child.removeprefix(prefix): f"{version}/{child}"
            for child in children
            if child.startswith(prefix)
        }
