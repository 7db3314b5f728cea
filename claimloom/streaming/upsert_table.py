"""A keyed table that supports streaming upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from claimloom.operators.ranking import last_per_key
from claimloom.sources.published import PublishedFolder
from claimloom.sources.scratch import staging_scope

BATCHES_PER_COMPACTION = 20


class UpsertTable:
    """A merge-on-read table that exposes the latest row for each key.

    Each batch appends only its changed rows, tagged with the batch id, and readers select the latest row per key. Write
    cost is therefore proportional to the changes, and a replayed batch only adds duplicates that are dropped on read.
    The table is periodically compacted into a new version to keep reads cheap.
    """

    def __init__(self, folder: PublishedFolder, keys: Sequence[str], schema: str):
        self.folder = folder
        self.keys = keys
        self._reader = folder.spark.read.schema(f"{schema}, batch_id bigint")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop("batch_id")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within `updates`."""
        tagged_updates = updates.withColumn("batch_id", lit(batch_id).cast("long"))
        if version := self.folder.latest():
            tagged_updates.write.mode("append").parquet(version)
        else:
            self.folder.publish(tagged_updates.write.parquet)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.folder.publish(self._newest().write.parquet)

    def fed_by(
        self,
        stream: DataFrame,
        transform_fn: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, _: batch_df,
    ) -> DataStreamWriter:
        """Return a stream writer that upserts each micro-batch after applying `transform_fn(batch_df, batch_id)`."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope():
                self.upsert(transform_fn(batch_df, batch_id), batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def _newest(self) -> DataFrame:
        version = self.folder.latest()
        changelog = self._reader.parquet(version) if version else self._reader.parquet()
        return last_per_key(changelog, self.keys, ["batch_id"])
