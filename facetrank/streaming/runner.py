"""Run checkpointed streaming queries that write to a directory of tables and can resume after any interruption."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from facetrank.runtime import files, scratch
from facetrank.sources import parquet
from facetrank.sources.literals import literal_table
from facetrank.sources.versions import ROWS_PER_BUCKET, KeyedTable, VersionedStore

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk and reads only the keys in each batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count for progress reports costs an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose tables and checkpoint share one `folder`, because neither is valid without the other.

    With a `poll_interval` such as "1 minute", the job runs until it is stopped. Without one, it
    processes all available data and returns.
    """

    spark: SparkSession
    folder: str
    poll_interval: str | None = None
    bucket_rows: int = ROWS_PER_BUCKET

    @cached_property
    def summaries(self) -> VersionedStore:
        """The versioned store for tables that micro-batches upsert by key."""
        return VersionedStore(self.spark, self.folder, self.bucket_rows)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a restart."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # Materialize first so that state is updated only once, however often the handler reads the batch.
            # Read it back in the caller's session, because the stream's session has adaptive execution disabled.
            with scratch.scope(self.spark):
                process_batch(scratch.materialize(batch, self.spark), batch_id)

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.path("checkpoint")
        )
        with _use_rocksdb_state_store(self.spark):
            query = writer.trigger(**trigger).foreachBatch(on_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self,
        table: KeyedTable,
        stream: DataFrame,
        compute_updates: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
        output_mode: str = "append",
    ) -> DataFrame:
        """Incrementally upsert a stream into a table and return the table.

        `merge` receives the union of `compute_updates(batch)` and the existing rows with the same keys, and returns
        the new rows for those keys. The manifest records the last committed batch ID, so replays are idempotent.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > self.summaries.manifest().get("last_batch", -1):
                updates = scratch.materialize(compute_updates(batch))
                combined = updates.unionByName(
                    self.summaries.look_up(table, updates).select(updates.columns)
                )
                self.summaries.replace(
                    updates,
                    {table: scratch.materialize(merge(combined))},
                    last_batch=batch_id,
                )

        self.run(stream, upsert_batch, output_mode)
        return self.summaries.read(table)

    def path(self, *segments: str) -> str:
        return files.join(self.folder, *segments)

    def write_batch(self, table: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append rows to a table and read them back. Each batch has its own partition, which a replay overwrites."""
        return parquet.write_and_reload(rows, self.path(table, f"batch={batch_id}"))

    def has_batch(self, table: str, batch_id: int) -> bool:
        """Return whether `write_batch` completed for this batch."""
        return parquet.is_complete(self.spark, self.path(table, f"batch={batch_id}"))

    def read(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table, or return an empty DataFrame if no batch has been written yet."""
        if not files.exists(self.spark, self.path(table)):
            return literal_table(self.spark, [], schema)
        return parquet.read_table(self.spark, self.path(table), schema)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `query_id`. There is no watermark, so late requests are neither lost nor duplicated."""
    return requests.dropDuplicates(["query_id"])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings, without overriding any that the user has set.

    A streaming query copies the session configuration when it starts, so they can be unset afterwards.
    """
    with _STREAM_START_LOCK:
        missing_keys = _ROCKSDB_STATE_CONF.keys() - spark.conf.getAll.keys()
        for key in missing_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
