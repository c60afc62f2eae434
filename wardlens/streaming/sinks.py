"""Streaming table sinks that resume from a checkpoint without data loss or duplicates."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlens.operators.ordering import latest_per_key
from wardlens.session import temporary_settings
from wardlens.sources import files
from wardlens.sources.releases import find_latest, history, publish

# Number of deltas that a keyed table accumulates before they are compacted into a new snapshot.
COMPACTION_THRESHOLD = 16
# Deduplication state holds every request ID, so it must not be limited by the heap size.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


class Sink(ABC):
    """Base class for sinks that store a stream's output table and checkpoint under one directory."""

    def __init__(self, stream: DataFrame, base_dir: str):
        self.stream = stream
        self.spark = stream.sparkSession
        self.table = f"{base_dir}/table"
        self.progress = f"{base_dir}/progress"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, fully configured except for the checkpoint location and trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(*paths)


class AppendSink(Sink):
    """Append every row exactly once, relying on Spark's file sink to hide the files of uncommitted batches.

    Output is partitioned by ``partition_by``, and each micro-batch commits atomically across partitions.
    """

    def __init__(
        self, stream: DataFrame, base_dir: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, base_dir)
        self.partition_by = partition_by

    def writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.table)
        )

    def read(self) -> DataFrame:
        return self._read_paths(
            [self.table] if files.exists(self.spark, self.table) else []
        )


class OverwriteSink(Sink):
    """Publish a full snapshot of a low-cardinality streaming aggregation after each micro-batch."""

    def writer(self) -> DataStreamWriter:
        def write_snapshot(result_df: DataFrame, _batch_id: int) -> None:
            with publish(self.spark, self.table) as release:
                release.write("snapshot", result_df)

        return self.stream.writeStream.outputMode("complete").foreachBatch(
            write_snapshot
        )

    def read(self) -> DataFrame:
        release = find_latest(self.spark, self.table)
        return self._read_paths([f"{release.path}/snapshot"] if release else [])


class UpsertSink(Sink):
    """Keep the latest row per key, ordered by ``newest_by``, in a merge-on-read table.

    To avoid rewriting the full table for every micro-batch, each one publishes only a delta
    (``changes``). Readers merge the deltas with the latest ``snapshot``, and periodic compaction
    stores the result as a new snapshot. The merge is idempotent and independent of arrival order,
    so late rows and replayed batches need neither a watermark nor streaming state.
    """

    def __init__(
        self,
        stream: DataFrame,
        base_dir: str,
        key: str,
        newest_by: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(stream, base_dir)
        self.key = [key]
        self.newest_by = newest_by
        self.compact_after = compact_after

    def _live_parts(self) -> list[str]:
        paths = []
        for release in history(self.spark, self.table):
            if release.has("snapshot"):
                return [*paths, f"{release.path}/snapshot"]
            paths.append(f"{release.path}/changes")
        return paths

    def upsert(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the table."""
        paths = self._live_parts()
        is_snapshot = not paths or len(paths) > self.compact_after
        if is_snapshot and paths:
            batch_df = batch_df.unionByName(self._read_paths(paths))
        with publish(self.spark, self.table) as release:
            release.write(
                "snapshot" if is_snapshot else "changes",
                latest_per_key(batch_df, self.key, self.newest_by),
            )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        paths = self._live_parts()
        df = self._read_paths(paths)
        return latest_per_key(df, self.key, self.newest_by) if len(paths) > 1 else df


def run(*sinks: Sink, every: str | None = None) -> None:
    """Run each sink's streaming query over all input added since its last run.

    With a trigger interval ``every``, such as ``"1 minute"``, keep polling until the queries are stopped or one fails.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for sink in sinks:
            with temporary_settings(sink.spark, ROCKSDB_STATE_STORE_SETTINGS):
                queries.append(
                    sink.writer()
                    .option("checkpointLocation", sink.progress)
                    .trigger(**trigger)
                    .start()
                )
        # Poll round-robin so that a failure in any query surfaces while the others are still running.
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
