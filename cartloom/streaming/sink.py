"""A streaming sink that applies each micro-batch to a stored table exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartloom.config import StreamSettings
from cartloom.errors import MissingDataError
from cartloom.execution import cached
from cartloom.sources.store import StoredTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_STATE_PARTITIONS = 8

BatchTransform = Callable[[DataFrame, int], DataFrame]

_stream_start_lock = threading.Lock()


class LiveTable:
    """A merge-on-read table: a snapshot plus later micro-batch changes, combined by ``merge``.

    Each micro-batch writes only its own changes, versioned by batch number, so its cost does not
    grow with table size or age, and replays are idempotent. Without ``merge`` the table is
    append-only: each snapshot holds only the rows since the previous one, and all are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.merge = merge
        self.snapshots = StoredTable(spark, f"{path}/snapshots")
        self.changes = StoredTable(spark, f"{path}/changes")

    def start_from(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot unless a snapshot already exists."""
        if not self.snapshots.exists():
            self.snapshots.write(build_snapshot(), number=0)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        snapshot_version = self.snapshots.latest()
        if snapshot_version is None:
            raise MissingDataError(
                f"Nothing is stored at {self.path}; start its stream first"
            )
        change_paths = self._changes_after(snapshot_version)
        if self.merge:
            df = self.spark.read.parquet(
                self.snapshots.version(snapshot_version), *change_paths
            )
            return self.merge(df) if change_paths else df
        snapshot_paths = (
            path
            for n, path in self.snapshots.versions().items()
            if n <= snapshot_version
        )
        return self.spark.read.parquet(*snapshot_paths, *change_paths)

    def store(
        self,
        version: int,
        compute_changes: Callable[[], DataFrame],
        settings: StreamSettings,
    ) -> None:
        """Commit a micro-batch's changes unless already committed, and compact when due."""
        if not self.changes.version(version):
            self.changes.write(compute_changes(), version)
        snapshot_version = self.snapshots.latest()
        if version - snapshot_version < settings.snapshot_every:
            return
        df = (
            self.read()
            if self.merge
            else self.spark.read.parquet(*self._changes_after(snapshot_version))
        )
        self.snapshots.write(df.hint("rebalance"), version)
        if not settings.keep_history:
            self.changes.expire(before=snapshot_version + 1)
            if self.merge:
                self.snapshots.expire(before=snapshot_version)

    def _changes_after(self, version: int) -> list[str]:
        latest_version = self.changes.latest() or 0
        return [self.changes.version(n) for n in range(version + 1, latest_version + 1)]

    def follow(
        self,
        stream: DataFrame,
        transform: BatchTransform,
        settings: StreamSettings,
        after_batch: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream, writing ``transform(batch_df, version)`` for each batch."""
        empty_df = self.spark.createDataFrame([], stream.schema).limit(0)
        self.start_from(lambda: transform(empty_df, 0))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            with cached(batch_df):
                # State is only committed when the batch is fully consumed, including on replay.
                batch_df.count()
                self.store(version, lambda: transform(batch_df, version), settings)
            if after_batch:
                after_batch()

        with _apply_stream_settings(self.spark, settings.state_partitions):
            return (
                stream.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(**settings.trigger)
                .start()
            )


@contextmanager
def _apply_stream_settings(
    spark: SparkSession, state_partitions: int
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a starting query copies them."""
    num_partitions = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    defaults = {**STATE_STORE_SETTINGS, SHUFFLE_PARTITIONS: str(num_partitions)}
    with _stream_start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in defaults}
        for key, value in original_conf.items():
            spark.conf.set(key, value or defaults[key])
        if state_partitions:
            spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
