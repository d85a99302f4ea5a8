"""Helpers for scratch paths, checkpointing, caching, size-checked broadcasts and skew detection."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 1_000_000
MAX_LISTED_HOT_KEYS = 1_000
PROBE_HITS = 100
ROWS_PER_TASK = 1_000_000

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, int], Column | None]] = (
    WeakKeyDictionary()
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cartloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/cartloom-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_release_shuffles(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame and clean up its upstream shuffle files.

    These files would otherwise stay on the executors' disks until garbage collection.
    """
    checkpointed = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def materialize_across_cores(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame with at least one partition per core.

    Spark sizes partitions by bytes, so small but compute-heavy rows would get too few tasks.
    """
    frame, n_cores = (
        materialize(frame),
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        frame
        if frame.rdd.getNumPartitions() >= n_cores
        else materialize(frame.repartition(n_cores))
    )


def repartition_by_row_count(frame: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with ``n_rows``, an upper bound on the rows.

    Spark sizes partitions by compressed bytes and caps their number. Narrow numeric rows take
    many times their compressed size once they are grouped.
    """
    return frame.repartition(compute_num_partitions(frame.sparkSession, n_rows), *keys)


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds the rows per task and uses every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame within the row limit; leave larger ones to a shuffle join."""
    return F.broadcast(frame) if n_rows <= MAX_BROADCAST_ROWS else frame


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, adding a broadcast hint if it is small."""
    frame = materialize(frame)
    return broadcast_if_small(frame, frame.count())


def build_hot_key_filter(
    frame: DataFrame, key: str, row_threshold: int
) -> Column | None:
    """Return a predicate for keys with about ``row_threshold`` rows or more, or None if none exist.

    Hot keys are detected from a small sample of one column, with minimal shuffling. A key with
    twice ``row_threshold`` rows is missed with probability below 1e-14. If there are too many hot
    keys to list, every key is treated as hot. The predicate affects only the plan, never the
    results. It is cached per DataFrame, key and threshold, so repeated calls do not resample.
    """
    predicates = _hot_key_cache.setdefault(frame, {})
    if (key, row_threshold) not in predicates:
        predicates[key, row_threshold] = _probe(frame, key, row_threshold)
    return predicates[key, row_threshold]


def _probe(frame: DataFrame, key: str, row_threshold: int) -> Column | None:
    fraction = min(1.0, PROBE_HITS / row_threshold)
    sample_counts = (
        frame.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= row_threshold * fraction).take(
        MAX_LISTED_HOT_KEYS + 1
    )
    if len(hot_keys) > MAX_LISTED_HOT_KEYS:
        return F.lit(True)
    return (
        F.isnotnull(key) & F.col(key).isin([row[key] for row in hot_keys])
        if hot_keys
        else None
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently so that short stages share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
