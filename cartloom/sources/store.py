"""Versioned output storage with atomic commits.

Spark's overwrite mode clears the target directory before writing, so a job that fails midway would
destroy the last good model. Instead, each write goes to a new directory and is committed by an
empty marker file of the same name under ``commits/<number>``. Readers see only committed versions.
A pointer file tracks the latest version, so reads and writes stay fast as versions accumulate.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.errors import MissingDataError
from cartloom.execution import materialize_lookup, materialize
from cartloom.operators.key_sets import KeySet
from cartloom.sources import filesystem

GLOB_CHARACTERS = "*?[]{}"
MAX_PATCHES = 20
MAX_BUCKETS = 100_000
COMPRESSION = "zstd"


class StoredTable:
    """A versioned table, model or report. Reads return the latest committed version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if set(path) & set(GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {path} as a pattern; avoid {GLOB_CHARACTERS}"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self._removers: dict[int, list[Callable[[], object]]] = {}

    def versions(self) -> dict[int, str]:
        """Return all committed version paths, oldest first. Only this method does a full listing."""
        return self._committed("*")

    def version(self, number: int) -> str | None:
        """Return the directory of a version, or None if it is not committed."""
        return self._committed(f"{number:09d}").get(number)

    def latest(self) -> int | None:
        """Return the latest committed version number, or None if there is none.

        The pointer file is written just before the commit and also records the previous version,
        so it resolves correctly no matter when a writer fails.
        """
        pointer = filesystem.read_text_file(self.spark, f"{self.path}/latest") or ""
        for number in map(int, pointer.split()):
            if self.version(number):
                return number
        return max(self.versions(), default=None)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() is not None

    def current(self) -> str:
        """Return the latest version's directory, or raise ``MissingDataError`` if there is none."""
        number = self.latest()
        if number is None:
            raise MissingDataError(
                f"Nothing is stored at {self.path}; run the job that writes it"
            )
        return self.version(number)

    def attachment(self, name: str) -> StoredTable:
        """Return a sidecar table scoped to the latest version; a new version invalidates it."""
        return StoredTable(self.spark, f"{self.current()}-{name}")

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        previous = self.latest() or 0
        number = previous + 1 if number is None else number
        name = f"v{number:09d}-{uuid.uuid4().hex[:8]}"
        commit_dir = f"{self.path}/commits/{number:09d}"
        remove_data = filesystem.reserve_path(self.spark, f"{self.path}/{name}")
        try:
            yield f"{self.path}/{name}"
        except BaseException:
            remove_data()
            raise
        commit_path = (
            f"{commit_dir}/{name}"
            if filesystem.exists(self.spark, commit_dir)
            else commit_dir
        )
        remove_commit = filesystem.reserve_path(self.spark, commit_path)
        filesystem.write_text_file(
            self.spark, f"{self.path}/latest", f"{number} {previous}"
        )
        filesystem.touch(self.spark, f"{commit_dir}/{name}")
        self._removers[number] = [remove_commit, remove_data]

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write a DataFrame as a new Parquet version and read it back."""
        with self.new_version(number) as version_dir:
            df.write.parquet(version_dir, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self) -> DataFrame:
        """Read the latest version as Parquet."""
        return self.spark.read.parquet(self.current())

    def expire(self, before: int) -> None:
        """Delete versions numbered below ``before``, but only those written by this instance."""
        for number in [number for number in self._removers if number < before]:
            for remove in self._removers.pop(number):
                remove()

    def _committed(self, version_pattern: str) -> dict[int, str]:
        markers = filesystem.glob(
            self.spark, f"{self.path}/commits/{version_pattern}/v*"
        )
        entries = (marker.split("/")[-2:] for marker in markers)
        return {int(number): f"{self.path}/{name}" for number, name in entries}


class BucketedTable(StoredTable):
    """A stored table that can be bucketed by its key, so grouping by that key avoids a shuffle.

    The files are plain Parquet. Spark keeps bucketing metadata only in its catalog, so the
    directory is temporarily registered as an external table. Dropping it leaves the files intact.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path)
        self.key = key

    def write_buckets(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Write a new version with one file per bucket and read it back."""
        with self.new_version() as version_dir, self._catalog_name() as table_name:
            writer = df.repartition(n_buckets, self.key).write.bucketBy(
                n_buckets, self.key
            )
            path = filesystem.qualify_path(self.spark, version_dir)
            writer.saveAsTable(
                table_name, "parquet", path=path, compression=COMPRESSION
            )
            filesystem.write_text_file(
                self.spark, f"{version_dir}/_buckets", str(n_buckets)
            )
        return self.read_buckets()

    def read_buckets(self) -> DataFrame:
        """Read the latest version, with one task per bucket if it is bucketed."""
        version_dir = self.current()
        df = self.spark.read.parquet(version_dir)
        n_buckets = filesystem.read_text_file(self.spark, f"{version_dir}/_buckets")
        if n_buckets is None:
            return df
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {int(n_buckets)} BUCKETS LOCATION :folder",
                {"folder": filesystem.qualify_path(self.spark, version_dir)},
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"cartloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class KeyedTable(StoredTable):
    """A stored table that supports upserts and deletes by key without a full rewrite.

    Changes are stored as patches alongside the latest version and merged on read. After
    ``MAX_PATCHES`` patches, they are compacted into a new version. Keys must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the latest version with its patches applied."""
        base_df = super().read()
        patch_dirs = self.attachment("patches").versions().values()
        if not patch_dirs:
            return base_df
        keys_df, updates_df = (
            self.spark.read.parquet(
                *(f"{patch_dir}/{subdir}" for patch_dir in patch_dirs)
            )
            for subdir in ("keys", "rows")
        )
        if len(patch_dirs) == 1:
            return (
                KeySet.of(keys_df.select(self.key))
                .drop(base_df)
                .union(updates_df.select(base_df.columns))
            )
        latest_patches = materialize_lookup(
            keys_df.groupBy(*self.key).agg(F.max("_patch").alias("_patch"))
        )
        latest_updates = updates_df.join(
            latest_patches, [*self.key, "_patch"], "left_semi"
        ).select(base_df.columns)
        return (
            KeySet.of(latest_patches.select(self.key))
            .drop(base_df)
            .union(latest_updates)
        )

    def replace(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Atomically replace all rows for the given keys, deleting keys absent from ``updates_df``."""
        keys_df = materialize(keys_df.select(self.key))
        patches = self.attachment("patches")
        if keys_df.isEmpty():
            return
        patch_number = (patches.latest() or 0) + 1
        with patches.new_version(patch_number) as patch_dir:
            for subdir, df in {"keys": keys_df, "rows": updates_df}.items():
                df.withColumn("_patch", F.lit(patch_number)).write.parquet(
                    f"{patch_dir}/{subdir}"
                )
        if patch_number >= MAX_PATCHES:
            self.write(self.read())
