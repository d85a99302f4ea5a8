"""Streaming source for the production feed, and stateful transformations shared by the jobs.

Lines can arrive arbitrarily late, so no watermark can expire state. State is therefore kept on disk
in RocksDB, where a micro-batch accesses only its own keys. Only that state determines what is new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.sources import filesystem
from cartloom.sources.csv_files import STRICT_READ_OPTIONS
from cartloom.sources.schemas import LIVE_LINES
from cartloom.sources.tables import SourceTables


def read_feed(source: SourceTables, files_per_batch: int) -> DataFrame:
    """Stream the feed with its declared schema; fail fast if the feed or a column is missing."""
    path = source.path(LIVE_LINES)
    if not filesystem.is_empty_folder(source.spark, path):
        source.read(LIVE_LINES)
    reader = source.spark.readStream.format(source.file_format).schema(
        LIVE_LINES.schema
    )
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    if source.file_format == "csv":
        reader = reader.options(**STRICT_READ_OPTIONS)
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, _, name = path.rpartition("/")
    return reader.load(f"{parent_dir}/{{{name}}}")


def deduplicate_lines(stream: DataFrame) -> DataFrame:
    """Deduplicate by line id, emitting each line in the micro-batch where its id first appears."""
    return stream.dropDuplicates(list(LIVE_LINES.key))


def track_updated_baskets(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each basket that has lines in a micro-batch, with its cumulative ``items``.

    A basket's state is its set of products, so it is bounded by catalog size, not by line count.
    """
    return stream.groupBy(*key_cols).agg(F.collect_set("product_id").alias("items"))


def build_basket_events(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit updated baskets, plus one row per product ``added`` to a basket for the first time.

    ``added`` is null on basket rows. :func:`get_baskets_with_new_items` aggregates a batch's rows.
    """
    additions = stream.select(
        *key_cols, F.col("product_id").alias("added")
    ).dropDuplicates()
    return track_updated_baskets(stream, key_cols).unionByName(
        additions, allowMissingColumns=True
    )


def get_baskets_with_new_items(events: DataFrame) -> DataFrame:
    """Return baskets that gained items in a micro-batch, with their item sets before and after."""
    key_cols = events.drop("added", "items").columns
    items_after = F.first(F.when(F.isnull("added"), F.col("items")), ignorenulls=True)
    return (
        events.groupBy(*key_cols)
        .agg(
            F.array_except(items_after, F.collect_list("added")).alias("before"),
            items_after.alias("after"),
        )
        .filter(F.size("after") > F.size("before"))
    )
