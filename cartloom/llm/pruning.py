"""Lossless pruning of large LSH buckets whose texts are similar but below the threshold.

Pages built from one template hash to the same buckets without being near duplicates, and comparing
all pairs would be quadratic. Two components can only share shingles that occur in more than one
component. Counting those takes linear time and bounds the size of any set a given set can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.execution import materialize_lookup, materialize
from cartloom.llm.arrays import offsets_to_parent_indices
from cartloom.llm.blocks import iter_text_blocks
from cartloom.llm.joins import lookup_rows, join_groups


def filter_linkable_members(
    members: DataFrame, profiles: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the (``bucket``, ``node``, ``component``) rows that may link components in a bucket.

    Sets of sizes a and b that share s shingles are linked if (100 + p) s >= p (a + b), where p is
    ``min_percent``. This gives each set a maximum match size. A member is kept if its bucket
    contains a set such that each of the two is within the other's maximum.
    """
    max_match_size = F.expr(
        f"(100 + {min_percent}) * n_common div {min_percent} - size"
    )
    limits = _count_shared_shingles(members, profiles).select(
        "node", "size", max_match_size.alias("largest")
    )
    with_limits = members.join(materialize_lookup(limits), "node")

    # Aggregate to one row per bucket and distinct size, regardless of the number of members.
    candidate = F.struct("size", "largest")
    probe = F.struct(
        F.col("largest").alias("size"), F.lit(None).cast("long").alias("largest")
    )
    running_max = (
        with_limits.select("bucket", F.inline(F.array(candidate, probe)))
        .groupBy("bucket", "size")
        .agg(F.max("largest").alias("largest"), F.count("*").alias("group_size"))
        .select(
            F.struct("bucket", "size").alias("step"),
            "group_size",
            F.max("largest")
            .over(Window.partitionBy("bucket").orderBy("size"))
            .alias("welcome"),
        )
    )
    keyed = with_limits.withColumn(
        "step", F.struct("bucket", F.col("largest").alias("size"))
    )
    joined = join_groups(keyed, materialize(running_max), "step")
    return joined.filter(F.col("size") <= F.col("welcome")).select(members.columns)


def _count_shared_shingles(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``node``, ``size`` and ``n_common``, its count of shingles in other components too."""
    nodes = members.select("node", "component").distinct()
    sets = lookup_rows(profiles, nodes, "node").select("node", "component", "shingles")
    exploded = sets.mapInArrow(
        _explode_shingles, "node long, component long, size long, shingle long"
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("group_size"),
        (F.min("component") != F.max("component")).alias("is_common"),
    )
    shared = join_groups(
        exploded, materialize(shingle_stats.filter("is_common")), "shingle"
    )
    return shared.groupBy("node", "size").agg(F.count("*").alias("n_common"))


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["shingles"]):
            offsets = block.bounds // 8
            parent_indices = offsets_to_parent_indices(offsets)
            yield pa.record_batch(
                {
                    "node": batch["node"][rows].take(parent_indices),
                    "component": batch["component"][rows].take(parent_indices),
                    "size": np.diff(offsets)[parent_indices],
                    "shingle": np.frombuffer(block.units.tobytes(), np.int64),
                }
            )
