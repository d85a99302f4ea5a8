"""Size-balanced sharding with Karmarkar-Karp differencing, keeping each group in one shard.

Groups are assigned in phases, heaviest first. Each phase is split into bounded blocks that tasks
partition in parallel. Each block includes its share of the imbalance from earlier phases as an
extra partial partition, so lighter groups offset the skew caused by heavier ones.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.arrays import lengths_to_offsets, find_roots
from cartloom.llm.corpus import text_or_empty
from cartloom.llm.joins import join_groups
from cartloom.operators.ranking import with_index

GROUPS_PER_BLOCK = 16_384
MIN_GROUPS_PER_SHARD = 16
ROW_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    block_groups: int = GROUPS_PER_BLOCK,
    **extra_columns: Column,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``extra_columns``, ``shard`` and ``slot`` for each input row.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 8. Rows with the same
    ``group_key`` (the text by default; null equals empty) share a shard, even if the group or one
    long text makes it oversized; the other shards are then balanced among themselves. Slots are
    consecutive from 0, ordered by id with nulls first, and duplicate rows each get their own. Ties
    in weight are broken by group digest. Other columns are ignored; empty input returns no rows.
    """
    aliased = (column.alias(name) for name, column in extra_columns.items())
    rows = materialize(
        docs.select("doc_id", _size(), *aliased, _hash_group_key(group_key))
    )
    assignments, row_counts = _assign_groups_to_shards(rows, n_shards, block_groups)

    sharded = join_groups(rows, assignments, "digest").drop("weight", "group_size")
    ranked = with_index(sharded, ["shard", "doc_id", "digest"], "slot")
    shard_offset = F.lit(lengths_to_offsets(row_counts))[F.col("shard")]
    return ranked.select(
        "doc_id",
        "size",
        *extra_columns,
        "shard",
        (F.col("slot") - shard_offset).alias("slot"),
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, group_key: Column | None = None
) -> DataFrame:
    """Write the shards of ``assign_shards`` as Parquet; return their ``n_rows`` and ``n_bytes``.

    Shard N is written to the partition ``shard=N``, whose files, sorted by name, contain its full
    rows in slot order. Large shards are written by multiple tasks. An existing ``shard`` column is
    replaced, and empty shards produce no directory or result row. Fails if ``output_dir`` exists.
    """
    assignments, _ = _assign_groups_to_shards(
        docs.select(_size(), _hash_group_key(group_key)), n_shards, GROUPS_PER_BLOCK
    )
    keyed = docs.select(
        _hash_group_key(group_key), F.struct("*").dropFields("shard").alias("row")
    )
    ordered = join_groups(keyed, assignments, "digest").orderBy(
        "shard", "row.doc_id", "digest"
    )
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(output_dir)
    return assignments.groupBy("shard").agg(
        F.sum("group_size").alias("n_rows"), F.sum("weight").alias("n_bytes")
    )


def partition_by_largest_differencing(
    weights: np.ndarray, initial_loads: np.ndarray
) -> np.ndarray:
    """Assign each weight to a part by largest differencing, given the parts' initial loads.

    Every weight starts as its own partial partition. The two with the largest spreads are merged,
    pairing the heaviest subset of one with the lightest of the other, until one remains.
    """
    n_items = len(weights)
    n_parts = len(initial_loads)
    # A subset's id is its highest node. Node 0 is the empty subset, followed by items, then parts.
    parents = np.arange(1 + n_items + n_parts)
    order = np.argsort(initial_loads, kind="stable")
    partitions = {0: (initial_loads[order], 1 + n_items + order)}
    heap = [(-weight, node) for node, weight in enumerate(weights.tolist(), start=1)]
    heap.append((-int(np.ptp(initial_loads)), 0))
    heapq.heapify(heap)

    def pop_max_spread() -> tuple[int, np.ndarray, np.ndarray]:
        _, key = heapq.heappop(heap)
        if key in partitions:
            return key, *partitions.pop(key)
        loads, subsets = np.zeros((2, n_parts), np.int64)
        loads[-1], subsets[-1] = weights[key - 1], key
        return key, loads, subsets

    while len(heap) > 1:
        (key, loads, subsets), (_, other_loads, other_subsets) = (
            pop_max_spread(),
            pop_max_spread(),
        )
        loads, merged = loads + other_loads[::-1], np.maximum(
            subsets, other_subsets[::-1]
        )
        parents[np.minimum(subsets, other_subsets[::-1])] = merged
        order = loads.argsort(kind="stable")
        partitions[key] = loads[order], merged[order]
        heapq.heappush(heap, (int(loads[order[0]] - loads[order[-1]]), key))
    return (find_roots(parents)[1 : 1 + n_items] - 1 - n_items).astype(np.int32)


def _size() -> Column:
    return (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )


def _hash_group_key(group_key: Column | None) -> Column:
    key = F.coalesce(
        (F.col("text") if group_key is None else group_key).cast("string"), F.lit("")
    )
    return F.unhex(F.md5(key)).alias("digest")


def _assign_groups_to_shards(
    rows: DataFrame, n_shards: int, block_groups: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the shard assignment of each group and the row count of each shard."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    groups = materialize(
        rows.groupBy("digest").agg(
            F.sum("size").alias("weight"), F.count("*").alias("group_size")
        )
    )
    block_groups = max(block_groups, MIN_GROUPS_PER_SHARD * n_shards)
    loads, row_counts = np.zeros((2, n_shards), np.int64)
    assignments = groups.limit(0).withColumn("shard", F.lit(0))
    for phase in _split_into_phases(groups, n_shards, block_groups):
        n_groups, weight = _get_count_and_weight(phase)
        if not n_groups:
            continue
        phase = materialize(
            _assign_phase_to_shards(
                phase, math.ceil(n_groups / block_groups), weight, loads
            )
        )
        for shard, n_bytes, n_rows in (
            phase.groupBy("shard").sum("weight", "group_size").collect()
        ):
            loads[shard] += n_bytes
            row_counts[shard] += n_rows
        assignments = assignments.unionByName(phase)
    return assignments, row_counts


def _split_into_phases(
    groups: DataFrame, n_shards: int, block_groups: int
) -> list[DataFrame]:
    """Split into groups too heavy to balance in a block, the bulk, and a final balancing block."""
    n_groups, weight = _get_count_and_weight(groups)
    if n_groups <= block_groups:
        return [groups]
    # A quarter of a block's per-shard load. This is at least 4x the mean, so few groups exceed it.
    is_heavy = F.col("weight") > weight / n_groups * block_groups / (4 * n_shards)
    is_final = F.crc32("digest") % math.ceil(n_groups / block_groups) == 0
    light_phases = [
        groups.filter(~is_heavy & ~is_final),
        groups.filter(~is_heavy & is_final),
    ]
    return (
        _split_into_phases(groups.filter(is_heavy), n_shards, block_groups)
        + light_phases
    )


def _get_count_and_weight(groups: DataFrame) -> tuple[int, int]:
    return groups.agg(F.count("*"), F.sum("weight")).first()


def _assign_phase_to_shards(
    phase: DataFrame, n_blocks: int, weight: int, loads: np.ndarray
) -> DataFrame:
    # Water-filling: the phase raises the lightest shards to this load; shards above it get nothing.
    target_load = (
        (np.cumsum(np.sort(loads)) + weight) / np.arange(1, len(loads) + 1)
    ).min()
    imbalance_per_byte = (np.minimum(loads, target_load) - loads.min()) / weight
    open_shards = np.flatnonzero(loads < target_load).astype(np.int32)

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("digest")
        weights = block["weight"].to_numpy()
        initial_loads = np.rint(imbalance_per_byte[open_shards] * weights.sum()).astype(
            np.int64
        )
        return block.append_column(
            "shard",
            pa.array(
                open_shards[partition_by_largest_differencing(weights, initial_loads)]
            ),
        )

    blocks = phase.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
    schema = "digest binary, weight long, group_size long, shard int"
    return blocks.groupBy("block").applyInArrow(assign_block, schema)
