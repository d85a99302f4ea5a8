"""Tests for largest differencing (Karmarkar-Karp) partitioning and sharding invariants."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartloom.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tests.support import assert_rows, collect_sorted_rows


def compute_shard_loads(weights, initial_loads):
    shard_ids = partition_by_largest_differencing(
        np.array(weights), np.array(initial_loads)
    )
    return sorted(np.bincount(shard_ids, weights, len(initial_loads)) + initial_loads)


def test_two_way_differencing_matches_karmarkar_karp_reference():
    rng = random.Random(1)
    for _ in range(30):
        weights = [rng.randint(1, 10**6) for _ in range(rng.randint(1, 25))]
        remaining = sorted(weights)
        while len(remaining) > 1:
            remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
        assert np.ptp(compute_shard_loads(weights, [0, 0])) == remaining[0]


def test_differencing_outperforms_greedy_and_accounts_for_initial_loads():
    weights = np.random.default_rng(2).integers(1000, 9000, 301).tolist()
    greedy_loads = np.zeros(7)
    for weight in sorted(weights, reverse=True):
        greedy_loads[greedy_loads.argmin()] += weight
    assert np.ptp(compute_shard_loads(weights, [0] * 7)) < np.ptp(greedy_loads) / 4
    assert compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0]) == [8, 11, 11]
    assert compute_shard_loads([5, 5, 4, 3, 3], [10, 0, 0]) == [9, 10, 11]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_hot, n_overfull", [(20, 0), (600, 1)])
def test_blockwise_assignment_balances_skewed_groups(spark, n_hot, n_overfull):
    rng = random.Random(3)
    texts = [
        f"{i}" + "é" * int(rng.lognormvariate(4, 1)) for i in range(1200)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts + ["hot" * 300] * n_hot),
        (0, texts[0]),
        (None, "anonymous"),
    ]
    docs = corpus(spark, rows)
    shards = assign_shards(docs, 5, block_groups=150, text=F.col("text"))
    assignments = shards.collect()
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 8, text) for doc_id, text in rows
    ]
    assert_rows([row[:3] for row in assignments], expected_sizes)

    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text or "", row.shard) for row in assignments}) == len(
        {t or "" for _, t in rows}
    )
    assert len(loads) == 5 and np.ptp(sorted(loads.values())[: 5 - n_overfull]) <= 40
    rerun_df = assign_shards(docs.coalesce(1), 5, block_groups=150, text=F.col("text"))
    assert_rows(rerun_df, assignments)


@pytest.mark.usefixtures("many_partitions")
def test_writes_full_rows_in_slot_order(spark, tmp_path):
    texts = [f"{i}" * (i % 50) for i in range(300)] + EDGE_CASE_TEXTS
    docs = corpus(
        spark, [*enumerate(texts), (1, texts[1]), (1, "same id"), (None, "anonymous")]
    )
    output_dir = tmp_path / "shards"
    totals = write_shards(docs, str(output_dir), 3).collect()
    assignments = assign_shards(docs, 3, text=F.col("text")).orderBy("slot").collect()
    assert len(totals) == 3
    for shard, n_rows, n_bytes in totals:
        files = sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        actual = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        expected = [row for row in assignments if row.shard == shard]
        assert [(r["doc_id"], r["text"]) for r in actual] == [
            (r.doc_id, r.text) for r in expected
        ]
        assert list(actual[0]) == docs.drop("shard").columns
        assert (n_rows, n_bytes) == (len(expected), sum(row.size for row in expected))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(output_dir), 3)
    assert write_shards(corpus(spark, []), str(tmp_path / "empty"), 3).collect() == []


def test_supports_custom_grouping_key_and_empty_shards(spark):
    docs = corpus(spark, [(i, "x" * i) for i in range(10)])
    by_parity = (
        assign_shards(docs, 4, F.col("doc_id") % 2).groupBy("shard").sum("doc_id")
    )
    assert sorted(total for _, total in collect_sorted_rows(by_parity)) == [20, 25]
    assert assign_shards(corpus(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(docs, 0)
