"""Approximate nearest neighbour search using a hierarchical k-means tree.

Each item is assigned to one cell, while a query may probe several. Each tree level splits every
cell into at most ``MAX_FANOUT`` child cells, so larger inputs only add levels. Centroids are
cogrouped with their vectors in a shuffle, so nothing is broadcast and task size stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.config import DEFAULT_SEED
from cartloom.execution import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    run_concurrently,
)
from cartloom.functions.hashing import hash_to_bucket, hash_to_uniform
from cartloom.operators import vector_math
from cartloom.operators.neighbours import (
    Search,
    best_items,
    neighbours_in_cells,
    without_surplus_copies,
)

MAX_FANOUT = 1_024
TRAINING_ROWS_PER_CENTROID = 32
# Above this fraction of probed cells, replicating queries costs more than the computation saved.
MAX_PROBED_SHARE = 1 / 8


@dataclass(frozen=True)
class RecallSettings:
    """Target recall and the tolerance for estimating it.

    The number of probes needed depends on how clustered the data is. It is estimated from the exact
    neighbours of a random query sample, sized to keep the standard error within ``tolerance``.
    """

    target: float = 0.85
    tolerance: float = 0.02

    @property
    def n_queries(self) -> int:
        """Number of queries to sample when estimating recall."""
        return max(math.ceil(self.target * (1 - self.target) / self.tolerance**2), 1)


def approximate_neighbours(
    vectors: DataFrame,
    search: Search = Search(),
    recall: RecallSettings = RecallSettings(),
    cell_rows: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each vector's approximate top-k neighbours by cosine similarity, excluding itself.

    Cells target about ``cell_rows`` rows, but are only split while that reduces the search cost.
    Unclustered data therefore falls back to exact search.
    """
    items = materialize(without_surplus_copies(vectors, search.k))
    n_cells = items.count() / cell_rows
    if n_cells * MAX_PROBED_SHARE < 1:
        return best_items(vectors, items, None, search)
    n_levels = math.ceil(math.log(n_cells, MAX_FANOUT))
    fanout = math.ceil(n_cells ** (1 / n_levels))

    pairs = _sample_ground_truth_pairs(vectors, items, search, recall.n_queries, seed)
    queries, items, pairs = (
        df.selectExpr("*", "0L AS cell") for df in (vectors, items, pairs)
    )
    for depth in range(n_levels):
        level = _TreeLevel.of(items, fanout, search.block_rows, seed + depth + 1)
        pairs = materialize(level.follow(pairs))
        rank_cutoff = F.percentile("rank", recall.target ** (1 / n_levels))
        n_probes = math.ceil(pairs.agg(rank_cutoff).first()[0]) + 1
        if n_probes > fanout * MAX_PROBED_SHARE:
            if depth == 0:
                return best_items(vectors, items.drop("cell"), None, search)
            break
        pairs = pairs.filter(F.col("rank") < n_probes).drop("rank")
        steps = (
            partial(level.descend, queries, n_probes),
            partial(level.descend, items, 1),
        )
        queries, items = run_concurrently(vectors.sparkSession, steps)
    return neighbours_in_cells(queries, items, search)


@dataclass(frozen=True)
class _TreeLevel:
    """One level of the k-means tree, holding the child centroids of each ``cell``."""

    centres: DataFrame
    fanout: int
    block_rows: int

    @classmethod
    def of(
        cls, items: DataFrame, fanout: int, block_rows: int, seed: int
    ) -> _TreeLevel:
        def fit_kmeans(sample: pa.Table) -> pa.Table:
            centroids = vector_math.trained_centres(
                sample.sort_by("draw")["vector"], fanout
            )
            return pa.table(
                {"cell": sample["cell"][:1], "centres": [centroids.tobytes()]}
            )

        with_counts = items.join(
            materialize_lookup(items.groupBy("cell").count()), "cell"
        )
        randomized = with_counts.withColumn(
            "draw", hash_to_uniform(seed, "id") * F.col("count")
        )
        sample = randomized.filter(F.col("draw") < TRAINING_ROWS_PER_CENTROID * fanout)
        centroids = sample.groupBy("cell").applyInArrow(
            fit_kmeans, "cell bigint, centres binary"
        )
        return cls(materialize(centroids), fanout, block_rows)

    def descend(self, df: DataFrame, n_probes: int) -> DataFrame:
        """Replicate each row to its ``n_probes`` nearest child cells and checkpoint the result."""
        fanout = self.fanout

        def route(block: pa.Table, centroids: np.ndarray) -> pa.Table:
            child_indexes = vector_math.nearest_centres(
                block["vector"], centroids, n_probes
            )
            replicated = block.take(
                np.repeat(np.arange(len(block)), child_indexes.shape[1])
            )
            cell_ids = replicated["cell"].to_numpy() * fanout + child_indexes.ravel()
            return replicated.drop_columns("cell").append_column("cell", [cell_ids])

        # Use smaller input blocks, since each row produces n_probes output rows.
        resized_level = replace(self, block_rows=math.ceil(self.block_rows / n_probes))
        return materialize(resized_level._with_centres(df, route, df))

    def follow(self, pairs: DataFrame) -> DataFrame:
        """Route each pair to its neighbour's child cell; add that cell's ``rank`` for the query."""
        fanout = self.fanout

        def route(block: pa.Table, centroids: np.ndarray) -> pa.Table:
            child_indexes = vector_math.nearest_centres(
                block["neighbour"], centroids, 1
            )[:, 0]
            ranks = vector_math.centre_ranks(block["vector"], centroids, child_indexes)
            cell_ids = block["cell"].to_numpy() * fanout + child_indexes
            reassigned = block.drop_columns("cell").append_column("cell", [cell_ids])
            return reassigned.append_column("rank", [ranks])

        return self._with_centres(pairs, route, pairs.selectExpr("*", "0L AS rank"))

    def _with_centres(
        self,
        df: DataFrame,
        route: Callable[[pa.Table, np.ndarray], pa.Table],
        schema_df: DataFrame,
    ) -> DataFrame:
        """Apply ``route`` to size-bounded blocks of each cell's rows and the cell's centroids.

        Queries that probed an empty cell are dropped.
        """

        def process_block(block: pa.Table, model: pa.Table) -> pa.Table:
            if not len(block) or not len(model):
                return pa.table({})
            centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
                -1, len(block["vector"][0])
            )
            return route(block.drop_columns("block"), centroids)

        n_blocks = F.ceil(F.count("*") / self.block_rows).alias("n_blocks")
        block_counts = materialize_lookup(df.groupBy("cell").agg(n_blocks))
        block_id = hash_to_bucket("id", F.col("n_blocks")).alias("block")
        all_block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        blocks = df.join(block_counts, "cell").select(*df.columns, block_id)
        replicas = self.centres.join(block_counts, "cell").select(
            "cell", all_block_ids, "centres"
        )
        replicas = replicas.toDF("cell", "block", "centres")
        cogrouped = blocks.groupBy("cell", "block").cogroup(
            replicas.groupBy("cell", "block")
        )
        return cogrouped.applyInArrow(process_block, schema_df.schema.toNullable())


def _sample_ground_truth_pairs(
    vectors: DataFrame, items: DataFrame, search: Search, n_queries: int, seed: int
) -> DataFrame:
    """Pair sampled queries with their exact neighbours' vectors as ``id, vector, neighbour``."""
    sample = materialize(
        vectors.orderBy(hash_to_uniform(seed, "id"), "id").limit(n_queries)
    )
    exact = best_items(sample, items, None, search).select(
        F.col("query_id").alias("id"), "item_id"
    )
    ground_truth = broadcast_if_small(exact.join(sample, "id"), n_queries * search.k)
    pairs = items.toDF("item_id", "neighbour").join(ground_truth, "item_id")
    return materialize(pairs.select("id", "vector", "neighbour"))
