"""Tests for nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from cartloom.operators import cell_search
from tests.support import assert_rows


def make_vectors_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id bigint, vector array<double>"
    )


def compute_expected_top_k(scores, k, is_allowed):
    rows = []
    for query, row in enumerate(scores):
        ranked = sorted(
            (-round(s, 9), item)
            for item, s in enumerate(row)
            if is_allowed(query, item)
        )
        rows += [
            (query, item, row[item], pos) for pos, (_, item) in enumerate(ranked[:k], 1)
        ]
    return rows


def compute_cosine_similarities(matrix):
    normalized = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )
    return normalized @ normalized.T


def test_search_is_exact_for_unclustered_vectors(spark):
    matrix = np.random.default_rng(4).normal(size=(300, 64))
    neighbours = cell_search.approximate_neighbours(
        make_vectors_df(spark, matrix), cell_rows=20
    )
    assert_rows(
        neighbours,
        compute_expected_top_k(
            compute_cosine_similarities(matrix), 10, lambda query, item: query != item
        ),
    )


def test_block_size_is_bounded_when_rows_are_replicated_across_cells(
    spark, monkeypatch
):
    matrix = np.random.default_rng(5).normal(size=(400, 4))
    vectors = make_vectors_df(spark, matrix).selectExpr("*", "0L AS cell")
    tree_level = cell_search._TreeLevel.of(vectors, fanout=10, block_rows=400, seed=1)
    original_nearest_centres = cell_search.vector_math.nearest_centres

    def nearest_centres_with_limit(block, centres, n):
        if len(block) * n > 800:
            raise MemoryError
        return original_nearest_centres(block, centres, n)

    monkeypatch.setattr(
        cell_search.vector_math, "nearest_centres", nearest_centres_with_limit
    )
    assert tree_level.descend(vectors, 8).distinct().count() == 8 * 400
