"""Tests for ranking metrics and business projections against hand-computed values."""

from math import log2, nextafter

import pytest

from cartloom.operators import evaluation
from tests.support import assert_rows


@pytest.fixture
def lists(spark):
    products = {1: [1, 2, 3], 2: [4, 5, 6], 3: [8]}
    rows = [
        ("m", user, pos, p)
        for user in products
        for pos, p in enumerate(products[user], 1)
    ]
    return spark.createDataFrame(
        rows, "model string, user_id bigint, pos int, product_id bigint"
    )


@pytest.fixture
def truth(spark):
    rows = [(1, 2, 2), (1, 9, 1), (2, 7, 1), (4, 1, 8)]
    return spark.createDataFrame(
        rows, "user_id bigint, product_id bigint, n_lines bigint"
    )


def test_metrics_include_only_users_with_recommendations_and_ground_truth(
    spark, lists, truth
):
    ndcg = (1 / log2(3)) / (1 + 1 / log2(3)) / 2
    assert_rows(
        evaluation.compare_models(lists, truth, spark.range(10), [0, 1, 3, 20]),
        [
            ("m", 0, 2, 0.0, 0.0, 0.0, 0.0, 0.7),
            ("m", 1, 2, 0.0, 0.0, 0.0, 0.0, 0.7),
            ("m", 3, 2, 1 / 6, 0.25, ndcg, 0.5, 0.7),
            ("m", 20, 2, 1 / 40, 0.25, ndcg, 0.5, 0.7),
        ],
    )


def test_disjoint_users_return_no_rows_and_empty_catalog_has_zero_coverage(
    spark, lists, truth
):
    assert evaluation.compare_models(
        lists, truth.filter("user_id = 4"), spark.range(10)
    ).isEmpty()
    assert_rows(
        evaluation.compute_catalog_coverage(lists, spark.range(0)), [("m", 0.0)]
    )
