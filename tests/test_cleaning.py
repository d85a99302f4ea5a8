"""Tests for validation, deduplication, basket size filtering and time features."""

import queue

import pytest
from pyspark.sql import functions as F
from cartloom.errors import MissingColumnsError
from cartloom.jobs import datasets
from cartloom.operators import cleaning, matrices, shoppers
from tests.support import assert_rows, collect_sorted_rows

COLUMNS = """order_id bigint, user_id bigint, product_id bigint, reordered int, order_dow int,
    order_hour_of_day int, add_to_cart_order int, days_since_prior_order float"""
LINES = [
    (1, 7, 11, 0, 0, 9, 1, None),
    (1, 7, 12, 0, 0, 9, 2, None),
    (2, 7, 11, 1, 4, 19, 1, 9.0),
    (2, 7, 13, 0, 4, 19, 2, 9.0),
    (2, 7, 14, 0, 4, 19, 3, 9.0),
    (3, 8, 11, 0, 2, 13, 1, None),
]


@pytest.fixture
def flat(spark):
    return spark.createDataFrame(LINES, COLUMNS)


def test_missing_required_columns_fail_fast(flat):
    with pytest.raises(
        MissingColumnsError, match=r"\['user_id', 'order_dow'\]; available: \['order"
    ):
        cleaning.clean_flat_table(flat.drop("user_id", "order_dow"))


def test_deduplication_keeps_first_line_added_to_cart(spark, flat):
    duplicates = [
        LINES[0],
        (1, 7, 12, 1, 0, 9, 2, None),
        (2, 7, 11, 0, 4, 19, None, 9.0),
    ]
    duplicated_df = spark.createDataFrame(duplicates + LINES, COLUMNS)
    assert_rows(cleaning.deduplicate_order_lines(duplicated_df), LINES)
    assert_rows(cleaning.deduplicate_order_lines(flat), LINES)
    assert (
        cleaning.deduplicate_order_lines(
            duplicated_df.select("order_id", "product_id")
        ).count()
        == 6
    )


@pytest.mark.parametrize(
    "min_products, kept", [(1, {1, 2, 3}), (2, {1, 2}), (3, {2}), (4, set())]
)
def test_drops_baskets_below_min_products(flat, min_products, kept):
    cleaned_df = cleaning.clean_flat_table(
        flat.union(flat), min_products, time_features=False
    )
    assert_rows(cleaned_df, [line for line in LINES if line[0] in kept])


def test_time_features_at_bucket_boundaries(spark):
    cases = [
        (None, -1, -1.0, 0, None, None),
        (0, 0, -0.5, 1, "madrugada", "mismo_día"),
        (1, 5, 0.0, 1, "madrugada", "mismo_día"),
        (2, 6, 0.5, 0, "mañana", "semana"),
        (6, 11, 7.0, 0, "mañana", "semana"),
        (7, 12, 7.5, 0, "tarde", "quincenal"),
        (-1, 17, 14.0, 0, "tarde", "quincenal"),
        (3, 18, 30.0, 0, "noche", "mensual"),
        (3, 23, 30.5, 0, "noche", "más_de_un_mes"),
        (3, 24, None, 0, None, None),
    ]
    schema = "order_dow int, order_hour_of_day int, days_since_prior_order float"
    orders = spark.createDataFrame([case[:3] for case in cases], schema)
    assert_rows(cleaning.with_time_features(orders), cases)


def test_days_bucket_requires_days_since_prior_order(flat):
    def get_feature_columns(lines):
        return cleaning.get_added_columns(lines, cleaning.clean_flat_table(lines))

    assert get_feature_columns(flat) == ["is_weekend", "time_of_day", "days_bucket"]
    minimal_df = flat.drop("days_since_prior_order", "add_to_cart_order")
    assert get_feature_columns(minimal_df) == ["is_weekend", "time_of_day"]


def test_cleaning_commutes_with_join_and_is_idempotent(odd):
    expected = collect_sorted_rows(datasets.load_clean_history(odd))
    cleaned_df = cleaning.clean_flat_table(datasets.master(odd))
    assert_rows(cleaned_df, expected)
    assert_rows(cleaning.clean_flat_table(cleaned_df), expected)


def test_purchase_frequency_matches_hand_computed_values(flat):
    assert_rows(
        shoppers.purchase_frequency(flat).filter("product_id = 11"),
        [(7, 11, 2, 1, 0.5), (8, 11, 1, 0, 0.0)],
    )


def test_user_product_matrix_sums_column_or_counts_lines(flat):
    def build_dense_view(column):
        entries = matrices.aggregate_user_product_values(flat, column)
        return matrices.to_dense_view(
            entries, "user_id", "product_id", F.col(column), [11, 13]
        )

    assert_rows(build_dense_view("purchase_count"), [(7, 2, 1), (8, 1, 0)])
    assert_rows(build_dense_view("reordered"), [(7, 1, 0), (8, 0, 0)])
