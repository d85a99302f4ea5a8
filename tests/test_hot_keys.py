"""Tests that the skew-handling plan for hot orders returns the same rows as the default plan."""

import pytest
from pyspark.sql import functions as F

from cartloom import execution
from cartloom.operators import baskets
from tests.support import QUERIES, STATEMENTS, assert_matches_sql, collect_sorted_rows


def test_hot_key_filter_matches_only_skewed_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 10))
    df = spark.range(900_000).select(key.alias("key"))
    is_hot = execution.build_hot_key_filter(df, "key", 100_000)
    assert collect_sorted_rows(df.filter(is_hot).distinct()) == [(-1,)]
    assert execution.build_hot_key_filter(df.filter("key >= 0"), "key", 100_000) is None


@pytest.mark.parametrize(
    "name",
    [
        "master_prior",
        "department_weekday_reorder",
        "matrix_sparsity",
        "clean_order_lines",
        "cleaning_audit",
        "user_purchase_profile",
        "basket_transactions",
        "cooccurrence_matrix",
        "bought_together",
        "frequent_itemsets",
        "aisle_association_rules",
    ],
)
def test_splitting_hot_orders_preserves_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(baskets, "HOT_ORDER_LINES", 3)
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])


def test_splitting_hot_live_orders_preserves_counts(odd, monkeypatch):
    expected = collect_sorted_rows(baskets.count_live_purchases(odd.live_lines))
    monkeypatch.setattr(baskets, "HOT_ORDER_LINES", 3)
    assert collect_sorted_rows(baskets.count_live_purchases(odd.live_lines)) == expected


def test_oversized_basket_is_split_into_chunks_with_one_head_row(spark):
    lines = spark.range(350_000).selectExpr("7L AS order_id", "id AS product_id")
    chunks = baskets.build_baskets(lines).withColumn("items", F.size("items")).collect()
    assert len(chunks) == 4 and sum(chunk.is_head for chunk in chunks) == 1
    assert sum(chunk["items"] for chunk in chunks) == chunks[0].basket_size == 350_000


@pytest.mark.parametrize(
    "name",
    [
        "clean_order_lines",
        "user_item_matrix",
        "rule_recs_by_user",
        "merge_order_files",
        "basket_transactions",
    ],
)
def test_results_match_sql_when_list_and_broadcast_limits_are_exceeded(
    spark, odd_dir, monkeypatch, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(baskets, "HOT_ORDER_LINES", 2)
    monkeypatch.setattr(baskets, "MAX_LISTED_ITEMS", 1)
    monkeypatch.setattr(execution, "MAX_LISTED_HOT_KEYS", 1)
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])
