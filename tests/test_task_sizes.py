"""Tests that high-cardinality aggregations scale partition count, not size, with row count."""

import re

import pytest

from cartloom import execution
from cartloom.operators import matrices
from tests.support import (
    QUERIES,
    STATEMENTS,
    assert_matches_sql,
    rows_in_shape,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "name, key",
    [
        ("duplicate_profile", "order_id"),
        ("explore_dataset", "order_id"),
        ("user_item_matrix", "user_id"),
        ("random_split", "user_id"),
        ("matrix_index_maps", "user_id"),
    ],
)
def test_partition_count_scales_with_row_count(
    spark, small_dir, monkeypatch, name, key
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 1_000)
    df_class, shuffles = type(spark.range(0)), []
    original_repartition = df_class.repartition

    def repartition_spy(df, *args):
        shuffles.append(args[:2])
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    if name in STATEMENTS:
        assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, STATEMENTS[name])
    else:
        assert rows_in_shape(spark, name, small_dir)
    n_lines = spark.read.parquet(f"{small_dir}/order_products_prior.parquet").count()
    assert any(
        keys == [key] and n_lines / n_tasks <= 1_000 for n_tasks, *keys in shuffles
    )


def test_streaming_count_merge_limits_partition_size(
    spark, small_dir, monkeypatch, capsys
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 300)
    counts = QUERIES["stream_user_item_counts"](spark, small_dir)
    counts.explain()
    [n_tasks] = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert counts.count() / 300 <= int(n_tasks) == counts.rdd.getNumPartitions()


def test_weekday_reorder_join_limits_partition_size(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 1)
    QUERIES["department_weekday_reorder"](spark, odd_dir).explain()
    n_tasks = re.findall(
        r"hashpartitioning\(order_id#\w+, (\d+)\)", capsys.readouterr().out
    )
    n_lines = spark.read.parquet(f"{odd_dir}/order_products_prior.parquet").count()
    assert len(n_tasks) == 2 and min(map(int, n_tasks)) >= n_lines


def test_large_axis_join_limits_partition_size(spark, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)
    pairs = spark.range(290).selectExpr(
        "id % 29 * 2 AS user_id", "id % 10 * 3 AS product_id"
    )
    cells = matrices.build_user_product_matrix(pairs).cells.select(
        "user_index", "product_index"
    )
    assert cells.rdd.getNumPartitions() >= 29
    assert collect_sorted_rows(cells) == [
        (user, product) for user in range(29) for product in range(10)
    ]


def test_large_axis_indexing_limits_partition_size(spark, monkeypatch):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 50)
    axis = matrices.Axis.of(
        spark.range(2_000).selectExpr("id % 1000 * 7 AS user_id"), "user"
    )
    assert max(axis.ids.rdd.glom().map(len).collect()) <= 100
    assert collect_sorted_rows(axis.ids) == [
        (7 * index, 2, index) for index in range(1_000)
    ]
