"""Tests for shuffle behaviour and executor disk usage when processing large order histories."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cartloom.config import FactorSettings, SplitSettings
from cartloom.jobs import backtest, datasets, train
from cartloom.operators import baskets
from tests.support import collect_sorted_rows


@pytest.fixture
def shuffle_files(spark):
    """Return a function that lists the shuffle files in the session's local directories."""
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    return lambda: {
        path for folder in local_dirs for path in Path(folder).glob("*/shuffle_*.data")
    }


@pytest.fixture
def plan(settings, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_tasks_per_user(pairs, partition_col):
    user_partitions = pairs.select("user_id", partition_col.alias("place"))
    return dict(
        collect_sorted_rows(
            user_partitions.groupBy("user_id").agg(F.count_distinct("place"))
        )
    )


def test_training_writes_each_users_purchases_to_one_file(
    spark, workspace, many_partitions
):
    lines = spark.range(600).selectExpr("id % 10 AS user_id", "id % 29 AS product_id")
    purchases = train.train_factors(lines, workspace, FactorSettings(2, 1)).purchases
    assert collect_sorted_rows(purchases) == collect_sorted_rows(
        baskets.user_product_counts(lines)
    )
    assert set(count_tasks_per_user(purchases, F.input_file_name()).values()) == {1}


def test_only_hot_users_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(baskets, "HOT_USER_ROWS", 100)
    user_id_expr = "IF(id < 90, NULLIF(id % 3, 0), 7) AS user_id"
    lines = spark.range(600).selectExpr(user_id_expr, "id % 29 AS product_id")
    counts = baskets.count_purchases_by_user(lines, 600, lines)
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        baskets.user_product_counts(lines)
    )
    tasks_per_user = count_tasks_per_user(counts, F.spark_partition_id())
    assert tasks_per_user.pop(7) > 1 and tasks_per_user == {None: 1, 1: 1, 2: 1}


def test_temporal_split_checkpoints_baskets_once(spark, monkeypatch):
    df_class = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    orders = spark.range(4).selectExpr(
        "id AS order_id", "7L AS user_id", "id AS order_number"
    )
    lines = spark.range(6).selectExpr("id DIV 2 AS order_id", "id AS product_id")
    history, ground_truth = backtest.split_baskets(orders, lines, SplitSettings(), 2)
    assert checkpointed_columns.count("items") == 1
    assert collect_sorted_rows(history.select("order_id", "items")) == [
        (0, [0, 1]),
        (1, [2, 3]),
    ]
    assert collect_sorted_rows(ground_truth) == [(7, 4), (7, 5)]


def test_checkpointing_baskets_cleans_up_shuffle_files(odd, shuffle_files):
    expected = collect_sorted_rows(
        baskets.build_history_baskets(odd.orders, odd.prior_lines)
    )
    files_before = shuffle_files()
    history = datasets.load_history_baskets(odd)
    assert shuffle_files() <= files_before
    assert collect_sorted_rows(history) == expected
