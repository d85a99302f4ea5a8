"""Tests for physical plan properties that affect query scalability."""

import re
from types import SimpleNamespace

import pytest

from cartloom import execution
from tests.support import QUERIES, stop


@pytest.fixture
def plan_of(spark, small_dir, settings, monkeypatch, capsys):
    """Return a function that captures query and checkpoint plans with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def explain(name: str) -> str:
        monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
        QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_cleaning_shuffles_lines_and_orders_once_each(plan_of):
    plan = plan_of("purchase_frequency")
    assert extract_shuffle_keys(plan) == ["order_id", "order_id", "user_id"]
    assert "EqualTo(eval_set,prior)" in plan


def test_baskets_use_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("random_split")
    assert extract_shuffle_keys(plan) == ["order_id", "order_id", "user_id"]
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*partial_collect_set", plan
    )


@pytest.mark.parametrize("name", ["bought_together", "temporal_split"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "product_popularity_curve",
        "user_item_matrix",
        "interaction_stats",
        "reorder_rate_histogram",
        "rule_recs_by_user",
        "ranking_metrics_by_model",
    ],
)
def test_no_cross_join_row_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC)", plan)


@pytest.mark.parametrize(
    "name, table, n_scans",
    [
        ("matrix_sparsity", "order_products_prior", 1),
        ("sample_whole_orders", "order_products_prior", 1),
        ("clean_order_lines", "order_products_prior", 1),
        ("ranking_metrics_by_model", "order_products_train", 1),
        ("ranking_metrics_by_model", "served_lists", 2),
        ("basket_size_uplift", "order_products_train", 1),
    ],
)
def test_no_redundant_table_scans(plan_of, name, table, n_scans):
    assert plan_of(name).count(f"{table}.parquet") == n_scans


def test_basket_size_stats_avoid_global_sort(plan_of):
    assert "rangepartitioning" not in plan_of("basket_size_stats")


def test_unsplit_baskets_are_mapped_to_columns_without_shuffle(plan_of):
    _, _, udf_input_plan = plan_of("basket_transactions").partition("ArrowEvalPython")
    assert udf_input_plan and "Exchange" not in udf_input_plan


def test_hot_key_detection_is_cached_per_table(spark, monkeypatch):
    lines = spark.range(10)
    execution.build_hot_key_filter(lines, "id", 5)
    monkeypatch.setattr(execution, "_probe", stop)
    assert execution.build_hot_key_filter(lines, "id", 5) is None


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
