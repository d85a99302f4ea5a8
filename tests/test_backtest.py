"""Tests for training and evaluating on a configured split, without the orders' eval_set labels."""

import pytest

from cartloom.config import (
    Config,
    EvaluationSettings,
    FactorSettings,
    OutputPaths,
    SourceSettings,
    SplitSettings,
)
from cartloom.jobs import datasets, train
from cartloom.jobs.backtest import backtest, split_baskets
from cartloom.plans import evaluation_sql, preparation_sql
from cartloom.plans.shared_sql import CLEAN_LINES
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace
from tests.support import assert_rows, make_derived_source, collect_sorted_rows, run_sql

ALL_LINES = "FROM order_products_prior UNION ALL FROM order_products_train"


def make_fast_config(source_dir, output_root, **sections) -> Config:
    output_paths = OutputPaths.under(str(output_root))
    return Config(
        SourceSettings(source_dir), output_paths, als=FactorSettings(8, 3), **sections
    )


def test_temporal_backtest_matches_scores_on_labelled_split(spark, small_dir, tmp_path):
    unlabelled_sql = "SELECT * EXCLUDE (eval_set) FROM basket_orders"
    unlabelled_dir = make_derived_source(
        tmp_path / "a", small_dir, basket_orders=unlabelled_sql
    )
    config = make_fast_config(unlabelled_dir, tmp_path)
    scores = backtest(spark, config)

    labelled_dir = make_derived_source(
        tmp_path / "b",
        small_dir,
        basket_orders=f"SELECT *, split AS eval_set FROM ({preparation_sql.TEMPORAL_SPLIT})",
        order_products_prior=ALL_LINES,
        order_products_train=ALL_LINES,
    )
    _, expected = run_sql(labelled_dir, evaluation_sql.RULES_VERSUS_BASELINE)
    assert_rows(scores.filter("model <> 'ALS'").drop("n_baskets"), expected)
    _, n_baskets = run_sql(
        labelled_dir, f"WITH {CLEAN_LINES} SELECT count(*) FROM clean_sizes"
    )
    assert collect_sorted_rows(scores.select("n_baskets")) == n_baskets * 6
    train_pairs = train.load_factors(Workspace(spark, config.folders)).purchases
    assert_rows(train_pairs, run_sql(labelled_dir, f"WITH {CLEAN_LINES} FROM pairs")[1])


def test_random_backtest_holds_out_configured_fraction_of_pairs(
    spark, small_dir, tmp_path
):
    split = SplitSettings("random", 0.3)
    evaluation = EvaluationSettings((1, 3), list_length=3)
    config = make_fast_config(small_dir, tmp_path, split=split, evaluation=evaluation)
    scores = backtest(spark, config)
    assert collect_sorted_rows(scores.select("k").distinct()) == [(1,), (3,)]

    source = SourceTables(spark, small_dir)
    baseline = scores.filter("model = 'Popular'").first()
    assert baseline.coverage == pytest.approx(3 / source.products.count())
    holdout = set(
        collect_sorted_rows(
            split_baskets(*datasets.load_all_orders_and_lines(source), split, 2)[1]
        )
    )
    train_pairs = train.load_factors(Workspace(spark, config.folders)).purchases
    assert not holdout & {row[:2] for row in collect_sorted_rows(train_pairs)}
    assert len(holdout) / (len(holdout) + train_pairs.count()) == pytest.approx(
        0.3, abs=0.03
    )


def test_unknown_split_strategy_raises():
    with pytest.raises(ValueError, match="'temporal' or 'random'"):
        SplitSettings("stratified")
