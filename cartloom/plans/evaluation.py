"""Offline evaluation of recommenders on held-out orders, and business impact estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.config import (
    DEFAULT_TOP_K,
    Config,
    EvaluationSettings,
    FactorSettings,
    SourceSettings,
    SplitSettings,
)
from cartloom.execution import materialize_and_release_shuffles
from cartloom.jobs import backtest, datasets, evaluate, product_pages, train
from cartloom.operators import evaluation, impact, sampling
from cartloom.operators.matrices import build_user_product_matrix
from cartloom.sources import schemas
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace


def ground_truth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's held-out products, the ground truth for evaluating recommendations."""
    return evaluation.group_ground_truth_by_user(
        datasets.load_ground_truth(SourceTables(spark, source_dir))
    )


def evaluation_user_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with both history and ground truth, sampling 2,000 for a quick evaluation."""
    source = SourceTables(spark, source_dir)
    return evaluation.get_evaluable_users(
        datasets.user_product_counts(source), datasets.load_ground_truth(source)
    )


def ranking_metrics_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at k=5 and k=10 for each served recommendation list."""
    source = SourceTables(spark, source_dir)
    return evaluation.compute_user_metrics(
        source.served_lists, datasets.load_ground_truth(source)
    )


def ranking_metrics_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute precision, recall, NDCG, hit rate and coverage for each external recommender."""
    return evaluate.score_served_lists(SourceTables(spark, source_dir))


def rules_versus_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare association rules with a top-10 popularity baseline on held-out orders."""
    return evaluate.compare_rules_with_popularity(SourceTables(spark, source_dir))


def evaluate_models(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both models, evaluate them on held-out orders and save the comparison."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    train.train_models(datasets.load_history_baskets(source), workspace)
    return evaluate.evaluate_stored_models(source, workspace)


def backtest_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Backtest both models and the popularity baseline on a split that ignores source labels."""
    folders = Workspace.under(spark, output_dir).folders
    config = Config(
        SourceSettings(source_dir), folders, split=split, evaluation=settings
    )
    return backtest.backtest(spark, config)


def evaluate_product_pages(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Evaluate how well each product page model predicts the rest of a cart from its first item.

    If ``workspace_dir`` is set, evaluate the models saved there instead of training new ones.
    """
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, workspace_dir)
    baskets = datasets.load_history_baskets(source)
    if workspace_dir is None:
        train.train_models(baskets, workspace)
    return product_pages.evaluate_product_pages(source, workspace, baskets)


def live_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare production hit rates for each pair of external recommenders using McNemar's test."""
    source = SourceTables(spark, source_dir)
    return evaluation.run_mcnemar_tests(source.served_lists, source.live_lines)


def als_random_split_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the ALS model on a random 20% holdout of the user-product pairs."""
    counts = datasets.user_product_counts(SourceTables(spark, source_dir))
    pairs = materialize_and_release_shuffles(
        sampling.random_split(counts, ["user_id", "product_id"])
    )
    train_pairs, test_pairs = (
        pairs.filter(F.col("split") == split) for split in ("train", "test")
    )
    matrix = build_user_product_matrix(train_pairs)
    return evaluate.score_factor_settings(
        matrix, test_pairs, FactorSettings(), evaluation.CUTOFFS
    )


def basket_size_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate basket size uplift per recommender, assuming 10% of its hits are accepted."""
    source = SourceTables(spark, source_dir)
    truth = datasets.load_ground_truth(source)
    user_metrics = evaluation.compute_user_metrics(
        source.served_lists, truth, [DEFAULT_TOP_K]
    )
    model_metrics = evaluation.compute_mean_metrics(user_metrics)
    return impact.basket_size_uplift(
        datasets.load_external_model_names(source), model_metrics, truth
    )


def order_value_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order value lift per recommender, assuming 10% of orders add one recommendation."""
    source = SourceTables(spark, source_dir)
    return impact.order_value_lift(
        source.read(schemas.INVOICE_LINES), source.served_lists
    )
