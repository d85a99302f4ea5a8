"""Train and evaluate the models on a train/test split, for datasets without usable split labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.config import Config, SplitSettings
from cartloom.execution import materialize_and_release_shuffles
from cartloom.jobs import datasets, evaluate, train
from cartloom.operators import evaluation, sampling
from cartloom.operators.baskets import explode_baskets, build_baskets
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace

USER_PRODUCT_KEYS = ["user_id", "product_id"]


def backtest(spark: SparkSession, config: Config) -> DataFrame:
    """Fit both models on the training split, save them, and compare them to a popularity baseline.

    The comparison is saved as the evaluation table and returned. ``eval_set`` is never read.
    """
    source = SourceTables.of(spark, config.source)
    workspace = Workspace(spark, config.folders)
    orders, lines = datasets.load_all_orders_and_lines(source)
    baskets, ground_truth = split_baskets(
        orders, lines, config.split, config.cleaning.min_products
    )
    train.train_models(baskets, workspace, config.rules, config.als)

    recommendations = evaluate.stored_model_lists(
        workspace, ground_truth, config.evaluation, baseline=True
    )
    comparison = evaluation.compare_models(
        evaluate.list_entries(recommendations),
        ground_truth,
        source.products,
        config.evaluation.cutoffs,
    )
    n_baskets = F.lit(baskets.filter("is_head").count()).alias("n_baskets")
    evaluate.save_scores(
        comparison.select("model", "k", n_baskets, *comparison.columns[2:]), workspace
    )
    return evaluate.load_scores(workspace)


def split_baskets(
    orders: DataFrame, lines: DataFrame, split: SplitSettings, min_products: int
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed training baskets and held-out user-product pairs.

    The temporal split holds out each user's last non-empty order. The random split removes each
    held-out product from all of that user's baskets, then drops baskets below ``min_products``.
    """
    all_baskets = build_baskets(lines, min_products=1)
    meets_min_size = F.col("basket_size") >= min_products
    if split.method == "temporal":
        # Label the orders first so that the baskets are shuffled and checkpointed only once.
        non_empty_orders = orders.join(lines.select("order_id").distinct(), "order_id")
        last_orders = materialize_and_release_shuffles(
            sampling.last_orders(non_empty_orders)
        ).distinct()
        labelled = orders.join(
            last_orders.withColumn("is_last", F.lit(True)), "order_id", "left"
        )
        all_baskets = materialize_and_release_shuffles(
            all_baskets.join(labelled, "order_id")
        )
        test_lines = explode_baskets(all_baskets.filter("is_last"))
        train_baskets = all_baskets.filter(F.isnull("is_last") & meets_min_size).drop(
            "is_last"
        )
    else:
        clean_lines = explode_baskets(
            materialize_and_release_shuffles(
                all_baskets.filter(meets_min_size).join(orders, "order_id")
            )
        )
        labelled = sampling.random_split(
            clean_lines, USER_PRODUCT_KEYS, split.test_share, split.seed
        )
        test_lines = labelled.filter(F.col("split") == "test")
        train_lines = labelled.filter(F.col("split") == "train")
        train_baskets = materialize_and_release_shuffles(
            build_baskets(train_lines, min_products).join(orders, "order_id")
        )
    return train_baskets, materialize_and_release_shuffles(
        test_lines.select(USER_PRODUCT_KEYS).distinct()
    )
