"""Ranking metrics for evaluating recommendations against held-out orders.

Recommendations have columns ``model, user_id, pos, product_id``, so one pass scores all models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.config import DEFAULT_SEED, DEFAULT_TOP_K, EvaluationSettings
from cartloom.execution import broadcast_if_small, materialize
from cartloom.operators.catalog import filter_orders_by_split, with_order_columns
from cartloom.operators.reshape import build_count_subquery
from cartloom.operators.sampling import sample_exactly
from cartloom.sources.schemas import HELD_OUT

CUTOFFS = EvaluationSettings.cutoffs
# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def get_held_out_purchases(orders: DataFrame, held_out_lines: DataFrame) -> DataFrame:
    """Return the ground truth, ``user_id, product_id, n_lines``, from the held-out orders."""
    lines = with_order_columns(held_out_lines, orders, HELD_OUT)
    return lines.groupBy("user_id", "product_id").agg(F.count("*").alias("n_lines"))


def get_held_out_carts(orders: DataFrame, held_out_lines: DataFrame) -> DataFrame:
    """Return ``order_id, anchor_id, product_id`` for each non-anchor product in a held-out cart.

    The anchor is the first product by cart position, nulls last, with ties broken by lowest id.
    """
    position = F.col("add_to_cart_order")
    sort_key = F.struct(position.isNull().alias("unplaced"), position, "product_id")
    items = held_out_lines.groupBy("order_id", "product_id").agg(
        F.min(sort_key).alias("turn")
    )
    anchors = items.groupBy("order_id").agg(
        F.min("turn")["product_id"].alias("anchor_id")
    )
    return (
        items.join(
            anchors.join(
                filter_orders_by_split(orders, HELD_OUT), "order_id", "left_semi"
            ),
            "order_id",
        )
        .filter(F.col("product_id") != F.col("anchor_id"))
        .select("order_id", "anchor_id", "product_id")
    )


def group_ground_truth_by_user(ground_truth: DataFrame) -> DataFrame:
    """Aggregate the ground truth per user into sorted product ids, product count and line count."""
    return ground_truth.groupBy("user_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        F.count("*").alias("n_products"),
        F.sum("n_lines").alias("n_lines"),
    )


def truth_sizes(ground_truth: DataFrame) -> DataFrame:
    """Count the ground truth products per user, returning ``user_id, n_truth``."""
    return ground_truth.groupBy("user_id").agg(F.count("*").alias("n_truth"))


def get_evaluable_users(
    counts: DataFrame,
    ground_truth: DataFrame,
    sample_size: int = 2_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return users with both history and ground truth, flagging a random sample as ``sampled``."""
    history_sizes = counts.groupBy("user_id").agg(F.count("*").alias("n_history"))
    users = materialize(history_sizes.join(truth_sizes(ground_truth), "user_id"))
    sample = sample_exactly(users.select("user_id"), ["user_id"], sample_size, seed)
    sample_flags = broadcast_if_small(
        sample.withColumn("sampled", F.lit(True)), sample_size
    )
    return users.join(sample_flags, "user_id", "left").fillna({"sampled": False})


def compute_user_metrics(
    recs: DataFrame, ground_truth: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute hits, precision, recall and NDCG per model, user and cutoff k.

    Users without ground truth are excluded. Precision divides by k even for shorter lists, and
    duplicate recommendations count as separate hits. ``ground_truth`` must have one row per user
    and product. It is read twice, so checkpoint it first.
    """
    pos = F.col("pos")
    relevant = ground_truth.select("user_id", "product_id", F.lit(True).alias("is_hit"))
    # Keep misses with a null position so that a list with no hits still produces a row.
    outcomes = recs.join(relevant, ["user_id", "product_id"], "left").select(
        "model", "user_id", F.when(F.col("is_hit") & (pos >= 1), pos).alias("pos")
    )

    def score_at_k(k: int) -> Column:
        dcg = F.sum(F.when(pos <= k, 1 / F.log2(pos + 1)).otherwise(0.0))
        return F.struct(
            F.lit(k).alias("k"), F.count_if(pos <= k).alias("hits"), dcg.alias("gain")
        )

    discounts = (1 / math.log2(rank + 1) for rank in range(1, max(cutoffs) + 1))
    ideal_dcg = F.lit(list(accumulate(discounts, initial=0.0)))[F.least("k", "n_truth")]
    return (
        outcomes.groupBy("model", "user_id")
        .agg(F.array(*map(score_at_k, cutoffs)).alias("cutoffs"))
        .join(truth_sizes(ground_truth), "user_id")
        .select("model", "user_id", "n_truth", F.inline("cutoffs"))
        .select(
            "model",
            "user_id",
            "k",
            "n_truth",
            "hits",
            _ratio_or_zero(F.col("hits"), F.col("k")).alias("precision_at_k"),
            (F.col("hits") / F.col("n_truth")).alias("recall_at_k"),
            _ratio_or_zero(F.col("gain"), ideal_dcg).alias("ndcg_at_k"),
        )
    )


def compute_mean_metrics(user_metrics: DataFrame) -> DataFrame:
    """Average the per-user metrics by model and cutoff, and add the hit rate."""
    n_users = F.count("*")
    return user_metrics.groupBy("model", "k").agg(
        n_users.alias("n_users"),
        _ratio_or_zero(F.sum("hits"), n_users * F.col("k")).alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"),
        F.avg("ndcg_at_k").alias("ndcg_at_k"),
        (F.count_if(F.col("hits") > 0) / n_users).alias("hit_rate_at_k"),
    )


def compute_catalog_coverage(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``model, coverage``: distinct recommended products divided by the catalog size."""
    product_counts = recs.groupBy("model").agg(
        F.count_distinct("product_id").alias("listed")
    )
    coverage = _ratio_or_zero(F.col("listed"), build_count_subquery(products))
    return product_counts.select("model", coverage.alias("coverage"))


def compare_models(
    recs: DataFrame,
    ground_truth: DataFrame,
    products: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Return mean metrics and coverage per model and cutoff, for models with scored users."""
    scores = compute_mean_metrics(compute_user_metrics(recs, ground_truth, cutoffs))
    return scores.join(compute_catalog_coverage(recs, products), "model")


def compute_cart_metrics(
    recs: DataFrame,
    models: Sequence[str],
    carts: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Score recommendations keyed by ``anchor_id`` per model and cutoff, averaged over all carts.

    Checkpoint ``carts`` first. A cart whose anchor has no recommendations scores 0. The result is
    empty if there are no carts.
    """
    ground_truth = carts.withColumnRenamed("order_id", "user_id")
    anchors = ground_truth.select("user_id", "anchor_id").distinct()
    scores = compute_mean_metrics(
        compute_user_metrics(anchors.join(recs, "anchor_id"), ground_truth, cutoffs)
    )
    model_cutoffs = (
        anchors.agg(F.count("*").alias("n_carts"))
        .filter(F.col("n_carts") > 0)
        .withColumn("model", F.explode(F.lit(list(models))))
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
    )
    metrics = scores.drop("model", "k", "n_users").columns
    return (
        model_cutoffs.join(scores, ["model", "k"], "left")
        .fillna(0)
        .withColumns(
            {
                name: F.col(name) * F.col("n_users") / F.col("n_carts")
                for name in metrics
            }
        )
        .withColumnRenamed("n_users", "n_served")
    )


def run_mcnemar_tests(
    recs: DataFrame, purchases: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run McNemar's test on top-k hits for each pair of models, over the buyers they both serve.

    Users are first aggregated by hit/miss pattern, so only distinct patterns are expanded to pairs.
    """
    relevant = materialize(purchases.select("user_id", "product_id").distinct())
    is_hit = F.col("pos").between(1, k) & F.isnotnull("bought")
    pattern_counts = (
        recs.join(
            relevant.withColumn("bought", F.lit(True)),
            ["user_id", "product_id"],
            "left",
        )
        .groupBy("user_id", "model")
        .agg(F.bool_or(is_hit).alias("hit"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("model", "hit"))).alias("outcomes"))
        .join(relevant.select("user_id").distinct(), "user_id")
        .groupBy("outcomes")
        .count()
    )
    # Add a zero-count pattern containing all models so that every pair appears in the output.
    models = recs.select("model").distinct()
    placeholder = models.agg(
        F.collect_list(F.struct("model", F.lit(False).alias("hit"))), F.lit(0)
    )

    a, b, only_a, only_b = map(F.col, ("a", "b", "only_a", "only_b"))

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    z = F.try_divide(only_a - only_b, F.sqrt(only_a + only_b))
    winner = F.when(z > SIGNIFICANT_Z, F.col("model_a")).when(
        z < -SIGNIFICANT_Z, F.col("model_b")
    )
    return (
        pattern_counts.union(placeholder)
        .withColumn("a", F.explode("outcomes"))
        .withColumn("b", F.explode("outcomes"))
        .filter(a["model"] < b["model"])
        .groupBy(a["model"].alias("model_a"), b["model"].alias("model_b"))
        .agg(
            F.sum("count").alias("n_users"),
            F.try_divide(count_users(a["hit"]), F.sum("count")).alias("hit_rate_a"),
            F.try_divide(count_users(b["hit"]), F.sum("count")).alias("hit_rate_b"),
            count_users(a["hit"] & ~b["hit"]).alias("only_a"),
            count_users(b["hit"] & ~a["hit"]).alias("only_b"),
        )
        .withColumns({"z": z, "winner": winner})
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
