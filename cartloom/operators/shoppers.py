"""User metrics: order timing, order frequency and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions import calendar
from cartloom.functions.ratios import sum_or_zero
from cartloom.operators.baskets import explode_baskets, user_product_counts
from cartloom.operators.cleaning import with_time_features
from cartloom.operators.distributions import (
    Ratio,
    clip_upper,
    describe,
    compute_histograms,
    median,
)
from cartloom.operators.reshape import build_labelled_structs


def user_activity(orders: DataFrame) -> DataFrame:
    """Return ``user_id, n_orders, avg_days_between`` for each user."""
    return orders.groupBy("user_id").agg(
        F.count("*").alias("n_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between"),
    )


def compute_activity_stats(activity: DataFrame) -> DataFrame:
    """Compute summary statistics for orders per user and mean days between orders."""
    measures = {name: F.col(name) for name in ("n_orders", "avg_days_between")}
    return describe(activity, measures, (25, 50, 75, 95))


def compute_activity_histograms(
    orders: DataFrame, bins: int = 30, max_value: int = 30
) -> DataFrame:
    """Compute histograms of orders per user and mean days between them, capped at ``max_value``."""
    gap = F.col("days_since_prior_order")
    user_totals = orders.groupBy("user_id").agg(
        F.count("*").alias("n_orders"),
        F.sum(gap).alias("days"),
        F.count(gap).alias("n_gaps"),
    )
    measures = {
        "n_orders": clip_upper(F.col("n_orders"), max_value),
        "avg_days_between": Ratio(
            F.least("days", max_value * F.col("n_gaps")), F.col("n_gaps")
        ),
    }
    return compute_histograms(user_totals, measures, bins)


def purchase_frequency(clean_lines: DataFrame) -> DataFrame:
    """Compute purchases (non-null reorder flags), reorders and reorder rate by user and product."""
    purchases = F.count("reordered")
    reorders = sum_or_zero("reordered")
    return clean_lines.groupBy("user_id", "product_id").agg(
        purchases.alias("purchase_count"),
        reorders.alias("reorder_count"),
        F.try_divide(reorders, purchases).alias("reorder_rate"),
    )


def products_per_user(user_products: DataFrame) -> DataFrame:
    """Return ``user_id, n_products`` from a table with one row per user and product."""
    return user_products.groupBy("user_id").agg(F.count("*").alias("n_products"))


def interaction_stats(interactions: DataFrame) -> DataFrame:
    """Compute summary statistics for the training signal in a purchase frequency table."""
    measures = {
        "purchase_count": F.col("purchase_count"),
        "reorder_rate": F.col("reorder_rate"),
        "products_per_user": F.col("n_products"),
    }
    combined = interactions.unionByName(
        products_per_user(interactions), allowMissingColumns=True
    )
    return describe(combined, measures)


def get_favourite_products(purchase_counts: DataFrame) -> DataFrame:
    """Return each user's distinct product count and most purchased product (lowest id on ties)."""
    top_product = F.min(F.struct((-F.col("frequency")).alias("rank"), "product_id"))
    return purchase_counts.groupBy("user_id").agg(
        F.count("*").alias("n_products"),
        top_product["product_id"].alias("favourite_product_id"),
        F.max("frequency").alias("favourite_count"),
    )


def build_purchase_profile(baskets: DataFrame) -> DataFrame:
    """Return each user's basket count, distinct product count and most purchased product."""
    basket_counts = baskets.groupBy("user_id").agg(
        F.count_if("is_head").alias("n_baskets")
    )
    return basket_counts.join(
        get_favourite_products(user_product_counts(explode_baskets(baskets))), "user_id"
    )


def orders_by_time(orders: DataFrame) -> DataFrame:
    """Count orders by day of the week (dimension 'dow') and by hour (dimension 'hour')."""
    dimensions = {"dow": "order_dow", "hour": "order_hour_of_day"}
    rows = build_labelled_structs(
        "dimension", {name: [F.col(c).alias("slot")] for name, c in dimensions.items()}
    )
    day_name = F.when(F.col("dimension") == "dow", calendar.day_name(F.col("slot")))
    return (
        orders.select(F.inline(rows))
        .dropna(subset="slot")
        .groupBy("dimension", "slot")
        .agg(day_name.alias("day_name"), F.count("*").alias("n_orders"))
        .orderBy("dimension", "slot")
    )


def compute_gap_histogram(orders: DataFrame, bins: int = 32) -> DataFrame:
    """Compute a histogram of days between orders, with the overall median in every row."""
    gap = F.col("days_since_prior_order")
    return compute_histograms(orders, {"gap": gap}, bins).select(
        "bin",
        "bin_low",
        "bin_high",
        F.col("n").alias("n_orders"),
        median(orders, gap).alias("median_days"),
    )


def count_lines_by_time_feature(orders_with_size: DataFrame) -> DataFrame:
    """Return ``feature, label, n_lines`` for every label, weighting orders by ``basket_size``."""
    labels_by_feature = {
        "is_weekend": {"0": 0, "1": 1},
        "time_of_day": {label: label for label in calendar.TIMES_OF_DAY},
        "days_bucket": {
            **{label: label for label in calendar.GAP_BUCKETS},
            "missing": None,
        },
    }
    count_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(label).alias("label"),
            F.sum(F.when(F.col(feature).eqNullSafe(value), F.col("basket_size"))).alias(
                "n_lines"
            ),
        )
        for feature, values in labels_by_feature.items()
        for label, value in values.items()
    ]
    counts = with_time_features(orders_with_size).agg(
        F.array(*count_structs).alias("cells")
    )
    return counts.select(F.inline("cells")).fillna({"n_lines": 0})
