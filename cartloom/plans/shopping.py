"""Shopping pattern queries: basket size, order timing, order frequency and product diversity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.jobs import datasets
from cartloom.operators import basket_stats, shoppers
from cartloom.operators.baskets import MIN_PRODUCTS, basket_sizes
from cartloom.operators.catalog import (
    filter_orders_by_split,
    with_history_flag,
    with_order_columns,
)
from cartloom.operators.distributions import compute_histograms
from cartloom.sources.tables import SourceTables

DISTINCT_PRODUCT_BINS = 50


def basket_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute basket size statistics for all non-empty orders, history orders and cleaned orders."""
    source = SourceTables(spark, source_dir)
    stage_filters = {
        "source": F.lit(True),
        "master": F.col("in_history"),
        "clean": F.col("in_history") & (F.col("basket_size") >= MIN_PRODUCTS),
    }
    sizes = with_history_flag(basket_sizes(source.prior_lines), source.orders)
    return basket_stats.size_stats(sizes, stage_filters)


def basket_size_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count unusually large history baskets. Outliers are reported, not removed."""
    return basket_stats.size_outliers(
        datasets.load_history_basket_sizes(SourceTables(spark, source_dir))
    )


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute basket size histograms before and after cleaning."""
    sizes = datasets.load_history_basket_sizes(SourceTables(spark, source_dir))
    stage_filters = {
        "master": F.lit(True),
        "clean": F.col("basket_size") >= MIN_PRODUCTS,
    }
    return basket_stats.size_histograms(sizes, stage_filters)


def orders_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count history orders by day of week and by hour of day."""
    return shoppers.orders_by_time(
        filter_orders_by_split(SourceTables(spark, source_dir).orders)
    )


def temporal_feature_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cleaned order lines by weekend flag, time of day and days since the prior order."""
    source = SourceTables(spark, source_dir)
    sizes = basket_sizes(source.prior_lines).filter(
        F.col("basket_size") >= MIN_PRODUCTS
    )
    return shoppers.count_lines_by_time_feature(
        with_order_columns(sizes, source.orders)
    )


def order_gap_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the histogram and median of days between orders."""
    return shoppers.compute_gap_histogram(SourceTables(spark, source_dir).orders)


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's history order count and mean days between orders."""
    return shoppers.user_activity(
        filter_orders_by_split(SourceTables(spark, source_dir).orders)
    )


def user_activity_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics of per-user order counts and mean days between orders."""
    return shoppers.compute_activity_stats(user_activity(spark, source_dir))


def user_purchase_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's basket count, distinct product count and most purchased product.

    That product is the anchor for rule-based recommendations.
    """
    return shoppers.build_purchase_profile(
        datasets.load_history_baskets(SourceTables(spark, source_dir))
    )


def interaction_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the user-product interactions used for training.

    Covers purchase count and reorder rate per user-product pair, and distinct products per user.
    """
    interactions = shoppers.purchase_frequency(
        datasets.clean_lines(SourceTables(spark, source_dir))
    )
    return shoppers.interaction_stats(materialize(interactions))


def user_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute histograms of orders, mean days between orders and distinct products per user."""
    source = SourceTables(spark, source_dir)
    activity_histograms = shoppers.compute_activity_histograms(
        filter_orders_by_split(source.orders)
    )
    product_counts = shoppers.products_per_user(datasets.user_product_counts(source))
    product_histogram = compute_histograms(
        product_counts, {"n_products": F.col("n_products")}, DISTINCT_PRODUCT_BINS
    )
    return (
        activity_histograms.union(product_histogram)
        .drop("density")
        .withColumnRenamed("n", "n_users")
    )
