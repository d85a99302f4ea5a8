"""Queries for product sales, reorder rates and product co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.config import DEFAULT_SEED
from cartloom.execution import broadcast_if_small, materialize
from cartloom.jobs import datasets, explore
from cartloom.operators import cooccurrence, products, sampling
from cartloom.operators.catalog import with_product_name
from cartloom.sources import schemas
from cartloom.sources.tables import SourceTables


def best_selling_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 products by order line count, with their names."""
    source = SourceTables(spark, source_dir)
    return explore.build_best_seller_chart(
        products.aggregate_product_sales(source.prior_lines), source.products
    )


def product_popularity_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all sold products, with their cumulative sales share to show the long tail."""
    source = SourceTables(spark, source_dir)
    curve = products.popularity_curve(
        products.aggregate_product_sales(source.prior_lines)
    )
    enriched = with_product_name(curve, source.products)
    return enriched.select("product_id", "product_name", *curve.columns[1:])


def reorder_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's reorder rate and flag products with a high rate."""
    source = SourceTables(spark, source_dir)
    catalog = source.products.select("product_id", "product_name", "department_id")
    rates = products.aggregate_product_sales(source.prior_lines).drop("n_lines")
    return rates.join(catalog, "product_id", "left")


def reorder_rate_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a histogram of product reorder rates."""
    sales = products.aggregate_product_sales(
        SourceTables(spark, source_dir).prior_lines
    )
    return explore.build_reorder_rate_chart(materialize(sales))


def product_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product feature table: reach, reorder rate, cart position and catalog names."""
    source = SourceTables(spark, source_dir)
    features = products.build_product_features(datasets.clean_lines(source))
    enriched = datasets.with_catalog(features, source).drop("aisle_id", "department_id")
    return enriched.orderBy(F.desc("n_orders"), "product_id")


def product_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct orders and users per product without shuffling the distinct pairs."""
    return products.estimate_product_reach(
        datasets.load_order_lines(SourceTables(spark, source_dir))
    )


def cooccurrence_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count basket co-occurrences for each pair of the 50 most purchased products."""
    baskets = datasets.load_history_baskets(SourceTables(spark, source_dir))
    return cooccurrence.cooccurrence_matrix(baskets)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 co-occurring products for each sold product."""
    source = SourceTables(spark, source_dir)
    product_pairs = cooccurrence.bought_together(datasets.load_history_baskets(source))
    enriched = with_product_name(
        product_pairs, source.products, "other_product_id", "other_product_name"
    )
    return enriched.select(
        "product_id", "pos", "other_product_id", "other_product_name", "n_orders"
    )


def department_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchases by department."""
    source = SourceTables(spark, source_dir)
    sales = products.aggregate_product_sales(source.prior_lines)
    return products.department_purchases(
        sales, datasets.load_product_departments(source)
    )


def department_weekday_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean reorder rate by department and day of the week, over all lines."""
    return explore.build_weekday_reorder_chart(SourceTables(spark, source_dir))


def sampled_department_reorder(
    spark: SparkSession,
    source_dir: str,
    n_lines: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the reorder rate by department and day from a random sample of order lines."""
    source = SourceTables(spark, source_dir)
    sampled_lines = sampling.sample_stored_rows(
        source.as_delivered(schemas.PRIOR_LINES), n_lines, seed
    )
    labelled_lines = broadcast_if_small(
        sampled_lines.dropna(subset="reordered"), n_lines
    )
    departments = datasets.load_product_departments(source)
    reorder_rates = products.aggregate_reorders_by_department_day(
        labelled_lines, source.orders, departments
    )
    return reorder_rates.withColumnRenamed("n_flagged", "n_sampled")


def cart_position_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the reorder rate for each of the first 20 cart positions."""
    return products.cart_position_reorder(SourceTables(spark, source_dir).prior_lines)
