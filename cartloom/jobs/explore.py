"""Exploratory data analysis: raw table profiles and chart data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize, run_concurrently, compute_num_partitions
from cartloom.functions.ratios import percent, sum_or_zero
from cartloom.jobs import datasets
from cartloom.operators import basket_stats, products, profiling, shoppers
from cartloom.operators.baskets import MIN_PRODUCTS, basket_sizes
from cartloom.operators.catalog import filter_orders_by_split, with_product_name
from cartloom.operators.distributions import Ratio, compute_histograms
from cartloom.operators.reshape import (
    build_count_subquery,
    union_with_labels,
    build_scalar_subquery,
)
from cartloom.sources import schemas
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace

PROFILED_COLUMNS = {
    schemas.ORDERS: (
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
    ),
    schemas.PRIOR_LINES: ("reordered",),
    schemas.PRODUCTS: ("product_id",),
    schemas.AISLES: ("aisle_id",),
    schemas.DEPARTMENTS: ("department_id",),
}
MAX_LABEL_LENGTH = 35
REORDER_RATE_BINS = 40


def build_load_report(source: SourceTables) -> DataFrame:
    """Load all six source tables in full and profile each column."""
    profiles = {
        t.name: profiling.profile_columns(source.read(t))
        for t in schemas.DELIVERED_TABLES
    }
    return union_with_labels("table_name", profiles)


def profile_source_nulls(source: SourceTables) -> DataFrame:
    """Count missing values per column in each history table."""
    profiles = {
        t.name: profiling.profile_nulls(source.read(t)) for t in schemas.HISTORY_TABLES
    }
    return union_with_labels("table_name", profiles)


def profile_source_duplicates(
    source: SourceTables, tables: Sequence[schemas.Table] = schemas.HISTORY_TABLES
) -> DataFrame:
    """Count total rows, duplicate rows and duplicate keys in each table."""
    profiles = {
        t.name: profiling.duplicate_profile(source.read(t), t.key) for t in tables
    }
    return union_with_labels("table_name", profiles)


def profile_source_ranges(source: SourceTables) -> DataFrame:
    """Compute the range and cardinality of the main numeric columns."""
    profiles = {
        table.name: profiling.profile_ranges(
            source.read(table), columns, flags=["reordered"]
        )
        for table, columns in PROFILED_COLUMNS.items()
    }
    return union_with_labels("table_name", profiles)


def build_best_seller_chart(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best sellers with product names and truncated axis labels."""
    label = F.substring("product_name", 1, MAX_LABEL_LENGTH).alias("label")
    best_sellers = with_product_name(products.best_sellers(sales), catalog)
    return best_sellers.select(
        "pos", "product_id", "product_name", label, "n_lines"
    ).orderBy("pos")


def build_reorder_rate_chart(sales: DataFrame) -> DataFrame:
    """Build a histogram of product reorder rates, with the mean rate in every row."""
    rate = Ratio(F.col("reorders"), F.col("total_purchases"))
    return compute_histograms(
        sales, {"rate": rate}, REORDER_RATE_BINS, span=(0.0, 1.0)
    ).select(
        "bin",
        "bin_low",
        "bin_high",
        F.col("n").alias("n_products"),
        build_scalar_subquery(sales, F.avg("reorder_rate")).alias("mean_rate"),
    )


def build_weekday_reorder_chart(source: SourceTables) -> DataFrame:
    """Compute the mean reorder rate by department and day of the week."""
    lines = source.prior_lines
    departments = datasets.load_product_departments(source)
    n_partitions = compute_num_partitions(source.spark, lines.count())
    reorder_stats = products.aggregate_reorders_by_department_day(
        lines, source.orders, departments, n_partitions
    )
    return products.pivot_by_weekday(reorder_stats)


def explore(source: SourceTables, workspace: Workspace) -> DataFrame:
    """Write every profile and chart table under ``exploration`` and return the one-row summary.

    Order lines are aggregated once by order and once by product; most charts read only those results.
    """
    for table in schemas.HISTORY_TABLES:
        source.read(table)
    lines = source.prior_lines
    history = filter_orders_by_split(source.orders)
    aggregates = (
        basket_sizes(lines),
        products.aggregate_product_sales(lines),
        shoppers.user_activity(history),
    )
    sizes, sales, activity = run_concurrently(
        source.spark, [partial(materialize, frame) for frame in aggregates]
    )

    all_orders_filter = {"source": F.lit(True)}
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "nulls": lambda: profile_source_nulls(source),
        "duplicates": lambda: profile_source_duplicates(source),
        "ranges": lambda: profile_source_ranges(source),
        "first_order_gaps": lambda: profiling.check_first_order_gaps(source.orders),
        "basket_size_stats": lambda: basket_stats.size_stats(sizes, all_orders_filter),
        "basket_sizes": lambda: basket_stats.size_histograms(sizes, all_orders_filter),
        "best_sellers": lambda: build_best_seller_chart(sales, source.products),
        "popularity_curve": lambda: products.popularity_curve(sales),
        "reorder_rates": lambda: build_reorder_rate_chart(sales),
        "orders_by_time": lambda: shoppers.orders_by_time(history),
        "user_activity_stats": lambda: shoppers.compute_activity_stats(activity),
        "user_activity": lambda: shoppers.compute_activity_histograms(history),
        "department_purchases": lambda: products.department_purchases(
            sales, datasets.load_product_departments(source)
        ),
        "department_weekday_reorder": lambda: build_weekday_reorder_chart(source),
        "cart_position_reorder": lambda: products.cart_position_reorder(lines),
    }

    def write_report(name: str) -> DataFrame:
        return workspace.report(f"exploration/{name}").write(report_builders[name]())

    reports = dict(
        zip(
            report_builders,
            run_concurrently(
                source.spark, [partial(write_report, name) for name in report_builders]
            ),
        )
    )
    summary = _build_summary(source, sizes, sales, reports["popularity_curve"])
    return workspace.report("exploration/summary").write(summary)


def _build_summary(
    source: SourceTables,
    sizes: DataFrame,
    sales: DataFrame,
    popularity_curve: DataFrame,
) -> DataFrame:
    size = F.col("basket_size")
    multi_product_pct = percent(F.count_if(size >= MIN_PRODUCTS), F.count("*"))
    top_share_pct = F.when(
        F.col("in_leading_percent"), F.col("cumulative_pct")
    ).otherwise(0.0)
    sales_summary = sales.agg(
        sum_or_zero("n_lines").alias("n_lines"),
        percent(F.sum("reorders"), F.sum("total_purchases")).alias("reorder_pct"),
        F.count_if("high_reorder").alias("n_high_reorder"),
    )
    return sales_summary.select(
        build_scalar_subquery(source.orders, F.count_distinct("user_id")).alias(
            "n_users"
        ),
        build_count_subquery(filter_orders_by_split(source.orders)).alias(
            "n_prior_orders"
        ),
        build_count_subquery(source.products).alias("n_products"),
        build_count_subquery(source.aisles).alias("n_aisles"),
        build_count_subquery(source.departments).alias("n_departments"),
        "n_lines",
        "reorder_pct",
        build_scalar_subquery(sizes, F.avg(size)).alias("basket_mean"),
        build_scalar_subquery(sizes, F.median(size)).alias("basket_median"),
        build_scalar_subquery(sizes, multi_product_pct).alias("multi_product_pct"),
        build_scalar_subquery(popularity_curve, F.max(top_share_pct)).alias(
            "top_share_pct"
        ),
        "n_high_reorder",
    )
