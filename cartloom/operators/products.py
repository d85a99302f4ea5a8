"""Product and department sales metrics. Order lines are aggregated before names are joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.calendar import DAY_COLUMNS
from cartloom.functions.ratios import percent, sum_or_zero
from cartloom.functions.validity import in_range
from cartloom.operators.baskets import join_orders
from cartloom.operators.ranking import SortOrder, get_top_k_rows, with_running_totals
from cartloom.operators.reshape import build_count_subquery, build_scalar_subquery

HABITUAL_REORDER_RATE = 0.8
# 4,096 HyperLogLog registers: 99% of the estimates are within 5% of the exact count.
HLL_LG_CONFIG_K = 12


def _get_sales_sort_order() -> SortOrder:
    return [F.desc("n_lines"), "product_id"]


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Compute each product's line count, non-null reorder flag count, reorders and reorder rate."""
    purchases = F.count("reordered")
    reorders = sum_or_zero("reordered")
    reorder_rate = F.try_divide(reorders, purchases)
    return lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        purchases.alias("total_purchases"),
        reorders.alias("reorders"),
        reorder_rate.alias("reorder_rate"),
        F.coalesce(reorder_rate > HABITUAL_REORDER_RATE, F.lit(False)).alias(
            "high_reorder"
        ),
    )


def best_sellers(sales: DataFrame, k: int = 20) -> DataFrame:
    """Return ``product_id, n_lines, pos`` for the top k products by line count."""
    return get_top_k_rows(
        sales.select("product_id", "n_lines"), _get_sales_sort_order(), k
    )


def popularity_curve(sales: DataFrame) -> DataFrame:
    """Rank all products by line count, with their cumulative share and log-log coordinates."""
    ranked = with_running_totals(
        sales.select("product_id", "n_lines"),
        _get_sales_sort_order(),
        pos=F.lit(1),
        lines_so_far=F.col("n_lines"),
    )
    return ranked.select(
        "product_id",
        "n_lines",
        "pos",
        percent(
            F.col("lines_so_far"), build_scalar_subquery(ranked, F.sum("n_lines"))
        ).alias("cumulative_pct"),
        F.log10("pos").alias("log_pos"),
        F.log10("n_lines").alias("log_lines"),
        (F.col("pos") * 100 <= build_count_subquery(ranked)).alias(
            "in_leading_percent"
        ),
    )


def build_product_features(clean_lines: DataFrame) -> DataFrame:
    """Compute per-product order and user counts, reorder rate and, if present, mean cart position.

    Clean lines are unique per order and product, so the row count equals the order count.
    """
    features = [
        F.count("*").alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("reordered").alias("reorder_rate"),
    ]
    if "add_to_cart_order" in clean_lines.columns:
        features.append(F.avg("add_to_cart_order").alias("avg_cart_position"))
    return clean_lines.groupBy("product_id").agg(*features)


def estimate_product_reach(lines: DataFrame) -> DataFrame:
    """Count lines per product and estimate distinct orders and users with HyperLogLog sketches."""

    def estimate_distinct(id_col: str) -> Column:
        sketch = F.hll_sketch_agg(id_col, HLL_LG_CONFIG_K)
        # Union the sketch with itself so that the estimate depends only on its registers
        # and is unaffected by row order or duplicate rows.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        estimate_distinct("order_id").alias("approx_orders"),
        estimate_distinct("user_id").alias("approx_users"),
    )


def department_purchases(sales: DataFrame, product_departments: DataFrame) -> DataFrame:
    """Return ``department, n_lines``, excluding products without a department name."""
    by_department = sales.join(product_departments, "product_id").groupBy("department")
    return by_department.agg(F.sum("n_lines").alias("n_lines")).orderBy(
        F.desc("n_lines")
    )


def aggregate_reorders_by_department_day(
    lines: DataFrame,
    orders: DataFrame,
    product_departments: DataFrame,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return ``department, order_dow, n_flagged, mean_reorder`` for orders with a valid day."""
    order_days = orders.filter(in_range("order_dow")).select("order_id", "order_dow")
    return (
        join_orders(lines, order_days, n_tasks)
        .groupBy("product_id", "order_dow")
        .agg(
            F.count("reordered").alias("n_flagged"),
            F.sum("reordered").alias("reorders"),
        )
        .join(product_departments, "product_id")
        .groupBy("department", "order_dow")
        .agg(
            F.sum("n_flagged").alias("n_flagged"),
            F.try_divide(F.sum("reorders"), F.sum("n_flagged")).alias("mean_reorder"),
        )
    )


def pivot_by_weekday(reorder_rates: DataFrame) -> DataFrame:
    """Pivot mean reorder rates to one column per day of the week, filling nulls with 0."""
    days = list(range(len(DAY_COLUMNS)))
    pivoted = (
        reorder_rates.groupBy("department").pivot("order_dow", days).max("mean_reorder")
    )
    return pivoted.toDF("department", *DAY_COLUMNS).fillna(0.0)


def cart_position_reorder(lines: DataFrame, max_position: int = 20) -> DataFrame:
    """Compute the reorder rate for each cart position from 1 to ``max_position``."""
    return (
        lines.filter(F.col("add_to_cart_order").between(1, max_position))
        .groupBy("add_to_cart_order")
        .agg(
            F.count("reordered").alias("n_lines"),
            F.avg("reordered").alias("mean_reorder"),
        )
        .orderBy("add_to_cart_order")
    )
