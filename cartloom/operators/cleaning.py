"""Cleaning of order lines: one line per order and product, no tiny baskets, time features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cartloom.errors import require_columns
from cartloom.functions import calendar
from cartloom.functions.ratios import percent, sum_or_zero
from cartloom.operators.baskets import MIN_PRODUCTS, apply_with_skew_handling
from cartloom.operators.catalog import with_order_columns
from cartloom.operators.ranking import get_first_per_group
from cartloom.operators.reshape import aggregate_rows
from cartloom.sources.schemas import LINE_KEY

# The columns that cleaning and the models cannot do without.
REQUIRED_COLUMNS = (
    "order_id",
    "user_id",
    "product_id",
    "reordered",
    "order_dow",
    "order_hour_of_day",
)
TIME_FEATURES = ("is_weekend", "time_of_day", "days_bucket")


def validate_columns(*frames: DataFrame) -> None:
    """Fail before any job starts unless the frames together have every required column."""
    available = list(dict.fromkeys(name for frame in frames for name in frame.columns))
    require_columns(available, REQUIRED_COLUMNS, "the order lines")


def deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Keep one line per order and product: the first in the cart, then the lowest ``reordered``."""
    return get_first_per_group(lines, LINE_KEY, _get_dedup_sort_order(lines))


def clean_baskets(
    lines: DataFrame,
    min_products: int = MIN_PRODUCTS,
    observation: Observation | None = None,
) -> DataFrame:
    """Drop repeated products, then the orders left with fewer than ``min_products`` lines."""
    return _filter_by_basket_size(
        _deduplicate_with_basket_size(lines), min_products, observation
    )


def _deduplicate_with_basket_size(lines: DataFrame) -> DataFrame:
    """One line per order and product, with the order's ``_size``; one also has its ``_n_lines``.

    For ordinary orders all this takes one shuffle and one sort, which a later join reuses.
    """

    def ordinary(part: DataFrame) -> DataFrame:
        order = Window.partitionBy("order_id")
        previous = F.col("_previous")
        is_new = ~previous.eqNullSafe(F.col("product_id"))
        sizes = {
            "_size": F.count_if(is_new).over(order),
            "_n_lines": F.when(previous.isNull(), F.count("*").over(order)),
        }
        lagged = F.lag("product_id").over(order.orderBy(*_get_dedup_sort_order(lines)))
        sized = part.withColumn("_previous", lagged).withColumns(sizes)
        return sized.filter(is_new).drop("_previous")

    def hot(part: DataFrame) -> DataFrame:
        sizes = part.groupBy("order_id").agg(
            F.count_distinct("product_id").alias("_size"),
            F.count("*").alias("_n_lines"),
            F.min("product_id").alias("_lowest"),
        )
        once = F.when(F.col("product_id") == F.col("_lowest"), F.col("_n_lines"))
        sized = deduplicate_order_lines(part).join(sizes, "order_id")
        return sized.withColumn("_n_lines", once).drop("_lowest")

    return apply_with_skew_handling(lines, ordinary, hot)


def _filter_by_basket_size(
    sized: DataFrame, min_products: int, observation: Observation | None = None
) -> DataFrame:
    if observation is not None:
        sized = sized.observe(
            observation,
            sum_or_zero(F.col("_n_lines") - F.col("_size")).alias("repeated_lines"),
            F.count("_n_lines").alias("orders"),
            F.count(F.when(F.col("_size") >= min_products, F.col("_n_lines"))).alias(
                "kept_orders"
            ),
        )
    return sized.filter(F.col("_size") >= min_products).drop("_size", "_n_lines")


def with_time_features(frame: DataFrame, null_label: str | None = None) -> DataFrame:
    """Add ``is_weekend``, ``time_of_day`` and, if there is a gap column, ``days_bucket``."""
    features = {
        "is_weekend": calendar.is_weekend(F.col("order_dow")),
        "time_of_day": calendar.time_of_day(F.col("order_hour_of_day")),
    }
    if "days_since_prior_order" in frame.columns:
        features["days_bucket"] = calendar.gap_bucket(
            F.col("days_since_prior_order"), null_label
        )
    return frame.withColumns(features)


def clean_flat_table(
    flat: DataFrame,
    min_products: int = MIN_PRODUCTS,
    time_features: bool = True,
    null_label: str | None = None,
) -> DataFrame:
    """Validate and clean lines that already carry their order's columns. Idempotent."""
    validate_columns(flat)
    tidy = clean_baskets(flat, min_products).select(flat.columns)
    return with_time_features(tidy, null_label) if time_features else tidy


def clean_history(
    orders: DataFrame,
    lines: DataFrame,
    min_products: int = MIN_PRODUCTS,
    observation: Observation | None = None,
) -> DataFrame:
    """The validated and tidied lines of the history orders, with their order's columns.

    The lines are tidied before the join, while they are still four numbers wide. An observation
    receives ``repeated_lines``, ``orders`` and ``kept_orders`` from that same pass.
    """
    validate_columns(orders, lines)
    return _filter_by_basket_size(
        with_order_columns(_deduplicate_with_basket_size(lines), orders),
        min_products,
        observation,
    )


def clean_history_with_head_flag(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The cleaned history with ``is_head`` set on one line of each order, to count orders by."""
    validate_columns(orders, lines)
    sized = with_order_columns(_deduplicate_with_basket_size(lines), orders).withColumn(
        "is_head", F.isnotnull("_n_lines")
    )
    return _filter_by_basket_size(sized, MIN_PRODUCTS)


def cleaning_audit(sizes: DataFrame, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """What each cleaning step leaves of the lines and orders, from the uncleaned basket sizes."""
    size = F.col("basket_size")
    is_kept = F.col("basket_size") >= min_products
    master, unique, kept = (
        sum_or_zero(lines) for lines in ("n_lines", size, F.when(is_kept, size))
    )

    def stage(before: Column, after: Column, orders: Column) -> list[Column]:
        return [
            after.alias("n_lines"),
            (before - after).alias("lines_removed"),
            percent(after, master).alias("lines_kept_pct"),
            orders.alias("n_orders"),
            percent(orders, F.count("*")).alias("orders_kept_pct"),
        ]

    stages = {
        "master": stage(master, master, F.count("*")),
        "deduplicated": stage(master, unique, F.count("*")),
        "clean": stage(unique, kept, F.count_if(is_kept)),
    }
    return aggregate_rows(sizes, "stage", stages)


def get_added_columns(before: DataFrame, after: DataFrame) -> list[str]:
    """The columns that a step added."""
    return [name for name in after.columns if name not in before.columns]


def _get_dedup_sort_order(lines: DataFrame) -> list[Column]:
    preference = ("product_id", "add_to_cart_order", "reordered")
    return [F.asc_nulls_last(name) for name in preference if name in lines.columns]
