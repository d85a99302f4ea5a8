"""Baskets: the distinct products of each order, as one sorted array.

Order lines are partially aggregated into product sets before the shuffle, so the history is
shuffled once, at a fraction of its size. Hot orders are detected before any set is collected: their
lines are partitioned by product, and a very large basket is split across several rows.

A basket table has the columns ``order_id``, ``basket_size``, ``items`` and ``is_head``. The rows
of a basket hold disjoint subsets of its items, and exactly one has ``is_head`` set. Most operators
read a basket table more than once, so pass it through :func:`cartloom.execution.materialize` first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.config import CleaningSettings
from cartloom.errors import require_columns
from cartloom.execution import (
    broadcast_if_small,
    materialize_lookup,
    repartition_by_row_count,
    build_hot_key_filter,
)
from cartloom.functions.hashing import hash_to_bucket
from cartloom.operators.catalog import filter_orders_by_split
from cartloom.operators.ranking import get_top_k_rows
from cartloom.sources.schemas import LINE_KEY

HOT_ORDER_LINES = 100_000
HOT_USER_ROWS = 50_000
MAX_LISTED_ITEMS = 5_000
MIN_PRODUCTS = CleaningSettings.min_products

Step = Callable[[DataFrame], DataFrame]


def apply_with_skew_handling(lines: DataFrame, ordinary: Step, hot: Step) -> DataFrame:
    """Apply ``hot`` to the lines of hot orders and ``ordinary`` to the rest, and union the results.

    ``ordinary`` can safely process all lines of an order in a single task.
    """
    require_columns(lines.columns, LINE_KEY, "the order lines")
    is_hot = build_hot_key_filter(lines, "order_id", HOT_ORDER_LINES)
    if is_hot is None:
        return ordinary(lines)
    return ordinary(lines.filter(~is_hot)).unionByName(hot(lines.filter(is_hot)))


def join_orders(
    lines: DataFrame, orders: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Join raw lines to orders, order columns first, avoiding a shuffle of hot orders' lines.

    Other lines are joined in ``n_partitions`` partitions, or as many as Spark chooses if unset.
    """

    def join_ordinary(df: DataFrame) -> DataFrame:
        if n_partitions is None:
            return orders.join(df, "order_id")
        partitioned_orders, df = (
            side.repartition(n_partitions, "order_id") for side in (orders, df)
        )
        # Renaming preserves the partition count; Spark overrides it when joining two bare shuffles.
        df, join_condition = df.withColumnRenamed("order_id", "_of"), F.col(
            "order_id"
        ) == F.col("_of")
        joined = partitioned_orders.hint("merge").join(df, join_condition)
        return joined.select("order_id", *joined.drop("order_id", "_of").columns)

    def join_hot(df: DataFrame) -> DataFrame:
        hot_orders = orders.join(df.select("order_id").distinct(), "order_id")
        return materialize_lookup(hot_orders).join(df, "order_id")

    return apply_with_skew_handling(lines, join_ordinary, join_hot)


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Count distinct products and lines per order, as ``order_id, basket_size, n_lines``."""

    def make_size_step(size_expr: Column) -> Step:
        counts = (
            size_expr.cast("bigint").alias("basket_size"),
            F.count("*").alias("n_lines"),
        )
        return lambda df: df.groupBy("order_id").agg(*counts)

    return apply_with_skew_handling(
        lines,
        ordinary=make_size_step(F.size(F.collect_set("product_id"))),
        hot=make_size_step(F.count_distinct("product_id")),
    )


def build_baskets(lines: DataFrame, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Build the basket table for orders with at least ``min_products`` distinct products.

    Smaller orders carry no co-purchase information.
    """

    def aggregate_hot(df: DataFrame) -> DataFrame:
        pairs = df.select(*LINE_KEY).distinct()
        sizes = pairs.groupBy("order_id").agg(
            F.count("*").alias("basket_size"), F.min("product_id").alias("lowest")
        )
        salt = hash_to_bucket(
            "product_id", F.ceil(F.col("basket_size") / HOT_ORDER_LINES)
        )
        return (
            pairs.join(sizes, "order_id")
            .groupBy("order_id", "basket_size", salt.alias("share"))
            .agg(
                F.sort_array(F.collect_list("product_id")).alias("items"),
                F.bool_or(F.col("product_id") == F.col("lowest")).alias("is_head"),
            )
            .drop("share")
        )

    baskets = apply_with_skew_handling(
        lines, lambda df: _aggregate_whole_baskets(df, "product_id"), aggregate_hot
    )
    return baskets.filter(F.col("basket_size") >= min_products)


def build_history_baskets(
    orders: DataFrame, lines: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Build baskets with ``user_id`` for history orders: the training data for every model."""
    order_users = filter_orders_by_split(orders).select("order_id", "user_id")
    return build_baskets(lines, min_products).join(order_users, "order_id")


def compute_history_basket_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute basket sizes for history orders that have lines, including single-product orders."""
    return basket_sizes(lines).join(
        filter_orders_by_split(orders), "order_id", "left_semi"
    )


def build_aisle_baskets(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each basket's products with their aisles. Baskets with no aisle are kept, empty."""
    with_aisles = explode_baskets(baskets).join(products, "product_id", "left")
    return _aggregate_whole_baskets(with_aisles, "aisle_id")


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode a basket table into one row per order and ``product_id``."""
    return baskets.withColumn("product_id", F.explode("items")).drop("items", "is_head")


def is_whole() -> Column:
    """Return whether a basket table row contains its entire basket."""
    return F.size("items") == F.col("basket_size")


def filter_basket_items(baskets: DataFrame, allowed_items: DataFrame) -> DataFrame:
    """Return one ``items`` row per basket, filtered to the values in a single-column DataFrame.

    Baskets left with fewer than two items contain no pairs and are dropped. A short allowlist is
    applied as an array filter; long allowlists and multi-row baskets use a semi join.
    """
    allowed_ids = [row[0] for row in allowed_items.take(MAX_LISTED_ITEMS + 1)]

    def filter_by_join(df: DataFrame, allowlist: DataFrame) -> DataFrame:
        matched = explode_baskets(df).join(
            allowlist.toDF("product_id"), "product_id", "left_semi"
        )
        return _aggregate_whole_baskets(matched, "product_id").select("items")

    if len(allowed_ids) > MAX_LISTED_ITEMS:
        filtered = filter_by_join(baskets, allowed_items)
    else:
        filtered_items = F.filter("items", lambda item: item.isin(allowed_ids)).alias(
            "items"
        )
        split_baskets = filter_by_join(
            baskets.filter(~is_whole()),
            broadcast_if_small(allowed_items, len(allowed_ids)),
        )
        filtered = (
            baskets.filter(is_whole()).select(filtered_items).union(split_baskets)
        )
    return filtered.filter(F.size("items") > 1)


def user_product_counts(lines: DataFrame) -> DataFrame:
    """Count each user's baskets containing each product, as ``user_id, product_id, frequency``."""
    return lines.groupBy("user_id", "product_id").agg(F.count("*").alias("frequency"))


def count_purchases_by_user(
    lines: DataFrame, n_lines: int, user_rows: DataFrame
) -> DataFrame:
    """Compute user-product counts, clustered by user, for an input of at most ``n_lines`` lines.

    A user's orders span partitions, so map-side aggregation would combine few rows and spill.
    Clustered rows compress well, and later aggregations by user can combine them locally.
    Only users that are hot keys in ``user_rows`` (e.g. the orders table) are salted by product.
    """
    is_hot = build_hot_key_filter(user_rows, "user_id", HOT_USER_ROWS)
    partition_key = ["user_id"]
    pairs = lines.select("user_id", "product_id")
    if is_hot is not None:
        partition_key = [*partition_key, "share"]
        pairs = pairs.withColumn("share", F.when(is_hot, F.col("product_id")))
    by_pair = repartition_by_row_count(pairs, n_lines, *partition_key).groupBy(
        *partition_key, "product_id"
    )
    counts = by_pair.agg(F.count("*").alias("frequency"))
    return counts.drop("share").sortWithinPartitions("user_id")


def count_live_purchases(live_lines: DataFrame) -> DataFrame:
    """Compute user-product counts for the live feed, with baskets keyed by order and user."""
    basket_key = ["order_id", "user_id"]

    def get_ordinary_items(df: DataFrame) -> DataFrame:
        baskets = df.groupBy(*basket_key).agg(
            F.collect_set("product_id").alias("items")
        )
        return explode_baskets(baskets.filter(F.size("items") >= MIN_PRODUCTS))

    def get_hot_items(df: DataFrame) -> DataFrame:
        distinct_lines = df.select(*basket_key, "product_id").distinct()
        eligible_baskets = (
            distinct_lines.groupBy(*basket_key)
            .count()
            .filter(F.col("count") >= MIN_PRODUCTS)
        )
        return distinct_lines.join(
            materialize_lookup(eligible_baskets), basket_key, "left_semi"
        )

    return user_product_counts(
        apply_with_skew_handling(live_lines, get_ordinary_items, get_hot_items)
    )


def count_baskets_per_product(lines: DataFrame) -> DataFrame:
    """Count the baskets containing each product, as ``product_id, n_baskets``."""
    return lines.groupBy("product_id").agg(F.count("*").alias("n_baskets"))


def get_top_products(basket_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by basket count, with their ``pos``; ties go to the lower id."""
    return get_top_k_rows(basket_counts, [F.desc("n_baskets"), "product_id"], k)


def _aggregate_whole_baskets(lines: DataFrame, item_col: str) -> DataFrame:
    items = F.collect_set(item_col)
    return lines.groupBy("order_id").agg(
        F.size(items).cast("bigint").alias("basket_size"),
        F.sort_array(items).alias("items"),
        F.lit(True).alias("is_head"),
    )
