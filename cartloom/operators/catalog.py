"""Join order lines to their orders and to the catalog.

These joins use no broadcast hints. Spark automatically broadcasts catalog tables whose file size
is below its threshold; larger ones are shuffled, and adaptive query execution handles product skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.sources.schemas import HISTORY

CATALOG_COLUMNS = ("product_name", "aisle_id", "aisle", "department_id", "department")


def filter_orders_by_split(orders: DataFrame, split: str = HISTORY) -> DataFrame:
    """Return the orders whose ``eval_set`` exactly matches ``split``."""
    return orders.filter(F.col("eval_set") == split)


def with_order_columns(
    lines: DataFrame, orders: DataFrame, split: str = HISTORY
) -> DataFrame:
    """Join lines to the orders of one split, order columns first. Unmatched lines are dropped."""
    return filter_orders_by_split(orders, split).join(lines, "order_id")


def with_history_flag(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``in_history``: whether a row's order is a known history order."""
    history = filter_orders_by_split(orders).select(
        "order_id", F.lit(True).alias("in_history")
    )
    return df.join(history, "order_id", "left").fillna({"in_history": False})


def with_catalog(
    df: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Left join product, aisle and department columns. Unmatched rows are kept with nulls."""
    return (
        df.join(products, "product_id", "left")
        .join(aisles, "aisle_id", "left")
        .join(departments, "department_id", "left")
        .select(*df.columns, *CATALOG_COLUMNS)
    )


def with_product_name(
    df: DataFrame,
    products: DataFrame,
    join_key: str = "product_id",
    output_col: str = "product_name",
) -> DataFrame:
    """Add the catalog name of the product in column ``join_key``; null if it is unknown."""
    names = products.select(
        F.col("product_id").alias(join_key), F.col("product_name").alias(output_col)
    )
    return df.join(names, join_key, "left").select(*df.columns, output_col)


def product_name_or_id() -> Column:
    """Return the product name, or its id if the name is null, for labels that must not be empty."""
    return F.coalesce("product_name", F.col("product_id").cast("string"))


def get_product_departments(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Return ``product_id, department`` for products with a non-null department name."""
    named_departments = departments.filter(F.col("department").isNotNull())
    return products.join(named_departments, "department_id").select(
        "product_id", "department"
    )
