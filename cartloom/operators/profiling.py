"""Data profiling for raw tables: nulls, duplicates, value ranges and consistency checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import repartition_by_row_count, build_hot_key_filter
from cartloom.functions.ratios import percent, sum_or_zero
from cartloom.functions.validity import VALID_RANGES, in_range
from cartloom.operators import baskets
from cartloom.operators.reshape import (
    aggregate_rows,
    union_with_labels,
    build_scalar_subquery,
)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute ``column_name, n_rows, n_null, null_pct`` for every column in a single pass."""

    def build_null_aggregates(name: str) -> list[Column]:
        n_rows = F.count("*")
        n_null = F.count("*") - F.count(name)
        return [
            n_rows.alias("n_rows"),
            n_null.alias("n_null"),
            percent(n_null, n_rows).alias("null_pct"),
        ]

    return aggregate_rows(
        df, "column_name", {name: build_null_aggregates(name) for name in df.columns}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_rows, n_null, n_distinct`` and, for string columns, ``n_chars``."""

    def build_column_aggregates(name: str, dtype: str) -> list[Column]:
        n_chars = sum_or_zero(F.length(name)) if dtype == "string" else F.lit(None)
        return [
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_distinct(name).alias("n_distinct"),
            n_chars.cast("bigint").alias("n_chars"),
        ]

    return aggregate_rows(
        df,
        "column_name",
        {name: build_column_aggregates(name, dtype) for name, dtype in df.dtypes},
    )


def build_null_rate_matrix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null percentages with a row per column name and a ``<table>_pct`` column per table."""
    profiles = {f"{name}_pct": profile_nulls(df) for name, df in tables.items()}
    by_column = union_with_labels("heading", profiles).groupBy("column_name")
    return by_column.pivot("heading", list(profiles)).max("null_pct")


def count_rows_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count total rows (``n_rows``) and distinct rows (``n_variants``) for each key."""

    def count_rows(subset: DataFrame) -> DataFrame:
        distinct_rows = subset.groupBy(*subset.columns).agg(
            F.count("*").alias("_copies")
        )
        counts = (F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        return distinct_rows.groupBy(*key_cols).agg(*counts)

    # Duplicates are rare, so partial aggregation saves little; shuffle once by key, not twice.
    n_rows = df.count()
    is_hot_key = build_hot_key_filter(df, key_cols[0], baskets.HOT_ORDER_LINES)
    if is_hot_key is None:
        return count_rows(repartition_by_row_count(df, n_rows, key_cols[0]))
    non_skewed = repartition_by_row_count(df.filter(~is_hot_key), n_rows, key_cols[0])
    return count_rows(non_skewed).union(count_rows(df.filter(is_hot_key)))


def build_duplicate_aggregates(
    n_columns: int, among: Column | bool = True
) -> list[Column]:
    """Build table size and duplicate row and key aggregates over :func:`count_rows_by_key`."""
    n_rows, n_variants, n_keys = (
        sum_or_zero(F.when(F.lit(among), count))
        for count in (F.col("n_rows"), F.col("n_variants"), F.lit(1))
    )
    return [
        n_rows.alias("n_rows"),
        F.lit(n_columns).alias("n_columns"),
        (n_rows - n_variants).alias("n_repeated_rows"),
        (n_rows - n_keys).alias("n_repeated_keys"),
    ]


def duplicate_profile(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the table's size and its duplicate row and duplicate key counts."""
    return count_rows_by_key(df, key_cols).agg(
        *build_duplicate_aggregates(len(df.columns))
    )


def profile_ranges(
    df: DataFrame, columns: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Return min, max and exact cardinality per numeric column, plus the domain for ``flags``."""

    def profile_column(name: str) -> DataFrame:
        domain = F.sort_array(F.collect_list(name)) if name in flags else F.lit(None)
        return (
            df.select(name)
            .distinct()
            .agg(
                F.min(name).cast("double").alias("min_value"),
                F.max(name).cast("double").alias("max_value"),
                F.count(name).alias("n_distinct"),
                domain.cast("array<int>").alias("domain"),
            )
        )

    return union_with_labels(
        "column_name", {name: profile_column(name) for name in columns}
    )


def check_value_ranges(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of the given orders' lines within each expected range. Nulls are invalid.

    Lines are aggregated per order before the join; order-level values are weighted by line count.
    """
    line_cols = [name for name in VALID_RANGES if name in lines.columns]
    counts = lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(in_range(name)).alias(name) for name in line_cols),
    )

    def build_validity_aggregates(name: str) -> list[Column]:
        valid_per_order = (
            F.col(name)
            if name in line_cols
            else F.when(in_range(name), F.col("n_lines"))
        )
        n_lines = sum_or_zero("n_lines")
        n_valid = sum_or_zero(valid_per_order)
        return [
            n_lines.alias("n_lines"),
            n_valid.alias("n_valid"),
            percent(n_valid, n_lines).alias("valid_pct"),
            (n_valid == n_lines).alias("all_valid"),
        ]

    joined = counts.join(orders, "order_id")
    aggregates = {
        name: build_validity_aggregates(name)
        for name in VALID_RANGES
        if name in joined.columns
    }
    return aggregate_rows(joined, "column_name", aggregates)


def check_first_order_gaps(orders: DataFrame) -> DataFrame:
    """Report in one row whether ``days_since_prior_order`` is null for exactly the first orders."""
    is_first = F.col("order_number").eqNullSafe(1)
    is_gap_null = F.col("days_since_prior_order").isNull()
    return orders.agg(
        F.count("*").alias("n_orders"),
        F.count_if(is_first).alias("n_first"),
        F.count_if(is_gap_null).alias("n_null_gap"),
        percent(F.count_if(is_gap_null), F.count("*")).alias("null_gap_pct"),
        F.count_if(is_first & ~is_gap_null).alias("n_first_with_gap"),
        F.count_if(~is_first & is_gap_null).alias("n_later_without_gap"),
        (F.count_if(is_first != is_gap_null) == 0).alias("consistent"),
    )


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Summarize line count, exact distinct orders, users and products, and reorder percentage."""
    return lines.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        (F.avg("reordered") * 100).alias("reorder_pct"),
    )


def compute_class_balance(
    lines: DataFrame, orders: DataFrame, label_col: str = "reordered"
) -> DataFrame:
    """Compute the count and share of the given orders' lines for each non-null label value."""
    counts = (
        lines.filter(F.isnotnull(label_col))
        .groupBy("order_id", label_col)
        .count()
        .join(orders.select("order_id"), "order_id")
        .groupBy(label_col)
        .agg(F.sum("count").alias("n_lines"))
    )
    n_labelled = build_scalar_subquery(counts, F.sum("n_lines"))
    return counts.withColumn("share_pct", percent(F.col("n_lines"), n_labelled))
