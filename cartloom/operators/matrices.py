"""Sparse order-product and user-product matrices, stored as one row per populated entry."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom import execution
from cartloom.config import FactorSettings
from cartloom.execution import (
    broadcast_if_small,
    repartition_by_row_count,
    materialize,
    run_concurrently,
)
from cartloom.functions.ratios import sum_or_zero
from cartloom.operators import vector_math
from cartloom.operators.baskets import explode_baskets, is_whole
from cartloom.operators.ranking import with_index
from cartloom.operators.reshape import build_labelled_structs


@dataclass(frozen=True)
class Axis:
    """A matrix dimension: its ids, their contiguous indexes by ascending id, and entry counts."""

    ids: DataFrame
    length: int

    @classmethod
    def of(cls, entries: DataFrame, entity: str) -> Axis:
        """Build an axis of ``<entity>_id, n_pairs, <entity>_index`` from matrix entries."""
        counts = materialize(
            entries.groupBy(f"{entity}_id").agg(F.count("*").alias("n_pairs"))
        )
        length = counts.count()
        n_ranges = max(1, math.ceil(length / execution.ROWS_PER_TASK))
        ids = with_index(counts, [f"{entity}_id"], f"{entity}_index", n_ranges)
        return cls(materialize(ids), length)

    def lookup(self) -> DataFrame:
        """Return the id-to-index lookup table, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.ids.drop("n_pairs"), self.length)


@dataclass(frozen=True)
class UserProductMatrix:
    """A sparse matrix with one row per user-product pair and an index-to-id mapping per axis."""

    pairs: DataFrame
    users: Axis
    products: Axis

    @property
    def cells(self) -> DataFrame:
        """The user-product pairs joined with their ``user_index`` and ``product_index``."""
        indexed = self.pairs.join(self.products.lookup(), "product_id")
        if self.users.length > execution.MAX_BROADCAST_ROWS:
            indexed = repartition_by_row_count(indexed, self.pairs.count(), "user_id")
        return indexed.join(self.users.lookup(), "user_id")


def build_user_product_matrix(pairs: DataFrame) -> UserProductMatrix:
    """Index user-product pairs. The input is read three times, so store or checkpoint it first."""
    axis_builders = [partial(Axis.of, pairs, entity) for entity in ("user", "product")]
    return UserProductMatrix(
        pairs, *run_concurrently(pairs.sparkSession, axis_builders)
    )


def aggregate_user_product_values(
    lines: DataFrame, value_col: str = "purchase_count"
) -> DataFrame:
    """Sum ``value_col`` per user and product, or count the lines if the column is missing."""
    agg_expr = sum_or_zero(value_col) if value_col in lines.columns else F.count("*")
    return lines.groupBy("user_id", "product_id").agg(agg_expr.alias(value_col))


def confidence(frequency: Column, alpha: float = FactorSettings.alpha) -> Column:
    """Convert purchase frequency to an implicit-feedback confidence weight for factorization."""
    return 1.0 + float(alpha) * frequency


def build_transactions(baskets: DataFrame) -> DataFrame:
    """Return one row per basket with its product ids and their binary matrix column indexes.

    If the product axis is small enough to broadcast, unsplit baskets are indexed without a shuffle.
    """
    product_axis = Axis.of(explode_baskets(baskets), "product")

    def index_by_join(df: DataFrame) -> DataFrame:
        arrays = (
            F.sort_array(F.collect_list(name))
            for name in ("product_id", "product_index")
        )
        indexed = explode_baskets(df).join(product_axis.lookup(), "product_id")
        return (
            indexed.groupBy("order_id")
            .agg(*arrays)
            .toDF("order_id", "items", "indexes")
        )

    if product_axis.length > execution.MAX_BROADCAST_ROWS:
        indexed = index_by_join(baskets)
    else:
        sorted_ids = (
            product_axis.ids.toArrow().sort_by("product_id")["product_id"].to_numpy()
        )
        broadcast_ids = baskets.sparkSession.sparkContext.broadcast(sorted_ids)

        @F.arrow_udf("array<bigint>")
        def lookup_indexes(items: pa.Array) -> pa.Array:
            return vector_math.places_in(items, broadcast_ids.value)

        mapped = baskets.filter(is_whole()).select(
            "order_id", "items", lookup_indexes("items")
        )
        indexed = index_by_join(baskets.filter(~is_whole())).union(mapped)
    return indexed.select(
        "order_id",
        F.col("items").alias("product_ids"),
        F.size("items").alias("n_products"),
        F.col("indexes").cast("array<int>").alias("column_indexes"),
        F.lit(product_axis.length).alias("n_columns"),
    )


def to_dense_view(
    entries: DataFrame,
    row_key: str,
    pivot_col: str,
    value: Column,
    column_ids: Sequence[int],
) -> DataFrame:
    """Pivot a sparse matrix for display, one column per id in ``column_ids``, with nulls as 0."""
    return (
        entries.groupBy(row_key)
        .pivot(pivot_col, list(column_ids))
        .agg(F.sum(value))
        .fillna(0)
    )


def compute_sparsity(clean_lines: DataFrame) -> DataFrame:
    """Compute the shape and sparsity of the basket, purchase and reorder matrices.

    ``clean_lines`` must have ``is_head`` set on one line per order, so all counts take one pass.
    """
    pairs = clean_lines.groupBy("user_id", "product_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_head").alias("n_heads"),
        F.sum("reordered").alias("reorders"),
    )
    counts = pairs.agg(
        sum_or_zero("n_heads").alias("orders"),
        sum_or_zero("n_lines").alias("lines"),
        F.count("*").alias("pairs"),
        F.count_if(F.col("reorders") > 0).alias("reordered_pairs"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
    )

    def build_stats(n_rows_col: str, n_nonzero_col: str) -> list[Column]:
        n_cells = F.col(n_rows_col).cast("double") * F.col("products")
        return [
            F.col(n_rows_col).alias("n_rows"),
            F.col("products").alias("n_columns"),
            F.col(n_nonzero_col).alias("n_filled"),
            (100 * (1 - F.try_divide(n_nonzero_col, n_cells))).alias("sparsity_pct"),
            F.try_divide(n_nonzero_col, n_rows_col).alias("filled_per_row"),
        ]

    stats_by_matrix = {
        "order_product": build_stats("orders", "lines"),
        "user_product": build_stats("users", "pairs"),
        "user_product_reordered": build_stats("users", "reordered_pairs"),
    }
    return counts.select(F.inline(build_labelled_structs("matrix", stats_by_matrix)))
