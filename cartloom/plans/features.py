"""Model inputs: purchase counts, the basket matrix and the user-product matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.execution import materialize_and_release_shuffles
from cartloom.jobs import datasets
from cartloom.operators import cleaning, matrices, shoppers
from cartloom.operators.reshape import union_with_labels
from cartloom.sources.tables import SourceTables


def purchase_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchases and reorders per user and product."""
    return shoppers.purchase_frequency(
        datasets.clean_lines(SourceTables(spark, source_dir))
    )


def basket_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cleaned order as a product list and a sparse row of the binary basket matrix."""
    return matrices.build_transactions(
        datasets.load_history_baskets(SourceTables(spark, source_dir))
    )


def user_item_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the nonzero user-product matrix entries with contiguous indices and confidences."""
    return _build_purchase_matrix(spark, source_dir).cells.select(
        "user_id",
        "product_id",
        "user_index",
        "product_index",
        "frequency",
        matrices.confidence(F.col("frequency")).alias("confidence"),
    )


def matrix_index_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map the row and column indices of the user-product matrix to user and product IDs."""
    matrix = _build_purchase_matrix(spark, source_dir)
    axes = {"user": matrix.users, "product": matrix.products}
    index_maps = {
        side: axis.ids.toDF("id", "n_pairs", "matrix_index")
        for side, axis in axes.items()
    }
    return union_with_labels("side", index_maps).select(
        "side", "matrix_index", "id", "n_pairs"
    )


def matrix_sparsity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute shape and sparsity of the basket and user-product matrices for model selection."""
    source = SourceTables(spark, source_dir)
    return matrices.compute_sparsity(
        cleaning.clean_history_with_head_flag(source.orders, source.prior_lines)
    )


def _build_purchase_matrix(
    spark: SparkSession, source_dir: str
) -> matrices.UserProductMatrix:
    counts = datasets.user_product_counts(SourceTables(spark, source_dir))
    return matrices.build_user_product_matrix(materialize_and_release_shuffles(counts))
