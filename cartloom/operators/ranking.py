"""Top-k selection and global row numbering without sorting a whole table in one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.execution import materialize

SortOrder = Sequence[Column | str]


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top k rows of each group, numbered from 1 in ``pos``.

    Spark applies the limit on both sides of the shuffle, so a skewed group shuffles only k rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(F.col("pos") <= k)


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return get_top_k_per_group(df, group_cols, order_by, 1).drop("pos")


def get_top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top k rows, numbered from 1 in ``pos``. Only k rows enter the global window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("pos", row_number)


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    n_partitions: int | None = None,
    /,
    **weights: Column,
) -> DataFrame:
    """Add a running total of each integer weight, named by its keyword, over a total ordering.

    Rows are range-partitioned and checkpointed, which keeps partition assignment stable across
    task retries. Each partition is then summed independently, offset by the total of the preceding
    partitions; only one row per partition is collected to the driver. Spark chooses the number of
    partitions unless ``n_partitions`` is given.
    """
    repartition_args = order_by if n_partitions is None else [n_partitions, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*repartition_args).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy("_range").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    totals = {row["_range"]: row for row in partition_sums.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_partition_offset(name: str) -> Column:
        preceding_totals = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
        )
        return F.expr(f"array({offsets})[_range]")

    running_totals = {
        name: build_partition_offset(name) + F.sum(w).over(window)
        for name, w in weights.items()
    }
    if n_partitions is not None:
        partitioned = partitioned.repartitionById(n_partitions, "_range")
    return partitioned.withColumns(running_totals).drop("_range")


def with_index(
    df: DataFrame, order_by: SortOrder, index_col: str, n_partitions: int | None = None
) -> DataFrame:
    """Add a contiguous zero-based row index. ``order_by`` must define a total ordering."""
    numbered = with_running_totals(df, order_by, n_partitions, **{index_col: F.lit(1)})
    return numbered.withColumn(index_col, F.col(index_col) - 1)
