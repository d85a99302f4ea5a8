"""Helpers for combining separately computed metrics into one report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def build_labelled_structs(
    label_col: str, rows: Mapping[str, Sequence[Column]]
) -> Column:
    """Build an array with one labelled struct per entry, for use with ``inline``."""
    return F.array(
        *(
            F.struct(F.lit(name).alias(label_col), *fields)
            for name, fields in rows.items()
        )
    )


def aggregate_rows(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one labelled row of aggregates per entry in a single pass over the DataFrame."""
    return df.agg(build_labelled_structs(label_col, aggregates).alias("rows")).select(
        F.inline("rows")
    )


def build_scalar_subquery(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in any other DataFrame."""
    return df.agg(aggregate).scalar()


def build_count_subquery(df: DataFrame) -> Column:
    """Return the row count of a DataFrame as a scalar subquery."""
    return build_scalar_subquery(df, F.count("*"))
