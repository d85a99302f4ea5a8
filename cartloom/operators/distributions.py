"""Exact summary statistics and histograms, computed from value counts instead of raw rows.

Both process multiple named measures of a DataFrame in a single pass. Nulls are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.operators.ranking import with_running_totals
from cartloom.operators.reshape import build_labelled_structs

_BIN_SCHEMA = pa.schema(
    {"measure": pa.string(), "bin": pa.int32()}
    | dict.fromkeys(["bin_low", "bin_high", "at_least", "below", "area"], pa.float64())
)

Measures = Mapping[str, Column]


class Ratio(NamedTuple):
    """A measure defined as a quotient. Its value is null when the denominator is 0."""

    numerator: Column
    denominator: Column

    def cells(self) -> list[Column]:
        """Return the ``value, numerator, denominator`` columns as doubles."""
        operands = {
            name: column.cast("double") for name, column in self._asdict().items()
        }
        value = F.try_divide(*operands.values())
        return [
            value.alias("value"),
            *(column.alias(name) for name, column in operands.items()),
        ]


def describe(
    df: DataFrame, measures: Measures, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per measure.

    Percentiles are linearly interpolated from a distributed cumulative count. Spark's
    ``percentile`` holds all distinct values in one task, which does not scale to continuous data.
    """
    value = F.col("value")
    weight = F.col("weight")
    n = F.col("n_values")
    counts = _value_counts(df, measures)
    cumulative = with_running_totals(counts, ["measure", "value"], through=weight)
    totals = cumulative.groupBy("measure").agg(
        F.sum(weight).alias("n_values"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean_value"),
        F.min(F.col("through") - weight).alias("before"),
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("through") - F.col("before") > rank, value))

    def compute_percentile(percentile: int) -> Column:
        rank = (n - 1) * percentile / 100
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return (lower + (upper - lower) * (rank - F.floor(rank))).alias(
            f"p{percentile}"
        )

    sum_of_squares = F.sum(weight * F.pow(value - F.col("mean_value"), 2))
    statistics = (
        cumulative.join(
            F.broadcast(totals), "measure"
        )  # Safe to broadcast: one row per measure
        .groupBy("measure", "n_values", "mean_value")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(compute_percentile(percentile) for percentile in percentiles),
            F.max(value).alias("max_value"),
        )
    )
    return (
        _build_measure_names(df, measures)
        .join(statistics, "measure", "left")
        .fillna({"n_values": 0})
    )


def median(df: DataFrame, value: Column) -> Column:
    """Return a column's exact median as a scalar subquery, which is null if there are no values."""
    return describe(df, {"value": value}, [50]).select("p50").scalar()


def compute_histograms(
    df: DataFrame,
    measures: Mapping[str, Column | Ratio],
    bins: int,
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute equal-width histograms as ``measure, bin, bin_low, bin_high, n, density``.

    The bins cover ``span`` if given, with out-of-range values counted in the first or last bin.
    Otherwise they cover each measure's min to max, padded by 0.5 on both sides if those are equal.
    Empty bins are included. Edges are exact fractions, and a value on an edge falls in the upper
    bin. Pass quotients such as 1/3 as a :class:`Ratio`, since floating-point rounding could
    otherwise put them just below an edge.
    """
    ratios = {
        n: m if isinstance(m, Ratio) else Ratio(m, F.lit(1))
        for n, m in measures.items()
    }
    values = df.select(
        F.inline(
            build_labelled_structs(
                "measure", {name: r.cells() for name, r in ratios.items()}
            )
        )
    )
    counts = materialize(
        values.dropna().groupBy(*values.columns).agg(F.count("*").alias("weight"))
    )
    exact_value = F.struct("value", "numerator", "denominator")
    summary = counts.groupBy("measure").agg(
        F.min(exact_value), F.max(exact_value), F.sum("weight")
    )

    spans = dict.fromkeys(measures if span else (), span)
    totals = {}
    for name, *bounds, weight in summary.collect():
        totals[name] = weight
        spans.setdefault(name, [Fraction(n) / Fraction(d) for _, n, d in bounds])
    bin_specs = [
        (name, *row)
        for name, bounds in spans.items()
        for row in _generate_bins(
            *bounds, bins, totals.get(name), isinstance(measures[name], Ratio)
        )
    ]
    columns = (
        dict(zip(_BIN_SCHEMA.names, zip(*bin_specs)))
        if bin_specs
        else _BIN_SCHEMA.empty_table().to_pydict()
    )
    bin_specs = df.sparkSession.createDataFrame(pa.table(columns, _BIN_SCHEMA))

    in_bin = (F.col("value") >= F.col("at_least")) & (F.col("value") < F.col("below"))
    binned = (
        counts.join(F.broadcast(bin_specs), "measure")
        .filter(in_bin)
        .groupBy("measure", "bin")
    )
    return (
        bin_specs.join(
            binned.agg(F.sum("weight").alias("n")), ["measure", "bin"], "left"
        )
        .fillna({"n": 0})
        .withColumn("density", F.col("n") / F.col("area"))
        .select("measure", "bin", "bin_low", "bin_high", "n", "density")
        .orderBy("measure", "bin")
    )


def _generate_bins(
    lower: Fraction | float,
    upper: Fraction | float,
    bins: int,
    total: int | None,
    is_ratio: bool,
) -> Iterator[tuple]:
    """Yield each bin's index, edges, floating-point comparison bounds and density divisor."""
    padding = Fraction(lower == upper, 2)
    width = (Fraction(upper) - Fraction(lower) + 2 * padding) / bins
    edges = [Fraction(lower) - padding + width * index for index in range(bins + 1)]

    def to_threshold(edge: Fraction) -> float:
        # Rounding is monotonic, so a rounded ratio can be compared with the rounded edge.
        rounded = float(edge)
        return (
            rounded
            if is_ratio or rounded >= edge
            else math.nextafter(rounded, math.inf)
        )

    thresholds = [-math.inf, *map(to_threshold, edges[1:-1]), math.inf]
    for index, (low, high) in enumerate(pairwise(map(float, edges))):
        yield index, low, high, *thresholds[index : index + 2], total and float(
            total * width
        )


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Cap values at ``upper_bound`` so that a long tail does not distort a chart's scale."""
    return F.when(value > upper_bound, upper_bound).otherwise(value)


def _value_counts(df: DataFrame, measures: Measures) -> DataFrame:
    rows = {
        name: [value.cast("double").alias("value")] for name, value in measures.items()
    }
    values = df.select(F.inline(build_labelled_structs("measure", rows))).filter(
        F.isnotnull("value")
    )
    return values.groupBy("measure", "value").agg(F.count("*").alias("weight"))


def _build_measure_names(df: DataFrame, measures: Measures) -> DataFrame:
    return df.sparkSession.tvf.explode(F.lit(list(measures))).toDF("measure")
