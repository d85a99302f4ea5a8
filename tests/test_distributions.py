"""Tests for global row indexing, exact percentiles, histograms and exact ratios."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.functions.ratios import at_least, ratio_sort_key, multiply_as_decimal
from cartloom.operators.distributions import Ratio, describe, compute_histograms
from cartloom.operators.ranking import with_index, with_running_totals
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, rng.randrange(2**40)]), key) for key in range(500)]
    df = spark.createDataFrame(rows, "weight bigint, key bigint")
    result = with_running_totals(df, [F.desc("weight"), "key"], so_far=F.col("weight"))
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    totals = accumulate(weight for weight, _ in sorted_rows)
    assert_rows(result, [(*row, total) for row, total in zip(sorted_rows, totals)])


def test_index_is_contiguous_across_full_bigint_range(spark):
    ids = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in reversed(ids)], "id bigint")
    assert_rows(
        with_index(df, ["id"], "index"), [(value, i) for i, value in enumerate(ids)]
    )


def test_describe_matches_numpy(spark):
    values = np.random.default_rng(2).normal(1e6, 1, 999).round(2)
    df = spark.createDataFrame(
        [(float(value),) for value in values] + [(None,)], "x double"
    )
    x = F.col("x")
    measures = {
        "all": x,
        "largest": F.when(x == values.max(), x),
        "none": F.when(x < 0, x),
    }
    maximum = values.max()
    percentiles = np.percentile(values, [0, 1, 50, 95, 100])
    assert_rows(
        describe(df, measures, (1, 50, 95)),
        [
            ("all", 999, values.mean(), values.std(ddof=1), *percentiles),
            ("largest", 1, maximum, None, maximum, maximum, maximum, maximum, maximum),
            ("none", 0, *[None] * 7),
        ],
    )


@pytest.mark.parametrize("bins", [7, 30, 49])
def test_ratios_on_bin_edge_fall_in_upper_bin(spark, bins):
    values = [Fraction(n, d) for d in range(1, 50) for n in range(d * 3)]
    values = [value for value in values if Fraction(1, 3) <= value <= Fraction(7, 3)]
    df = spark.createDataFrame(
        [value.as_integer_ratio() for value in values], "n int, d int"
    )
    expected_bins = [
        min(int((value - Fraction(1, 3)) * bins / 2), bins - 1) for value in values
    ]
    counts = compute_histograms(
        df, {"ratio": Ratio(F.col("n"), F.col("d"))}, bins
    ).select("bin", "n")
    assert_rows(
        counts,
        [(bin_index, expected_bins.count(bin_index)) for bin_index in range(bins)],
    )


def test_histogram_bins_small_values_correctly_in_wide_range(spark):
    df = spark.createDataFrame(
        [(x,) for x in (-1e15, -1.0, -1e-30, 0.0, 1e15)], "x double"
    )
    histogram = compute_histograms(df, {"x": F.col("x")}, 32).filter("n > 0")
    assert_rows(histogram.select("bin", "n"), [(0, 1), (15, 2), (16, 1), (31, 1)])


def test_histogram_widens_constant_range_and_skips_all_null_column(spark):
    histogram = compute_histograms(
        spark.range(4), {"one": F.lit(3), "none": F.lit(None)}, 2
    )
    assert_rows(histogram, [("one", 0, 2.5, 3.0, 0, 0.0), ("one", 1, 3.0, 3.5, 4, 2.0)])


def test_constant_too_large_to_widen_range_falls_in_middle_bin(spark):
    histogram = compute_histograms(spark.range(4), {"huge": F.lit(1e30)}, 4)
    assert_rows(histogram.select("bin", "n"), [(0, 0), (1, 0), (2, 4), (3, 0)])


def test_ratios_of_large_counts_compare_exactly(spark):
    n = 10**12
    rows = [
        (1, n, n, n - 1, n + 1),
        (2, n - 1, n + 1, n, n),
        (3, 3, 5, 15, 1),
        (4, n, n, n, n),
    ]
    rows.append((5, n + 1, n + 1, n, n + 2))
    df = spark.createDataFrame(rows, "id int, a bigint, b bigint, c bigint, d bigint")
    ratio = multiply_as_decimal(F.col("a"), F.col("b")), multiply_as_decimal(
        F.col("c"), F.col("d")
    )
    sorted_rows = df.orderBy(ratio_sort_key(*ratio), "id").collect()
    assert [row.id for row in sorted_rows] == [2, 3, 4, 5, 1]
    assert {row.id for row in df.filter(at_least(*ratio, 1.0)).collect()} == {
        1,
        3,
        4,
        5,
    }
