"""Tests that samples have the exact size, are unbiased, and do not depend on partitioning."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartloom.config import CleaningSettings
from cartloom.jobs import datasets
from cartloom.operators import evaluation, products
from cartloom.plans import assortment, preparation, rules, rules_sql
from cartloom.plans.evaluation import evaluation_user_sample
from cartloom.plans.shared_sql import CATALOG, CLEAN_LINES, MASTER_LINES, TRUTH
from cartloom.sources.tables import SourceTables
from tests.support import assert_rows, collect_sorted_rows, run_sql

DEPARTMENT_DAY_STATS_SQL = f"""
WITH {CATALOG}
SELECT department, order_dow, count(*), avg(reordered), stddev_pop(reordered)
FROM order_products_prior JOIN basket_orders USING (order_id) JOIN catalog USING (product_id)
WHERE department IS NOT NULL AND reordered IS NOT NULL AND order_dow BETWEEN 0 AND 6 GROUP BY ALL
"""


def test_sampled_orders_are_complete_and_representative(spark, small_dir):
    _, all_lines = run_sql(
        small_dir,
        f"""WITH {CLEAN_LINES}
        SELECT order_id, product_id, user_id, size
        FROM clean_lines JOIN clean_sizes USING (order_id)""",
    )
    sizes = {order_id: size for order_id, _, _, size in all_lines}
    sample = collect_sorted_rows(preparation.sample_whole_orders(spark, small_dir))
    sampled_ids = {row[0] for row in sample}
    assert len(sampled_ids) == -(-6 * len(sizes) // 100)
    assert_rows(sample, [row for row in all_lines if row[0] in sampled_ids])
    error = statistics.mean(sizes[order] for order in sampled_ids) - statistics.mean(
        sizes.values()
    )
    assert abs(error) < 4 * statistics.stdev(sizes.values()) / math.sqrt(
        len(sampled_ids)
    )
    assert_rows(
        preparation.sample_whole_orders(spark, small_dir, n_orders=len(sizes)),
        all_lines,
    )


def test_random_split_holds_out_20_percent_of_each_large_group(spark, medium_dir):
    split = collect_sorted_rows(preparation.random_split(spark, medium_dir))
    assert_rows(
        [row[:3] for row in split],
        run_sql(medium_dir, f"WITH {CLEAN_LINES} FROM pairs")[1],
    )
    for key_func in (lambda row: None, lambda row: row[0], lambda row: row[1]):
        sizes = Counter(map(key_func, split))
        test_counts = Counter(key_func(row) for row in split if row[3] == "test")
        for group, n in sizes.items():
            assert n < 100 or abs(test_counts[group] / n - 0.2) < 2 / math.sqrt(n)


def test_returns_all_evaluable_users_with_sampled_flag(spark, small_dir):
    _, expected = run_sql(
        small_dir,
        f"""WITH {CLEAN_LINES}, {TRUTH}
        SELECT user_id, count(*), n_truth
        FROM pairs JOIN truth_sizes USING (user_id) GROUP BY ALL""",
    )
    assert_rows(
        evaluation_user_sample(spark, small_dir), [(*row, True) for row in expected]
    )
    source = SourceTables(spark, small_dir)
    users = evaluation.get_evaluable_users(
        datasets.user_product_counts(source), datasets.load_ground_truth(source), 20
    )
    assert_rows(users.drop("sampled"), expected)
    assert users.filter("sampled").count() == 20


def test_sampled_department_reorder_rates_are_within_tolerance(
    spark, medium_dir, odd_dir
):
    expected = [row[:4] for row in run_sql(odd_dir, DEPARTMENT_DAY_STATS_SQL)[1]]
    assert_rows(assortment.sampled_department_reorder(spark, odd_dir), expected)

    fraction = 100_000 / SourceTables(spark, medium_dir).prior_lines.count()
    rows = collect_sorted_rows(assortment.sampled_department_reorder(spark, medium_dir))
    sample_stats = {row[:2]: row[2:] for row in rows}
    for department, day, n, mean, stddev in run_sql(
        medium_dir, DEPARTMENT_DAY_STATS_SQL
    )[1]:
        if n * fraction >= 100:
            n_sampled, estimate = sample_stats[department, day]
            assert abs(n_sampled - n * fraction) < 4 * math.sqrt(n * fraction)
            assert abs(estimate - mean) < 4 * stddev / math.sqrt(n_sampled)


def test_sampled_association_rules_are_within_tolerance(spark, medium_dir):
    def index_by_rule(rows):
        return {(tuple(row[0]), tuple(row[1])): row[2:5] for row in rows}

    exact = index_by_rule(run_sql(medium_dir, rules_sql.TRAIN_ASSOCIATION_RULES)[1])
    actual = index_by_rule(
        collect_sorted_rows(rules.sampled_association_rules(spark, medium_dir))
    )
    assert actual == {rule: pytest.approx(metrics) for rule, metrics in exact.items()}

    sample = rules.sampled_association_rules(
        spark, medium_dir, CleaningSettings(sample_orders=18_000)
    )
    assert collect_sorted_rows(sample.select("n_sampled").distinct()) == [(18_000,)]
    estimated = index_by_rule(collect_sorted_rows(sample))
    for rule, (support, confidence, lift) in exact.items():
        if support >= 0.012 and confidence >= 0.36 and lift >= 1.44:
            assert estimated[rule] == pytest.approx(
                (support, confidence, lift), rel=0.15
            )


def test_estimated_reach_is_within_tolerance(spark, medium_dir):
    _, exact = run_sql(
        medium_dir,
        f"""WITH {MASTER_LINES}
        SELECT product_id, count(*), count(DISTINCT order_id), count(DISTINCT user_id)
        FROM master_lines GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted_rows(assortment.product_reach_approx(spark, medium_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for column in (2, 3):
        errors = [
            (abs(a[column] - b[column]), b[column]) for a, b in zip(estimated, exact)
        ]
        assert all(error <= max(0.2 * n_exact, 4) for error, n_exact in errors)
        assert (
            statistics.mean(
                error <= max(0.05 * n_exact, 2) for error, n_exact in errors
            )
            > 0.95
        )
        assert min(row[column] for row in estimated) >= 1


def test_estimated_reach_is_independent_of_duplicates_and_partitioning(spark):
    lines = spark.range(400_000).select(
        (F.col("id") % 20).alias("product_id"),
        F.col("id").alias("order_id"),
        F.floor(F.col("id") / 60).alias("user_id"),
    )
    lines_with_duplicates = lines.union(lines.filter("order_id % 7 = 0")).repartition(3)
    baseline, with_duplicates, single_partition = (
        collect_sorted_rows(products.estimate_product_reach(df).drop("n_lines"))
        for df in (lines, lines_with_duplicates, lines.coalesce(1))
    )
    assert baseline == with_duplicates == single_partition
    assert all(abs(n_orders / 20_000 - 1) < 0.05 for _, n_orders, _ in baseline)
