"""Tests for frequent itemsets, association rules and co-occurrence against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from cartloom.config import RuleSettings
from cartloom.errors import NoFrequentItemsError
from cartloom.execution import materialize
from cartloom.operators.baskets import build_baskets
from cartloom.operators.itemsets import frequent_itemsets
from cartloom.operators.rules import METRICS, SIDES, mine_rules
from tests.support import assert_rows, stop


def make_baskets_df(spark, baskets):
    lines = [
        (order, product)
        for order, products in enumerate(baskets)
        for product in products
    ]
    df = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    return materialize(build_baskets(df))


def make_random_baskets(seed, n=80, n_products=12):
    rng = random.Random(seed)
    baskets = [set(rng.sample(range(n_products), rng.randint(2, 5))) for _ in range(n)]
    return [
        basket | {1, 2, 3, 4, 5} if rng.random() < 0.2 else basket for basket in baskets
    ]


def generate_subsets(items, max_length):
    return (
        subset
        for n in range(1, max_length + 1)
        for subset in combinations(sorted(items), n)
    )


@pytest.mark.parametrize("max_length", [1, 2, 3, None])
def test_rules_match_brute_force(spark, max_length):
    baskets = make_random_baskets(3)
    counts = Counter(
        subset
        for basket in baskets
        for subset in generate_subsets(basket, max_length or len(basket))
    )
    support = {items: Fraction(n, len(baskets)) for items, n in counts.items()}
    expected = []
    for items in support:
        for antecedent in generate_subsets(items, len(items) - 1):
            consequent = tuple(item for item in items if item not in antecedent)
            confidence = support[items] / support[antecedent]
            metrics = (support[items], confidence, confidence / support[consequent])
            if all(
                m >= Fraction(threshold)
                for m, threshold in zip(metrics, ("0.05", "0.4", "1.1"))
            ):
                expected.append(
                    (list(antecedent), list(consequent), *map(float, metrics))
                )
    rules = mine_rules(
        make_baskets_df(spark, baskets), RuleSettings(0.05, 0.4, 1.1, max_length)
    )
    assert_rows(rules.select(*SIDES, *METRICS), expected)


def test_itemsets_match_fp_growth(spark):
    baskets = make_random_baskets(4, n=128)
    df = spark.createDataFrame(
        [(sorted(basket),) for basket in baskets], "items array<bigint>"
    )
    expected = FPGrowth(minSupport=0.0625).fit(df).freqItemsets.collect()
    itemsets = frequent_itemsets(make_baskets_df(spark, baskets), 0.0625, 12).select(
        "items", "n_baskets"
    )
    assert_rows(itemsets, [(sorted(row["items"]), row.freq) for row in expected])


def test_itemsets_with_twelve_product_bundle_match_brute_force(spark):
    baskets = [
        basket | set(range(20, 32)) if i < 5 else basket
        for i, basket in enumerate(make_random_baskets(7))
    ]
    counts = Counter(
        subset for basket in baskets for subset in generate_subsets(basket, len(basket))
    )
    itemsets = frequent_itemsets(make_baskets_df(spark, baskets), 0.0625, None).select(
        "items", "n_baskets"
    )
    assert_rows(itemsets, [(list(items), n) for items, n in counts.items() if n >= 5])


def test_support_confidence_and_lift_thresholds_are_inclusive(spark):
    # In double precision, 0.07 * 300 exceeds 21 and 0.3 / 0.25 does not exceed 1.2.
    baskets = [{1, 2}] * 21 + [{1, 3}] * 49 + [{2, 4}] * 54 + [{5, 6}] * 176
    rules = mine_rules(make_baskets_df(spark, baskets), RuleSettings(0.07, 0.3, 1.2))
    assert_rows(
        rules.filter("antecedents[0] IN (1, 5)").select(
            *SIDES, *METRICS, "leverage", "conviction"
        ),
        [
            ([1], [2], 0.07, 0.3, 1.2, 0.07 - 70 / 300 * 0.25, 0.75 / 0.7),
            ([1], [3], 49 / 300, 0.7, 30 / 7, 49 / 300 * 230 / 300, 251 / 300 / 0.3),
            ([5], [6], 176 / 300, 1.0, 300 / 176, 176 / 300 * 124 / 300, float("inf")),
        ],
    )


def test_no_frequent_items_raises_only_when_itemsets_are_required(spark):
    baskets_df = make_baskets_df(spark, [{1, 2}, {3, 4}, {5, 6}])
    settings = RuleSettings(min_support=0.5)
    assert mine_rules(baskets_df, settings).isEmpty()
    with pytest.raises(NoFrequentItemsError, match="lower min_support"):
        mine_rules(baskets_df, settings, require_itemsets=True)


def test_baskets_sharing_a_bundle_are_merged_without_fp_growth(spark, monkeypatch):
    materialized_counts = []

    def materialize_spy(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    monkeypatch.setattr("cartloom.operators.itemsets.materialize", materialize_spy)
    monkeypatch.setattr(FPGrowth, "fit", stop)
    bundle = set(range(5))
    baskets = [bundle | {100 + n % 20, 200 + n // 20} for n in range(400)]
    baskets += [{100 + n % 20, 200 + n // 20} for n in range(400)]
    itemsets = frequent_itemsets(make_baskets_df(spark, baskets), 0.05, None).filter(
        "size(items) > 1"
    )
    expected = [
        (list(subset), 400) for subset in generate_subsets(bundle, 5) if len(subset) > 1
    ]
    assert_rows(itemsets.select("items", "n_baskets"), expected)
    assert max(materialized_counts) < 100
