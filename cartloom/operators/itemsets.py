"""Frequent itemset mining: Apriori when the length is limited, FP-Growth otherwise.

Apriori (Agrawal and Srikant, 1994) only needs memory for the candidates, aggregates before the
shuffle, and is unaffected by skew from very common products. However, it enumerates every frequent
subset of each basket, which is too expensive for large product bundles. Without a length limit,
pattern growth (Han, Pei and Yin, 2000) is used instead. Its conditional pattern bases are grouped
rows rather than FP-trees, so they are distributed across tasks and need not fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.config import RuleSettings
from cartloom.execution import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_across_cores,
)
from cartloom.functions.ratios import to_exact_fraction
from cartloom.operators.baskets import filter_basket_items


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = RuleSettings.min_support,
    max_length: int | None = RuleSettings.max_length,
) -> DataFrame:
    """Return ``items, n_baskets, total_baskets, support`` for itemsets that meet ``min_support``.

    ``baskets`` is read several times, so it should be stored or checkpointed.
    """
    total_baskets = baskets.filter("is_head").count()
    min_baskets = math.ceil(to_exact_fraction(min_support) * total_baskets)
    singletons = materialize(
        _count_single_items(baskets).filter(F.col("n_baskets") >= min_baskets)
    )
    # The number of frequent items per basket is bounded by mean basket size / min_support.
    pruned_baskets = filter_basket_items(baskets, singletons.select("item_1"))
    if max_length:
        levels = map(
            _to_itemsets,
            islice(_mine_itemset_levels(pruned_baskets, min_baskets), max_length - 1),
        )
    else:
        levels = _mine_by_pattern_growth(pruned_baskets, min_baskets)
    total = F.lit(total_baskets).cast("bigint")
    return reduce(DataFrame.union, levels, _to_itemsets(singletons)).withColumns(
        {"total_baskets": total, "support": F.try_divide("n_baskets", total)}
    )


def count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return ``items, n_baskets`` for the given itemsets, regardless of their support.

    Each ``items`` array must be sorted. Both inputs are read several times, so they should be
    stored or checkpointed.
    """
    max_length = itemsets.agg(F.max(F.size("items"))).first()[0] or 0
    distinct_items = itemsets.select(F.explode("items")).distinct()
    occurrences = _extend_itemsets(
        _merge_identical_baskets(filter_basket_items(baskets, distinct_items)), "item_1"
    )
    levels = [_count_single_items(baskets)]
    for length in range(2, max_length + 1):
        item_cols = [f"item_{i + 1}" for i in range(length)]
        prefixes = itemsets.select(*(F.get("items", i) for i in range(length))).toDF(
            *item_cols
        )
        occurrences = _extend_itemsets(occurrences, item_cols[-1])
        occurrences = occurrences.join(
            materialize_lookup(prefixes.distinct()), item_cols, "left_semi"
        )
        levels.append(
            occurrences.groupBy(*item_cols).agg(F.sum("weight").alias("n_baskets"))
        )
    counts = reduce(DataFrame.union, map(_to_itemsets, levels))
    return itemsets.join(counts, "items", "left").fillna({"n_baskets": 0})


def _count_single_items(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select(F.explode("items").alias("item_1"))
    return exploded.groupBy("item_1").agg(F.count("*").alias("n_baskets"))


def _to_itemsets(level: DataFrame) -> DataFrame:
    return level.select(F.array(level.columns[:-1]).alias("items"), "n_baskets")


def _merge_identical_baskets(baskets: DataFrame) -> DataFrame:
    """Merge identical baskets into one row with their items (``rest``) and count (``weight``)."""
    grouped = baskets.groupBy(F.col("items").alias("rest"))
    return materialize_across_cores(grouped.agg(F.count("*").alias("weight")))


def _mine_by_pattern_growth(
    baskets: DataFrame, min_baskets: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each length, starting at 2, using conditional pattern bases.

    An itemset's base is the ``rest`` of its baskets, pruned to items that are frequent with it.
    Identical suffixes are then merged, so a bundle's cost does not depend on its basket count.
    """
    bases = _merge_identical_baskets(baskets)
    for length in count(2):
        *prefix_cols, last_col = (f"item_{i}" for i in range(1, length + 1))
        bases = _extend_itemsets(bases, prefix_cols[-1])
        candidates = bases.withColumn(last_col, F.explode("rest")).groupBy(
            *prefix_cols, last_col
        )
        counts = candidates.agg(F.sum("weight").alias("n_baskets"))
        level = materialize(counts.filter(F.col("n_baskets") >= min_baskets))
        yield _to_itemsets(level)

        n_frequent = level.count()
        if n_frequent <= length:
            return
        extensions = level.groupBy(*prefix_cols).agg(
            F.collect_list(last_col).alias("followers")
        )
        pruned_bases = (
            bases.filter(F.size("rest") > 1)
            .join(
                broadcast_if_small(
                    extensions.filter(F.size("followers") > 1), n_frequent
                ),
                prefix_cols,
            )
            .groupBy(*prefix_cols, F.array_intersect("rest", "followers").alias("rest"))
            .agg(F.sum("weight").alias("weight"))
        )
        bases = materialize(pruned_bases).filter(F.size("rest") > 1)


def _mine_itemset_levels(baskets: DataFrame, min_baskets: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets per Apriori level from 2, as ``item_1, ..., item_n, n_baskets``."""
    occurrences = _extend_itemsets(
        _extend_itemsets(_merge_identical_baskets(baskets), "item_1"), "item_2"
    )
    for length in count(2):
        *item_cols, next_col = (f"item_{i}" for i in range(1, length + 2))
        counts = occurrences.groupBy(*item_cols).agg(F.sum("weight").alias("n_baskets"))
        level = materialize(counts.filter(F.col("n_baskets") >= min_baskets))
        yield level

        # A next-level itemset is frequent only if all length + 1 of its subsets at this level are.
        n_frequent = level.count()
        if n_frequent <= length:
            return
        frequent = broadcast_if_small(level.select(item_cols), n_frequent)
        suffix_cols = [*item_cols[1:], next_col]
        candidates = _extend_itemsets(
            occurrences.join(frequent, item_cols, "left_semi"), next_col
        )
        occurrences = candidates.join(
            frequent.toDF(*suffix_cols), suffix_cols, "left_semi"
        )


def _extend_itemsets(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, leaving only the subsequent items in ``rest``."""
    return (
        occurrences.select("*", F.posexplode("rest").alias("place", item_col))
        .withColumn("rest", F.slice("rest", F.col("place") + 2, F.size("rest")))
        .drop("place")
    )
