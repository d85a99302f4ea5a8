"""Association rule mining and reporting, with any number of antecedents and consequents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.config import RuleSettings
from cartloom.errors import NoFrequentItemsError
from cartloom.execution import broadcast_if_small, materialize_lookup, materialize
from cartloom.functions.ratios import (
    at_least,
    percent,
    ratio_sort_key,
    multiply_as_decimal,
)
from cartloom.operators.catalog import product_name_or_id, with_product_name
from cartloom.operators.distributions import Ratio, describe, compute_histograms
from cartloom.operators.itemsets import count_itemsets, frequent_itemsets
from cartloom.operators.ranking import get_top_k_rows
from cartloom.operators.reshape import (
    build_count_subquery,
    union_with_labels,
    build_scalar_subquery,
)

METRICS = ("support", "confidence", "lift")
SIDES = ("antecedents", "consequents")

# Rule label separators: between product names, and between antecedents and consequents.
NAME_SEPARATOR = " + "
SIDE_SEPARATOR = "  →  "


def mine_rules(
    baskets: DataFrame,
    settings: RuleSettings = RuleSettings(),
    require_itemsets: bool = False,
) -> DataFrame:
    """Mine rules from a stored or checkpointed basket table and checkpoint the result."""
    itemsets = frequent_itemsets(baskets, settings.min_support, settings.max_length)
    if require_itemsets and itemsets.isEmpty():
        raise NoFrequentItemsError(
            f"No itemset reaches a support of {settings.min_support}; lower min_support"
        )
    return materialize(
        generate_association_rules(itemsets, settings.min_confidence, settings.min_lift)
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float, min_lift: float
) -> DataFrame:
    """Generate all rules from frequent itemsets, then filter by minimum confidence and lift.

    Thresholds are applied to the basket counts, not to rounded ratios. ``strength`` is an exact
    sort key that orders rules by lift, then confidence, then support.
    """
    items, split_mask = F.col("items"), F.col("split")
    n_both, n_left, n_right, n = map(
        F.col, ("n_baskets", "n_left", "n_right", "total_baskets")
    )
    lift = (multiply_as_decimal(n_both, n), multiply_as_decimal(n_left, n_right))

    def filter_items_by_mask(bit: int) -> Column:
        return F.filter(items, lambda _, index: F.getbit(split_mask, index) == bit)

    counts = broadcast_if_small(itemsets.select("items", "n_baskets"), itemsets.count())
    all_split_masks = F.sequence(F.lit(1), F.pow(2, F.size(items)).cast("bigint") - 2)
    return (
        itemsets.filter(F.size(items) > 1)
        .withColumn("split", F.explode(all_split_masks))
        .withColumns(
            {
                "antecedents": filter_items_by_mask(1),
                "consequents": filter_items_by_mask(0),
            }
        )
        .join(counts.toDF("antecedents", "n_left"), "antecedents")
        .join(counts.toDF("consequents", "n_right"), "consequents")
        .filter(at_least(n_both, n_left, min_confidence) & at_least(*lift, min_lift))
        .select(
            *SIDES,
            "support",
            (n_both / n_left).alias("confidence"),
            (lift[0].cast("double") / lift[1].cast("double")).alias("lift"),
            ((lift[0] - lift[1]).cast("double") / n / n).alias("leverage"),
            F.when(n_both == n_left, float("inf"))
            .otherwise(F.try_divide((n - n_right) / n, (n_left - n_both) / n_left))
            .alias("conviction"),
            F.size("antecedents").alias("n_antecedents"),
            F.size("consequents").alias("n_consequents"),
            (n_left / n).alias("antecedent_support"),
            (n_right / n).alias("consequent_support"),
            "total_baskets",
            F.concat(
                ratio_sort_key(*lift), ratio_sort_key(n_both, n_left), F.array(n_both)
            ).alias("strength"),
        )
    )


def compute_rule_drift(
    stored_rules: DataFrame,
    baseline_baskets: DataFrame,
    current_baskets: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Compare stored rules with those mined from current baskets: 'holds', 'lapsed' or 'new'.

    Metrics are computed on both checkpointed basket tables, even for rules below the thresholds.
    """
    rules_by_status = {
        "lapsed": stored_rules,
        "new": mine_rules(current_baskets, settings),
    }
    all_rules = union_with_labels(
        "status",
        {status: rules.select(*SIDES) for status, rules in rules_by_status.items()},
    )
    status = F.when(F.count("*") > 1, "holds").otherwise(F.max("status"))
    rules = materialize(all_rules.groupBy(*SIDES).agg(status.alias("status")))
    rules = rules.withColumn("whole", F.sort_array(F.concat(*SIDES)))
    itemset_to_count_col = {
        "whole": "n_both",
        "antecedents": "n_left",
        "consequents": "n_right",
    }
    itemsets = materialize(
        rules.select(
            F.explode(F.array(*itemset_to_count_col)).alias("items")
        ).distinct()
    )

    n_both, n_left, n_right = (
        F.col(count_col).cast("double") for count_col in itemset_to_count_col.values()
    )
    for period, baskets in {
        "baseline": baseline_baskets,
        "current": current_baskets,
    }.items():
        counts = materialize_lookup(count_itemsets(baskets, itemsets))
        for itemset_col, count_col in itemset_to_count_col.items():
            rules = rules.join(counts.toDF(itemset_col, count_col), itemset_col)
        n = F.lit(baskets.filter("is_head").count())
        ratios = zip(
            METRICS, [(n_both, n), (n_both, n_left), (n_both * n, n_left * n_right)]
        )
        metric_cols = {
            f"{period}_{metric}": F.try_divide(*ratio) for metric, ratio in ratios
        }
        rules = rules.withColumns(metric_cols).drop(*itemset_to_count_col.values())
    return rules.select(*SIDES, *rules.drop(*itemset_to_count_col).columns)


def get_top_rules(rules: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k rules by ``strength``, with their ``pos`` and a product name ``label``."""
    top_rules = materialize(get_top_k_rows(rules, [F.desc("strength"), *SIDES], k))
    rule_items = top_rules.select(
        "pos", F.posexplode(F.concat(*SIDES)).alias("place", "product_id")
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("place", product_name_or_id().alias("name")))
    )
    names = (
        with_product_name(rule_items, products)
        .groupBy("pos")
        .agg(sorted_items["name"].alias("names"))
    )
    sides = (
        F.slice("names", 1, F.col("n_antecedents")),
        F.slice("names", F.col("n_antecedents") + 1, F.col("n_consequents")),
    )
    label = F.concat_ws(
        SIDE_SEPARATOR, *(F.array_join(side, NAME_SEPARATOR) for side in sides)
    )
    labelled = top_rules.join(names, "pos").select(
        "pos", *SIDES, label.alias("label"), *METRICS
    )
    return labelled.orderBy("pos")


def get_top_antecedents(
    rules: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the k products that appear most often in rule antecedents."""
    antecedents = rules.select(F.explode("antecedents").alias("product_id"))
    counts = antecedents.groupBy("product_id").agg(F.count("*").alias("n_rules"))
    top_products = with_product_name(
        get_top_k_rows(counts, [F.desc("n_rules"), "product_id"], k), products
    )
    result = top_products.select(
        "pos", "product_id", product_name_or_id().alias("product_name"), "n_rules"
    )
    return result.orderBy("pos")


def summarize_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Return a one-row summary of rule metrics and catalog coverage."""
    rule_items = rules.select(F.explode(F.concat(*SIDES)).alias("product_id"))
    metric_stats = materialize(
        describe(rules, {metric: F.col(metric) for metric in METRICS}, [50])
    )
    medians = {
        m: metric_stats.filter(F.col("measure") == m).select("p50").scalar()
        for m in METRICS
    }
    high_lift_counts = {
        f"n_lift_over_{threshold}": F.count_if(F.col("lift") > threshold)
        for threshold in (2, 5)
    }
    summary = rules.agg(
        F.count("*").alias("n_rules"),
        *(F.avg(metric).alias(f"mean_{metric}") for metric in METRICS),
        F.max("lift").alias("max_lift"),
        *(count.alias(name) for name, count in high_lift_counts.items()),
    )
    return summary.select(
        *summary.drop(*high_lift_counts).columns,
        *(median.alias(f"median_{metric}") for metric, median in medians.items()),
        *high_lift_counts,
        build_scalar_subquery(rule_items, F.count_distinct("product_id")).alias(
            "n_rule_products"
        ),
    ).withColumn(
        "catalog_pct", percent(F.col("n_rule_products"), build_count_subquery(products))
    )


def compute_metric_histograms(rules: DataFrame, bins: int = 40) -> DataFrame:
    """Compute histograms of rule support, confidence and lift."""
    n = F.col("total_baskets")
    support_cols = ("support", "antecedent_support", "consequent_support")
    n_both, n_left, n_right = (F.round(F.col(name) * n) for name in support_cols)
    ratios = (
        Ratio(n_both, n),
        Ratio(n_both, n_left),
        Ratio(n_both * n, n_left * n_right),
    )
    histograms = compute_histograms(rules, dict(zip(METRICS, ratios)), bins)
    return histograms.drop("density").withColumnsRenamed(
        {"measure": "metric", "n": "n_rules"}
    )
