"""Association rule mining, rule reports and rule-based recommendations.

Queries that are given a ``workspace_dir`` load the rules stored there instead of mining them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.config import CleaningSettings, RuleSettings
from cartloom.execution import materialize
from cartloom.jobs import datasets, train
from cartloom.operators import baskets, itemsets, recommend, rules, sampling
from cartloom.operators.catalog import with_product_name
from cartloom.operators.rules import METRICS, SIDES
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all itemsets of up to three products with at least 1% support."""
    itemsets_df = itemsets.frequent_itemsets(
        datasets.load_history_baskets(SourceTables(spark, source_dir))
    )
    return itemsets_df.select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("n_products"),
        "n_baskets",
        "support",
    )


def train_association_rules(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Mine rules from all cleaned baskets, save them as the rule model and read them back."""
    history = datasets.load_history_baskets(SourceTables(spark, source_dir))
    stored_rules = train.train_rules(
        history, Workspace.under(spark, output_dir), settings
    )
    return stored_rules.orderBy(F.desc("strength"), *SIDES).select(
        *SIDES, *METRICS, "leverage", "conviction", "n_antecedents", "n_consequents"
    )


def association_rules_any_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine rules with no length limit to find complete product bundles."""
    history = datasets.load_history_baskets(SourceTables(spark, source_dir))
    rule_length = (F.col("n_antecedents") + F.col("n_consequents")).alias("n_products")
    return rules.mine_rules(history, RuleSettings(max_length=None)).select(
        *SIDES, rule_length, *METRICS
    )


def aisle_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine rules at the aisle level, so that low-volume products also contribute."""
    source = SourceTables(spark, source_dir)
    product_baskets = baskets.build_history_baskets(source.orders, source.prior_lines)
    aisle_baskets = materialize(
        baskets.build_aisle_baskets(product_baskets, source.products)
    )
    return rules.mine_rules(aisle_baskets).select(*SIDES, *METRICS)


def sampled_association_rules(
    spark: SparkSession,
    source_dir: str,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Estimate rules from a random sample of complete baskets (200,000 by default)."""
    history = datasets.load_history_baskets(
        SourceTables(spark, source_dir), settings.min_products
    )
    order_ids = history.filter("is_head").select("order_id")
    sample = sampling.keep_sampled(
        history, order_ids, settings.sample_orders, settings.seed
    )
    rules_df = rules.mine_rules(materialize(sample))
    return rules_df.select(*SIDES, *METRICS, F.col("total_baskets").alias("n_sampled"))


def rule_recs_by_product(
    spark: SparkSession,
    source_dir: str,
    product_id: int | None = None,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Return the top ten rule-based recommendations per product, or for ``product_id`` only."""
    source = SourceTables(spark, source_dir)
    recs = recommend.rules_for_products(
        _load_or_mine_rules(source, workspace_dir), product_id=product_id
    )
    return with_product_name(
        recs, source.products, "recommended_id", "recommended_name"
    ).select(
        "product_id",
        "pos",
        "recommended_id",
        "recommended_name",
        "confidence",
        "lift",
        "support",
    )


def rule_recs_by_user(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Return rule-based recommendations for each user's most purchased product."""
    history = datasets.load_history_baskets(SourceTables(spark, source_dir))
    purchase_counts = baskets.user_product_counts(baskets.explode_baskets(history))
    stored_rules = workspace_dir and train.load_rules(
        Workspace.under(spark, workspace_dir)
    )
    return recommend.rules_for_users(
        stored_rules or rules.mine_rules(history), purchase_counts
    )


def popular_baseline_recs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend the ten most popular products to every user as an evaluation baseline."""
    source = SourceTables(spark, source_dir)
    return recommend.popular_for_users(
        datasets.load_all_users(source), datasets.load_history_baskets(source)
    )


def strongest_rules(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Return the top twenty rules by lift, with human-readable labels."""
    source = SourceTables(spark, source_dir)
    return rules.get_top_rules(
        _load_or_mine_rules(source, workspace_dir), source.products
    )


def rule_summary(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Summarize the rule model's metrics and catalog coverage."""
    source = SourceTables(spark, source_dir)
    return rules.summarize_rules(
        _load_or_mine_rules(source, workspace_dir), source.products
    )


def rule_metric_histograms(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Compute histograms of rule support, confidence and lift."""
    return rules.compute_metric_histograms(
        _load_or_mine_rules(SourceTables(spark, source_dir), workspace_dir)
    )


def leading_antecedents(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Return the ten products that appear most often in rule antecedents."""
    source = SourceTables(spark, source_dir)
    return rules.get_top_antecedents(
        _load_or_mine_rules(source, workspace_dir), source.products
    )


def rule_drift(
    spark: SparkSession, source_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Report which stored rules hold or have lapsed on production baskets, plus any new rules."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, workspace_dir)
    history = datasets.load_history_baskets(source)
    if workspace_dir is None:
        train.train_rules(history, workspace, require_itemsets=False)
    return rules.compute_rule_drift(
        train.load_rules(workspace), history, datasets.load_live_baskets(source)
    )


def _load_or_mine_rules(source: SourceTables, workspace_dir: str | None) -> DataFrame:
    if workspace_dir:
        return train.load_rules(Workspace.under(source.spark, workspace_dir))
    return rules.mine_rules(datasets.load_history_baskets(source))
