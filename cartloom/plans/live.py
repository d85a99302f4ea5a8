"""Streaming jobs that process all available data in the production feed and then stop.

Rerunning a job with the same ``output_dir`` processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.jobs import datasets, train
from cartloom.operators.cleaning import TIME_FEATURES
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace
from cartloom.streaming import jobs


def stream_enrich_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate live order lines and enrich them with catalog names and time features."""
    job = jobs.EnrichedLines(
        SourceTables(spark, source_dir), Workspace.under(spark, output_dir)
    )
    lines = job.catch_up()
    return lines.select(
        *("line_id", "order_id", "user_id", "product_id", "reordered", "ordered_at"),
        *("product_name", "aisle", "department"),
        *(name for name in TIME_FEATURES if name in lines.columns),
    )


def stream_user_item_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge live baskets into the historical user-product counts and confidences."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    return jobs.UserProductCounts(source, workspace).catch_up()


def stream_cart_recs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend complementary products for each live cart using the saved association rules."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    if not workspace.rules.exists():
        train.train_rules(
            datasets.load_history_baskets(source), workspace, require_itemsets=False
        )
    return jobs.CartSuggestions(source, workspace).catch_up()


def stream_daily_quality(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily row counts, missing values and range violations for the feed."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    return jobs.DailyQuality(source, workspace).catch_up()


def stream_daily_drift(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each day of the feed for basket size drift against the historical baseline."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    drift_results = jobs.DailyDrift(source, workspace).catch_up()
    return drift_results.drop("n_baseline", "baseline_mean", "delta_mean")
