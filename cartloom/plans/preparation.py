"""Join, clean, sample and split the order history, and ingest new order files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.config import DEFAULT_SEED, CleaningSettings
from cartloom.functions.calendar import FIRST_ORDER
from cartloom.functions.ratios import to_exact_fraction
from cartloom.jobs import datasets, ingest, prepare, update
from cartloom.operators import baskets, cleaning, sampling
from cartloom.sources import schemas
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace

SAMPLE_SHARE = 0.06


def master_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize the history by joining each line to its order, product, aisle and department."""
    return datasets.master(SourceTables(spark, source_dir), schemas.HISTORY)


def master_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the held-out order lines with the same schema as the denormalized history."""
    return datasets.master(SourceTables(spark, source_dir), schemas.HELD_OUT)


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the denormalized history, drop single-product orders and add time features.

    Counts of removed duplicates and retained orders are reported in the pass that computes it.
    """
    return datasets.load_clean_history(SourceTables(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines and orders remaining after each cleaning step."""
    return cleaning.cleaning_audit(
        datasets.load_history_basket_sizes(SourceTables(spark, source_dir))
    )


def prepare_model_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Write and audit the four input tables used by the models and monitoring."""
    workspace = Workspace.under(spark, output_dir)
    prepare.prepare_tables(SourceTables(spark, source_dir), workspace, settings)
    return prepare.audit_prepared(workspace)


def ingest_order_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming order files, write valid rows and quarantine invalid rows with a reason."""
    lines = SourceTables(spark, source_dir).read(schemas.ORDER_FILE_LINES)
    return ingest.ingest_lines(lines, Workspace.under(spark, output_dir))


def merge_order_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late, corrected and new orders into the stored order table and return it."""
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    merged = ingest.merge_lines(
        source.read(schemas.ORDER_FILE_LINES), source.orders, workspace
    )
    return merged.drop("source_line")


def update_model_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming orders to the cleaned history and purchase counts, and return the changes.

    The tables are prepared first if missing from ``output_dir``. Null order gaps get a label.
    """
    source = SourceTables(spark, source_dir)
    workspace = Workspace.under(spark, output_dir)
    settings = CleaningSettings(null_label=FIRST_ORDER)
    if not workspace.purchase_frequency.exists():
        prepare.prepare_tables(source, workspace, settings)
    update.apply_order_updates(
        source.read(schemas.ORDER_FILE_LINES), source, workspace, settings
    )
    return update.get_order_changes(source, workspace, settings)


def sample_whole_orders(
    spark: SparkSession,
    source_dir: str,
    n_orders: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a seeded random sample of whole baskets (by default 6%, capped at 200,000)."""
    history = datasets.load_history_baskets(SourceTables(spark, source_dir))
    order_ids = history.filter("is_head").select("order_id")
    if n_orders is None:
        sample_size = math.ceil(to_exact_fraction(SAMPLE_SHARE) * order_ids.count())
        n_orders = min(sample_size, CleaningSettings.sample_orders)
    return baskets.explode_baskets(
        sampling.keep_sampled(history, order_ids, n_orders, seed)
    ).select("order_id", "product_id", "user_id", F.col("basket_size").cast("int"))


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split orders into history and each user's last order, for data without usable labels."""
    return sampling.temporal_split(
        *datasets.load_all_orders_and_lines(SourceTables(spark, source_dir))
    )


def random_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold out a random 20% of the user-product pairs as the ALS test set."""
    counts = datasets.user_product_counts(SourceTables(spark, source_dir))
    pairs = counts.withColumnRenamed("frequency", "purchase_count")
    return sampling.random_split(pairs, ["user_id", "product_id"])
