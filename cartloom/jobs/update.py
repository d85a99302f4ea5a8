"""Incrementally update the prepared tables with late-arriving and corrected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.config import CleaningSettings
from cartloom.execution import materialize_lookup, materialize
from cartloom.jobs import datasets, ingest
from cartloom.operators import cleaning
from cartloom.operators.baskets import compute_history_basket_sizes
from cartloom.operators.key_sets import KeySet
from cartloom.operators.shoppers import purchase_frequency
from cartloom.sources.store import KeyedTable
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace


def apply_order_updates(
    file_lines: DataFrame,
    source: SourceTables,
    workspace: Workspace,
    settings: CleaningSettings = CleaningSettings(),
) -> None:
    """Merge incoming order records, then update the cleaned history and purchase counts.

    Both tables end up matching a full rebuild from the merged orders, but only changed rows are
    written. Every step replaces rows and is idempotent, so a batch can safely be retried after an
    interruption. ``settings`` must match those used to prepare the tables.
    """
    existing_lines = workspace.clean_lines.read()
    incoming_orders = ingest.parse_latest_orders(file_lines)
    merged_orders = ingest.merge_orders(incoming_orders, source.orders, workspace)
    order_ids = KeySet.of(incoming_orders.select("order_id"))
    orders, source_lines, old_lines = (
        materialize(order_ids.pick(df))
        for df in (
            merged_orders.select(source.orders.columns),
            source.prior_lines,
            existing_lines,
        )
    )
    clean_lines = cleaning.clean_history(orders, source_lines, settings.min_products)
    new_lines = materialize(
        cleaning.with_time_features(
            datasets.with_catalog(clean_lines, source), settings.null_label
        )
    )

    changed_lines = _symmetric_difference(
        old_lines, new_lines, ["order_id", "user_id", "product_id"]
    )

    # Save the affected user-product pairs first: replacing the lines loses their old user IDs.
    counts_table = workspace.purchase_frequency
    affected_keys = changed_lines.select(counts_table.key)
    pending_table = counts_table.attachment("unsettled")
    if pending_table.exists():
        affected_keys = affected_keys.union(pending_table.read())
    affected_keys = KeySet.of(pending_table.write(affected_keys.distinct()))
    _replace_changed_keys(workspace.clean_lines, changed_lines, new_lines)

    old_counts = materialize(affected_keys.pick(counts_table.read()))
    new_counts = materialize(
        purchase_frequency(affected_keys.pick(workspace.clean_lines.read()))
    )
    _replace_changed_keys(
        counts_table,
        _symmetric_difference(old_counts, new_counts, counts_table.key),
        new_counts,
    )
    pending_table.write(affected_keys.keys.limit(0))


def get_order_changes(
    source: SourceTables,
    workspace: Workspace,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Return one row per order in either the original or the current cleaned history.

    ``change`` is the net effect of all updates: 'added', 'removed', 'corrected' or 'kept'. The other
    columns describe the order and its user in the stored tables, and are null for removed orders.
    """
    order_struct = F.struct(*source.orders.columns)
    ingested_orders = workspace.orders.read().filter(F.isnotnull("source_file"))
    current_orders = materialize_lookup(
        ingested_orders.select("order_id", order_struct.alias("now"))
    )
    order_ids = KeySet.of(ingested_orders.select("order_id"))
    original_orders = materialize(order_ids.pick(source.orders))
    basket_sizes = compute_history_basket_sizes(
        original_orders, order_ids.pick(source.prior_lines)
    )
    baseline_orders = original_orders.join(
        basket_sizes.filter(F.col("basket_size") >= settings.min_products), "order_id"
    )
    order_versions = current_orders.join(
        baseline_orders.select("order_id", order_struct.alias("then")),
        "order_id",
        "left",
    )

    order_columns = ["order_id", "user_id", "time_of_day", "days_bucket"]
    order_stats = (
        workspace.clean_lines.read()
        .groupBy(*order_columns)
        .agg(F.count("*").alias("n_products"))
    )
    user_stats = (
        workspace.purchase_frequency.read()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("user_products"),
            F.sum("purchase_count").alias("user_purchases"),
        )
    )
    change_type = (
        F.when(F.isnull("n_products"), "removed")
        .when(F.col("now").eqNullSafe(F.col("then")), "kept")
        .when(F.isnull("then"), "added")
        .otherwise("corrected")
    )
    return (
        order_stats.join(materialize_lookup(user_stats), "user_id")
        .join(order_versions, "order_id", "full")
        .filter(F.isnotnull("n_products") | F.isnotnull("then"))
        .select(
            "order_id",
            change_type.alias("change"),
            *order_stats.columns[1:],
            *user_stats.columns[1:],
        )
    )


def _symmetric_difference(
    old_df: DataFrame, new_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Select ``columns`` from rows found in exactly one DataFrame and checkpoint the result."""
    combined = old_df.withColumn("_side", F.lit(1)).union(
        new_df.withColumn("_side", F.lit(2))
    )
    membership = combined.groupBy(old_df.columns).agg(F.bit_or("_side").alias("_sides"))
    return materialize(membership.filter(F.col("_sides") != 3).select(columns))


def _replace_changed_keys(
    table: KeyedTable, changed_df: DataFrame, new_df: DataFrame
) -> None:
    """Replace all rows for each key in ``changed_df`` with the matching rows from ``new_df``."""
    changed_keys = KeySet.of(changed_df.select(table.key).distinct())
    table.replace(changed_keys.keys, changed_keys.pick(new_df))
