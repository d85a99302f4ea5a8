"""Loaders for commonly used datasets derived from the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartloom.config import CleaningSettings
from cartloom.execution import materialize, materialize_and_release_shuffles
from cartloom.operators import baskets, catalog, cleaning, evaluation
from cartloom.operators.baskets import MIN_PRODUCTS
from cartloom.reporting import announce_when_observed
from cartloom.sources.schemas import HISTORY, LINE_KEY, LINES_OF_SPLIT, ORDERS
from cartloom.sources.tables import SourceTables


def load_order_lines(
    source: SourceTables, split: str = HISTORY, n_partitions: int | None = None
) -> DataFrame:
    """Join a split's order lines to their orders. ``split`` also selects the order line table."""
    lines = source.lines(split)
    return baskets.join_orders(
        lines, catalog.filter_orders_by_split(source.orders, split), n_partitions
    )


def master(
    source: SourceTables, split: str = HISTORY, n_partitions: int | None = None
) -> DataFrame:
    """Denormalize a split's order lines with order, product, aisle and department columns."""
    return with_catalog(load_order_lines(source, split, n_partitions), source)


def clean_lines(source: SourceTables, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Return the cleaned order history without catalog columns or time features."""
    return cleaning.clean_history(source.orders, source.prior_lines, min_products)


def load_clean_history(
    source: SourceTables,
    settings: CleaningSettings = CleaningSettings(),
    denormalized: DataFrame | None = None,
) -> DataFrame:
    """Return the cleaned, denormalized order history with time features.

    Cleaning metrics are reported when the result is computed. Pass the stored history as
    ``denormalized`` to avoid joining the orders again.
    """

    def format_cleaning_summary(counts: Mapping[str, int]) -> str:
        n_retained = counts["kept_orders"]
        n_orders = counts["orders"]
        return (
            f"Cleaning removes {counts['repeated_lines']} repeated lines"
            f" and keeps {n_retained} of {n_orders} orders ({n_retained / max(n_orders, 1):.1%})"
        )

    observation = Observation()
    if denormalized is None:
        orders, lines = source.orders, source.prior_lines
        lines = cleaning.clean_history(
            orders, lines, settings.min_products, observation
        )
    else:
        order_lines = denormalized.drop(*catalog.CATALOG_COLUMNS)
        lines = cleaning.clean_baskets(
            order_lines, settings.min_products, observation
        ).select(order_lines.columns)
    announce_when_observed(observation, format_cleaning_summary)
    return cleaning.with_time_features(with_catalog(lines, source), settings.null_label)


def load_history_baskets(
    source: SourceTables, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Validate the order history's columns and build its baskets, checkpointed for reuse."""
    cleaning.validate_columns(source.orders, source.prior_lines)
    history = baskets.build_history_baskets(
        source.orders, source.prior_lines, min_products
    )
    return materialize_and_release_shuffles(history)


def load_live_baskets(source: SourceTables) -> DataFrame:
    """Build baskets from the production feed, checkpointed for reuse."""
    return materialize(baskets.build_baskets(source.live_lines))


def purchases(source: SourceTables) -> DataFrame:
    """Return the order, user and product IDs of each line in the validated, cleaned history."""
    cleaning.validate_columns(source.orders, source.prior_lines)
    lines = baskets.explode_baskets(
        baskets.build_history_baskets(source.orders, source.prior_lines)
    )
    return lines.select("order_id", "user_id", "product_id")


def load_history_basket_sizes(source: SourceTables) -> DataFrame:
    """Return the basket size of every non-empty historical order."""
    return baskets.compute_history_basket_sizes(source.orders, source.prior_lines)


def clean_sizes(source: SourceTables) -> DataFrame:
    """Return the sizes of historical baskets with at least ``MIN_PRODUCTS`` products."""
    return load_history_basket_sizes(source).filter(
        F.col("basket_size") >= MIN_PRODUCTS
    )


def load_live_basket_sizes(source: SourceTables) -> DataFrame:
    """Return the sizes of production baskets with at least ``MIN_PRODUCTS`` products."""
    return baskets.basket_sizes(source.live_lines).filter(
        F.col("basket_size") >= MIN_PRODUCTS
    )


def user_product_counts(source: SourceTables) -> DataFrame:
    """Count the historical baskets containing each product, per user."""
    return baskets.count_purchases_by_user(
        purchases(source), source.prior_lines.count(), source.orders
    )


def load_ground_truth(source: SourceTables) -> DataFrame:
    """Return each user's held-out purchases, checkpointed for reuse."""
    return materialize(
        evaluation.get_held_out_purchases(source.orders, source.train_lines)
    )


def load_all_orders_and_lines(source: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Return all orders and the union of both line tables, for splits that ignore ``eval_set``."""
    prior, train = (
        source.read_columns(table, LINE_KEY) for table in LINES_OF_SPLIT.values()
    )
    return source.read_columns(
        ORDERS, ["order_id", "user_id", "order_number"]
    ), prior.union(train)


def load_all_users(source: SourceTables) -> DataFrame:
    """Return the distinct user IDs across all orders."""
    return source.orders.select("user_id").distinct()


def load_external_model_names(source: SourceTables) -> DataFrame:
    """Return the distinct model names in the externally supplied recommendations."""
    return source.served_lists.select("model").distinct()


def load_product_departments(source: SourceTables) -> DataFrame:
    """Return the department name of every product that has one."""
    return catalog.get_product_departments(source.products, source.departments)


def with_catalog(frame: DataFrame, source: SourceTables) -> DataFrame:
    """Add the source's product, aisle and department columns."""
    return catalog.with_catalog(
        frame, source.products, source.aisles, source.departments
    )
