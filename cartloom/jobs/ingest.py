"""Ingest order files: write valid lines, quarantine invalid ones and upsert the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.execution import cached, materialize
from cartloom.operators.order_files import (
    STATUS_ACCEPTED,
    get_latest_orders,
    filter_new_or_updated_orders,
    parse_order_lines,
    with_empty_lineage,
)
from cartloom.sources.workspace import Workspace


def ingest_lines(file_lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Write accepted lines as typed rows and quarantine rejected ones with their text and reason.

    Returns every line's ingestion status, read back from the two tables.
    """
    is_accepted = F.col("status") == STATUS_ACCEPTED
    with cached(parse_order_lines(file_lines)) as parsed:
        accepted = workspace.accepted_orders.write(
            parsed.filter(is_accepted).drop("line")
        )
        rejected = workspace.quarantine.write(
            parsed.filter(~is_accepted).select(
                "file_name", "line_no", "line", F.col("status").alias("reason")
            )
        )
    rejected_statuses = rejected.drop("line").withColumnRenamed("reason", "status")
    return accepted.unionByName(rejected_statuses, allowMissingColumns=True)


def parse_latest_orders(file_lines: DataFrame) -> DataFrame:
    """Parse incoming lines and checkpoint the latest accepted record for each order."""
    # Cache to prevent pushdown of the status filter, which would parse the lines twice.
    with cached(parse_order_lines(file_lines).drop("line")) as parsed:
        return materialize(get_latest_orders(parsed))


def merge_lines(
    file_lines: DataFrame, initial_orders: DataFrame, workspace: Workspace
) -> DataFrame:
    """Parse incoming lines and upsert the accepted ones; see :func:`merge_orders`."""
    return merge_orders(parse_latest_orders(file_lines), initial_orders, workspace)


def merge_orders(
    incoming_orders: DataFrame, initial_orders: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert checkpointed incoming orders into the stored orders table and return that table.

    The table is initialized from ``initial_orders``, which is never modified. Each merge atomically
    commits only the changed rows and is idempotent: rerunning it writes nothing.
    """
    if not workspace.orders.exists():
        workspace.orders.write(with_empty_lineage(initial_orders))
    changes = materialize(
        filter_new_or_updated_orders(workspace.orders.read(), incoming_orders)
    )
    workspace.orders.replace(changes, changes)
    return workspace.orders.read()
