"""Data profiling of the raw tables and the denormalized history before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.jobs import datasets, explore
from cartloom.operators import profiling
from cartloom.operators.catalog import filter_orders_by_split, with_history_flag
from cartloom.operators.reshape import aggregate_rows
from cartloom.sources import schemas
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace


def explore_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis profiles and chart data, and return the summary row."""
    return explore.explore(
        SourceTables(spark, source_dir), Workspace.under(spark, output_dir)
    )


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in each column of each source table."""
    return explore.profile_source_nulls(SourceTables(spark, source_dir))


def master_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in each denormalized history column, including those from unmatched lookups."""
    return profiling.profile_nulls(datasets.master(SourceTables(spark, source_dir)))


def null_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the null rate of each source column, pivoted by table."""
    source = SourceTables(spark, source_dir)
    return profiling.build_null_rate_matrix(
        {t.name: source.read(t) for t in schemas.HISTORY_TABLES}
    )


def duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report size and duplicate rows and keys for each source table and the denormalized history.

    The order and product determine the other denormalized columns, so the history's duplicates
    are counted from the historical orders' lines, in the same pass as the counts for all lines.
    """
    source = SourceTables(spark, source_dir)
    key_counts = profiling.count_rows_by_key(source.prior_lines, schemas.LINE_KEY)
    n_master_columns = len(datasets.master(source).columns)
    aggregates = {
        schemas.PRIOR_LINES.name: profiling.build_duplicate_aggregates(
            len(source.prior_lines.columns)
        ),
        "master": profiling.build_duplicate_aggregates(
            n_master_columns, among=F.col("in_history")
        ),
    }
    line_profiles = aggregate_rows(
        with_history_flag(key_counts, source.orders), "table_name", aggregates
    )
    other_tables = [
        table for table in schemas.HISTORY_TABLES if table.name not in aggregates
    ]
    return explore.profile_source_duplicates(source, other_tables).union(line_profiles)


def range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the range and cardinality of the main numeric source columns."""
    return explore.profile_source_ranges(SourceTables(spark, source_dir))


def first_order_gap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that ``days_since_prior_order`` is null for first orders and non-null otherwise."""
    return profiling.check_first_order_gaps(SourceTables(spark, source_dir).orders)


def range_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of denormalized history rows within each expected value range."""
    source = SourceTables(spark, source_dir)
    return profiling.check_value_ranges(
        source.prior_lines, filter_orders_by_split(source.orders)
    )


def master_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the denormalized history: line, order, user and product counts and reorder rate."""
    return profiling.summarize_lines(
        datasets.load_order_lines(SourceTables(spark, source_dir))
    )


def reorder_class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the class balance of first purchases and reorders in the denormalized history."""
    source = SourceTables(spark, source_dir)
    return profiling.compute_class_balance(
        source.prior_lines, filter_orders_by_split(source.orders)
    )
