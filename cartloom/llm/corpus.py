"""Read corpus tables, build row keys, and apply filtering and deduplication decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.joins import split_by_keys


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a source directory."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or duplicate IDs and sorts by ID, nulls last."""
    return F.struct(
        docs["doc_id"].isNull().alias("anonymous"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_hash"),
    )


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in ``exclusions``, preserving all columns."""
    keys = materialize(exclusions.select("row_key"))
    _, remaining_docs = split_by_keys(docs, row_key(docs), keys, keys.count())
    return remaining_docs


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions`` (``row_key``, ``kept``), preserving all columns.

    Rows with the same ID and text are deduplicated to one. Only dropped or duplicated keys are
    joined to the corpus.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = materialize(key_stats.filter(~F.col("kept") | (F.col("n") > 1)))
    n_affected_keys, n_duplicate_keys = affected_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    _, unique_docs = split_by_keys(
        docs, row_key(docs), affected_keys.select("row_key"), n_affected_keys
    )
    if not n_duplicate_keys:
        return unique_docs
    duplicate_keys = affected_keys.filter("kept").select("row_key")
    duplicate_docs, _ = split_by_keys(
        docs, row_key(docs), duplicate_keys, n_duplicate_keys
    )
    keyed_rows = duplicate_docs.select(
        row_key(duplicate_docs).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
