"""Fold assignment and size-limited training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize_lookup
from cartloom.llm.corpus import text_or_empty


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int, seed: int
) -> DataFrame:
    """Return ``draw``, ``label`` and ``text`` for up to ``max_per_class`` documents per class.

    Documents are sampled by a hash of their id (``draw``), so the sample is independent of
    partitioning and row order. Null ids and labels other than 0 and 1 are dropped. Rows are
    deduplicated by id and label, keeping the text that sorts first.
    """
    distinct_labels = (
        labels.select("doc_id", F.col("label").cast("int")).dropna().distinct()
    )
    hashed = distinct_labels.withColumn(
        "draw", F.xxhash64(F.col("doc_id").cast("long"), "label", F.lit(seed))
    )
    class_dfs = (hashed.filter(F.col("label") == label) for label in (0, 1))
    negatives, positives = (df.orderBy("draw").limit(max_per_class) for df in class_dfs)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled = texts.join(materialize_lookup(negatives.union(positives)), "doc_id")
    return sampled.groupBy("draw", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log odds of label 1: always finite, and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
