"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
including extra ones. Null text is treated as empty, rows with null or duplicate ids are evaluated
on their own text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.execution import new_scratch_path
from cartloom.llm.corpus import read_table
from cartloom.llm.decontamination import drop_contaminated
from cartloom.llm.exact_dedup import drop_exact_duplicates
from cartloom.llm.near_dedup import drop_near_duplicates
from cartloom.llm.quality import drop_low_quality
from cartloom.llm.queries import (
    MIN_QUALITY_SCORE,
    build_packing_layout,
    train_corpus_quality_model,
)
from cartloom.sources.filesystem import exists, is_empty_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Without labelled documents, nothing is dropped."""
    return drop_low_quality(
        docs, train_corpus_quality_model(spark, docs, sf_dir), MIN_QUALITY_SCORE
    )


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each cluster's smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_documents),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    Each stage writes Parquet to a directory named after it, under ``output_dir`` or by default in
    the session's shared scratch space, and the next stage reads it from there. With ``resume``, a
    run on unchanged sources continues at its first incomplete stage. Output is never overwritten: a
    stage whose directory is not empty raises ``FileExistsError`` before doing any work.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        resume = resume and exists(spark, f"{path}/_SUCCESS")
        if not resume:
            if exists(spark, path) and not is_empty_folder(spark, path):
                raise FileExistsError(f"{path} holds the files of an earlier run")
            stage(spark, docs, sf_dir).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
    return docs
