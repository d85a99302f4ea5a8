"""Named queries that apply each corpus operator to the full tables in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm.corpus import read_table, text_or_empty
from cartloom.llm.decontamination import compute_benchmark_overlap
from cartloom.llm.exact_dedup import find_exact_duplicate_groups
from cartloom.llm.language import train_language_model
from cartloom.llm.near_dedup import find_near_duplicate_groups
from cartloom.llm.packing import split_into_pieces, pack_pieces
from cartloom.llm.quality import QualityModel, train_quality_model
from cartloom.llm.sharding import assign_shards
from cartloom.llm.sketches import SimilaritySettings
from cartloom.llm.token_counts import count_section_tokens, split_prose_sections
from cartloom.llm.toxicity import train_toxicity_model
from cartloom.llm.training import in_fold

# (number of folds, held-out fold) for each classifier.
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
MIN_TOXIC_SCORE = 0.7
MIN_QUALITY_SCORE = 0.3
N_SHARDS = 24


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return build_packing_layout(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity_model(
        docs, _load_training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    )
    return _predict_held_out(
        docs, model.score(F.col("text")), TOXICITY_FOLD, MIN_TOXIC_SCORE
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in the lead and each paragraph, tokenizing each document as a whole."""
    return count_section_tokens(
        read_table(spark, sf_dir, "documents"), split_prose_sections()
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words of each document that are covered by word 10-grams from the benchmark."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    score = train_corpus_quality_model(spark, docs, sf_dir).score(F.col("text"))
    return _predict_held_out(docs, score, QUALITY_FOLD, MIN_QUALITY_SCORE)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs = read_table(spark, sf_dir, "documents")
    return find_exact_duplicate_groups(docs, text_sha256=F.sha2(text_or_empty(), 256))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with four-word shingle Jaccard similarity >= 80%."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(docs, SimilaritySettings(shingle_words=4))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of them from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    prediction = train_language_model(docs.filter(~held_out)).identify(F.col("text"))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, sf_dir, "documents")
    return assign_shards(docs, N_SHARDS, text_crc32=F.crc32(text_or_empty())).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Split and pack a corpus, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    return pack_pieces(pieces.drop("token_ids"))


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Train a quality model on ``docs`` with the labels in ``sf_dir``, minus the held-out fold."""
    return train_quality_model(
        docs, _load_training_labels(spark, sf_dir, "quality", QUALITY_FOLD)
    )


def _load_training_labels(
    spark: SparkSession, sf_dir: str, column: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*held_out))
    return labels.select("doc_id", F.col(column).alias("label"))


def _predict_held_out(
    docs: DataFrame, score: Column, held_out: tuple[int, int], threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*held_out).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
