"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm.blocks import TextBlock, iter_text_blocks

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "a",
    "A\x00b  c d e \n\n f's 12 ",
    "Ünïcode 漢字かな 🙂🙂 é İstanbul",
    "x" * 20_000,
    "<|endoftext|> and <|endoftext|>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row_key",
        "row",
        "key",
        "kept",
        "n",
        "score",
        "label",
        "draw",
        "node",
        "bucket",
        "recipe",
    ),
    *(
        "chunks",
        "segments",
        "ends",
        "size",
        "length",
        "shard",
        "slot",
        "start",
        "window",
        "seeds",
    ),
    *(
        "sections",
        "tokens",
        "kind",
        "segment",
        "rank",
        "count",
        "group_size",
        "odd.name",
    ),
    *("cell", "bits", "col", "text_hash", "hashes"),
]


def make_vocabulary(
    seed: int, size: int = 400, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate a sorted list of distinct random words from ``letters``."""
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)}
    )


def make_random_text(
    rng: random.Random, n_words: int, vocabulary: Sequence[str] = make_vocabulary(0)
) -> str:
    """Generate a text of ``n_words`` words sampled from the vocabulary."""
    return " ".join(rng.choices(vocabulary, k=n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names; operators must not read or fail on them."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with conflicting extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def make_text_block(texts: Sequence[str | None]) -> TextBlock:
    """Build a single block containing all the texts."""
    [(_, block)] = iter_text_blocks(pa.array(texts, pa.string()), 1 << 30)
    return block
