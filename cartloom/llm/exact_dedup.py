"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

Texts are cut where their content says so, and every chunk gets a short identifier. A text is then
its recipe, the ordered list of its identifiers. Different recipes prove different texts. Equal ones
prove equal texts once their identifiers are verified: the distinct chunks behind them are shuffled
once and compared, to show that no two share an identifier. Whole documents never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.corpus import apply_dedup_decisions, row_key, text_or_empty
from cartloom.llm.joins import join_groups, split_by_bitmap_filter

CHUNK_BYTES = 2048
IDENTIFIER_BYTES = 12
SHA256_BYTES = 32
# Text up to the end of a sentence or line, or 8192 characters where there is none.
SEGMENT = r"(?s)(?=.)[^\n.]{0,8191}+.?"


def chunk_documents(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, **carried: Column
) -> DataFrame:
    """``doc_id``, the carried columns, and ``chunks``: strings that add up to the text.

    A chunk ends after a segment whose hash says so, with a chance in proportion to the segment's
    length. Chunks thus average about ``chunk_bytes``, and an edit changes only those around it.
    An empty text has no chunks, and one that is not valid UTF-8 is a single chunk.
    """
    text = text_or_empty()
    segments = F.col("segments")
    ends = F.col("ends")

    def end_after(segment: Column, place: Column) -> Column:
        cut = F.pmod(F.xxhash64(segment), F.lit(chunk_bytes)) < F.octet_length(segment)
        return F.when(cut | (place == F.size(segments) - 1), place + 1)

    def chunk_until(end: Column, number: Column) -> Column:
        start = F.coalesce(F.get(ends, number - 1), F.lit(0))
        return F.array_join(F.slice(segments, start + 1, end - start), "")

    split = F.when(F.is_valid_utf8(text), F.regexp_extract_all(text, F.lit(SEGMENT), 0))
    return (
        docs.select(
            "doc_id",
            *(column.alias(name) for name, column in carried.items()),
            split.otherwise(F.array(text)).alias("segments"),
        )
        .withColumn("ends", F.array_compact(F.transform(segments, end_after)))
        .select("doc_id", *carried, F.transform(ends, chunk_until).alias("chunks"))
    )


def verified_width(chunk_lists: DataFrame, width: int) -> int:
    """The identifier length in bytes, doubled until no two different chunks share an identifier."""
    distinct = chunk_lists.select(F.explode_outer("chunks").alias("chunk")).distinct()
    while True:
        owners = distinct.groupBy(_hash_chunk(F.col("chunk"), width)).count()
        if not owners.filter(F.col("count") > 1).count():
            return width
        if width >= SHA256_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256 digest")
        width *= 2


def find_exact_duplicate_groups(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    identifier_bytes: int = IDENTIFIER_BYTES,
    **carried: Column,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, carried columns.

    Texts are equal if their bytes are; null equals empty. The largest id of a group stays. A row
    without an id is kept only if its whole group has none, and repeated rows all count and share
    one verdict. Long texts just have longer recipes, other columns are ignored, and an empty table
    gives no rows. The two sizes affect cost, never the result.
    """
    text_hash = F.xxhash64(text_or_empty())
    chunk_lists = chunk_documents(docs, chunk_bytes, text_hash=text_hash, **carried)
    identifiers = F.transform(
        "chunks", lambda chunk: _hash_chunk(chunk, identifier_bytes)
    )
    recipe = F.unhex(F.array_join(identifiers, ""))
    recipes = materialize(chunk_lists.withColumn("recipe", recipe).drop("chunks"))

    # If a recipe has more than two hashes, any two of them already expose the shared identifier.
    hashes = F.array(F.min("text_hash"), F.max("text_hash"))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        hashes.alias("hashes"),
    )
    copied = materialize(groups.filter(F.col("group_size") > 1))
    possible_copies, _ = split_by_bitmap_filter(
        docs, text_hash, copied.select(F.explode("hashes"))
    )
    width = verified_width(
        chunk_documents(possible_copies, chunk_bytes), identifier_bytes
    )
    if width > identifier_bytes:
        return find_exact_duplicate_groups(docs, chunk_bytes, width, **carried)

    keep_id = F.coalesce("keep_id", "doc_id")
    return join_groups(recipes, copied, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *carried,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row, with all its columns, for each distinct text: the one with the largest id."""
    return apply_dedup_decisions(
        docs, find_exact_duplicate_groups(docs, row_key=row_key(docs))
    )


def _hash_chunk(chunk: Column, width: int) -> Column:
    return F.substring(F.sha2(chunk, 256), 1, 2 * width)
