"""Best-fit packing of tokenized documents into training sequences.

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns pieces to sequences,
and ``assemble_sequences`` concatenates them. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.execution import broadcast_if_small, materialize
from cartloom.llm.arrays import to_binary_array, lengths_to_offsets, enumerate_lists
from cartloom.llm.blocks import iter_text_blocks
from cartloom.llm.corpus import text_or_empty
from cartloom.llm.packing_plan import Run, plan_packing
from cartloom.llm.tokenizer import ENCODER_BLOCK_BYTES, Encoder, read_tokenizer
from cartloom.operators.ranking import with_index

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.
    A separator is appended to each document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and every piece except possibly the first is
    full. All rows are processed regardless of id, other columns are ignored, and empty input
    returns no rows.
    """
    vocabulary = read_tokenizer(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], ENCODER_BLOCK_BYTES):
                token_ids, offsets = encoder.encode(block)
                doc_lengths = np.diff(offsets) + 1
                n_pieces = -(-doc_lengths // capacity)
                doc_indices, piece_indices = enumerate_lists(n_pieces)
                ends = doc_lengths[doc_indices] - capacity * (
                    n_pieces[doc_indices] - 1 - piece_indices
                )
                lengths = np.minimum(ends, capacity)
                ids_with_separators = np.insert(token_ids, offsets[1:], separator_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "token_ids": to_binary_array(
                            ids_with_separators, lengths_to_offsets(lengths)
                        ),
                    }
                )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and token ``offset``, both zero-based and without gaps.

    The packing plan is built from a histogram of piece lengths with at most ``capacity`` entries.
    Pieces are mapped to the plan by rank, ordered by length, ``doc_id`` and ``piece``; duplicate
    pieces each get their own slot. Other columns are carried through, so drop unneeded ones first.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length
    is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} piece(s) have no length from 1 to {capacity}"
        )
    runs = _build_run_table(pieces.sparkSession, plan_packing(histogram, capacity))

    wrapped = pieces.select(F.struct("*").alias("row"))
    ranked = with_index(wrapped, ["row.length", "row.doc_id", "row.piece"], "rank")
    rank_in_run = F.col("rank") - F.col("first_rank")
    in_run = (rank_in_run >= 0) & (
        rank_in_run < F.col("n_sequences") * F.col("per_sequence")
    )
    return ranked.join(runs, (F.col("row.length") == F.col("length")) & in_run).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (F.col("offset") + rank_in_run % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``."""
    piece = F.struct("offset", "length", "doc_id", "piece").alias("piece")
    parts = F.sort_array(F.collect_list(F.struct(piece, "token_ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        token_ids.alias("token_ids"),
        F.col("parts.piece").alias("pieces"),
    )


def _build_run_table(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Build a DataFrame of runs sorted by piece length, with the rank of each run's first piece."""
    values = np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields))
    columns = dict(zip(Run._fields, values.T))
    columns["first_rank"] = lengths_to_offsets(
        columns["n_sequences"] * columns["per_sequence"]
    )[:-1]
    return broadcast_if_small(spark.createDataFrame(pa.table(columns)), len(runs))
