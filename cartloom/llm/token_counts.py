"""Per-field or per-section token counts for documents, using offset mapping.

Tokenizing sections separately gives wrong counts, because tokens can span section boundaries.
Instead, each document is encoded once, as a model would see it. Token character spans are then
joined to section spans within the task, since both are sorted, and a configurable rule assigns
the tokens that cross a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import lengths_to_offsets, enumerate_lists
from cartloom.llm.blocks import TextBlock, iter_text_blocks
from cartloom.llm.corpus import text_or_empty
from cartloom.llm.tokenizer import ENCODER_BLOCK_BYTES, Encoder, read_tokenizer

CROSSING_RULES = ("largest_overlap", "first", "last")
# Both patterns include trailing whitespace.
FIRST_SENTENCE_PATTERN = r"\A[^.!?\n]*+[.!?]*+\s*+"
REST_OF_LINE_PATTERN = r"[^\n]++\s*+"
COUNT_SCHEMA = (
    "doc_id long, section int, name string, start long, end long,"
    " n_tokens long, n_crossing long, doc_tokens long"
)


def split_prose_sections() -> Column:
    """Split ``text`` into a 'lead' (the first sentence) and one 'paragraph' per remaining line."""
    parts = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{FIRST_SENTENCE_PATTERN}|{REST_OF_LINE_PATTERN}"), 0
    )
    return F.transform(
        parts,
        lambda part, i: _make_section(
            F.when(i == 0, "lead").otherwise("paragraph"), F.length(part)
        ),
    )


def concat_fields_with_sections(
    column_names: list[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per column, including its separator."""
    fields = {name: text_or_empty(name) for name in column_names}
    sections = [
        _make_section(F.lit(name), F.length(f) + len(separator))
        for name, f in fields.items()
    ]
    return F.concat_ws(separator, *fields.values()), F.array(*sections)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "largest_overlap",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per section of each input row, with ``n_tokens`` summing to ``doc_tokens``.

    ``sections`` is an array of structs with a ``name`` and a ``length`` in characters. Sections are
    contiguous from the start of the text and truncated at its end. Null or negative lengths count
    as 0. Any remaining text, or a document with no sections, gets a final section with a null name.

    A token that overlaps several sections is assigned to exactly one: the ``first``, the ``last``,
    or the one with the ``largest_overlap`` (the first on ties). ``n_crossing`` is the number of
    such tokens assigned to a section. Null and empty texts have 0 tokens, and long texts are not
    truncated. Rows with null or duplicate ids are processed normally, other columns are ignored,
    and empty input gives empty output.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"Unknown rule {rule!r}; known: {CROSSING_RULES}")
    vocabulary = read_tokenizer(tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], ENCODER_BLOCK_BYTES):
                yield _count_block(batch[rows], block, encoder, rule)

    normalized = F.transform(
        sections, lambda s: _make_section(s["name"], F.greatest(s["length"], F.lit(0)))
    )
    remainder = F.array(_make_section(F.lit(None), F.octet_length(text_or_empty())))
    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.coalesce(F.concat(normalized, remainder), remainder).alias("sections"),
    ).mapInArrow(count_partition, COUNT_SCHEMA)


def _make_section(name: Column, length: Column) -> Column:
    return F.struct(
        name.cast("string").alias("name"), length.cast("long").alias("length")
    )


def _count_block(
    batch: pa.RecordBatch, block: TextBlock, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    """Count tokens per section, working with character offsets from the start of the block."""
    token_ids, doc_token_offsets = encoder.encode(block)
    byte_to_char = lengths_to_offsets(block.units & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(encoder.token_bytes[token_ids])
    # A token that covers part of a multi-byte character spans the whole character.
    token_starts = byte_to_char[byte_offsets[:-1] + 1] - 1
    token_ends = byte_to_char[byte_offsets[1:]]

    n_sections = batch["sections"].value_lengths().to_numpy()
    names, lengths = batch["sections"].flatten().flatten()
    doc_idx, section_idx = enumerate_lists(n_sections)
    doc_offsets = byte_to_char[block.bounds]
    section_offsets = lengths_to_offsets(lengths.to_numpy())
    bases = section_offsets[lengths_to_offsets(n_sections)[doc_idx]]
    doc_lengths = np.diff(doc_offsets)[doc_idx]
    starts = np.minimum(section_offsets[:-1] - bases, doc_lengths)
    ends = np.minimum(section_offsets[1:] - bases, doc_lengths)

    non_empty = np.flatnonzero(ends > starts)
    boundaries = np.append((starts + doc_offsets[doc_idx])[non_empty], doc_offsets[-1])
    assignments, crossing = _assign_tokens_to_intervals(
        token_starts, token_ends, boundaries, rule
    )
    counts = pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": section_idx.astype(np.int32),
            "name": names,
            "start": starts,
            "end": ends,
            "n_tokens": np.bincount(non_empty[assignments], minlength=len(doc_idx)),
            "n_crossing": np.bincount(
                non_empty[assignments[crossing]], minlength=len(doc_idx)
            ),
            "doc_tokens": np.diff(doc_token_offsets)[doc_idx],
        }
    )
    is_remainder = (section_idx > 0) & (section_idx == n_sections[doc_idx] - 1)
    return counts.filter(~is_remainder | (ends > starts))


def _assign_tokens_to_intervals(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned interval and the indices of tokens that cross a boundary."""
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, ends) - 1
    crossing = np.flatnonzero(first != last)
    if rule == "largest_overlap":
        n_intervals = (last - first + 1)[crossing]
        parent_idx, positions = enumerate_lists(n_intervals)
        token_idx = crossing[parent_idx]
        interval_idx = first[token_idx] + positions
        overlaps = np.minimum(ends[token_idx], boundaries[interval_idx + 1])
        overlaps -= np.maximum(starts[token_idx], boundaries[interval_idx])
        first[crossing] = interval_idx[
            np.lexsort((-overlaps, parent_idx))[lengths_to_offsets(n_intervals)[:-1]]
        ]
    return last if rule == "last" else first, crossing
