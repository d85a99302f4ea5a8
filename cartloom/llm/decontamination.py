"""Detect benchmark contamination in a corpus using winnowing.

In each sliding window of words, the k-gram with the minimum hash is selected as a seed. A window
shared by a document and a benchmark item produces the same seed in both, so joining on seeds finds
every shared window. Each match is then extended by comparing the surrounding words, so the result
is exact: hashes are only used to generate candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    enumerate_lists,
    hash_ngrams,
    to_list_array,
    offsets_to_parent_indices,
    to_struct_array,
)
from cartloom.llm.blocks import TextBlock, WordSpans, map_texts
from cartloom.llm.corpus import row_key, exclude_rows

WINDOW_WORDS = 10
GRAM_WORDS = 6
MAX_BROADCAST_BYTES = 1 << 26
JOIN_SALTS = 64
# The Bloom filter uses between 512 KB and 32 MB; each seed sets three bits of one 64-bit cell.
MIN_FILTER_CELLS = 1 << 16
MAX_FILTER_CELLS = 1 << 22
FILTER_SHIFTS = (40, 46, 52)

# After lowercasing, words consist of digits, lowercase letters and any non-ASCII bytes.
IN_WORDS = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
SEEDED_TYPE = (
    "struct<n_words: long, seeds: array<struct<fingerprint: long, window: int, position: long,"
    " gram: array<binary>, before: array<binary>, after: array<binary>>>>"
)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each input row.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or
    the entire item if it is shorter. ``n_hit`` counts the words covered by a matching window,
    ``spans`` holds their positions as merged ranges, and ``item_ids`` lists the matching items in
    sorted order. ``gram_words`` only affects performance.

    Null and empty texts have no words, and long texts are not truncated. Items with a null id
    still match but are omitted from ``item_ids``, and duplicate items count once. Documents with
    null or duplicate ids each get an output row. Other columns are ignored, and an empty
    benchmark produces no matches.
    """
    return _compute_overlap(docs, benchmark, window_words, gram_words).drop("row_key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    overlap = _compute_overlap(docs, benchmark, window_words, GRAM_WORDS)
    return exclude_rows(docs, overlap.filter(F.col("n_hit") > 0))


def winnow(
    gram_hashes: np.ndarray, text_indices: np.ndarray, window: int, gram: int
) -> np.ndarray:
    """Return the positions of the k-grams that have the minimum hash in some window.

    Ties go to the rightmost k-gram. Windows that cross a text boundary are skipped.
    """
    n_windows = max(len(text_indices) - window + 1, 0)
    min_hashes = gram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, window - gram + 1):
        candidates = gram_hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    valid_starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[window - 1 :]
    )
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[valid_starts + min_offsets[valid_starts]] = True
    return np.flatnonzero(is_selected)


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams need at least one word")
    item_seeds = materialize(
        _build_benchmark_seeds(benchmark, window_words, gram_words)
    )
    words = F.concat("gram", "before", "after")
    seed_bytes = F.aggregate(
        words, F.lit(128).cast("long"), lambda acc, w: acc + F.length(w) + 16
    )
    window_sizes, n_seeds, n_bytes = item_seeds.agg(
        F.collect_set("window"), F.count("*"), F.sum(seed_bytes)
    ).first()

    seed_struct = _extract_seeds(
        window_sizes or [window_words],
        gram_words,
        _build_bloom_filter(item_seeds, n_seeds),
    )
    seeded_docs = materialize(
        docs.select(row_key(docs).alias("row_key"), seed_struct.alias("seeded")).select(
            F.monotonically_increasing_id().alias("row"), "row_key", "seeded.*"
        )
    )
    hits = _extend_seed_matches(
        seeded_docs.select("row", F.inline("seeds")), item_seeds, n_bytes or 0
    )
    return (
        seeded_docs.drop("seeds")
        .join(_merge_hit_ranges(hits), "row", "left")
        .select(
            "row_key",
            "row_key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )


def _build_benchmark_seeds(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    seed_struct = _extract_seeds(range(1, window_words + 1), gram_words, None)
    seeds = benchmark.select("item_id", F.inline(seed_struct["seeds"]))
    return seeds.drop("position").distinct()


def _extract_seeds(
    window_sizes: Sequence[int], gram_words: int, bloom: np.ndarray | None
) -> Column:
    """Return a struct column with the word count and seeds of ``text``.

    With a Bloom filter (documents), extract seeds for every window size and keep those that pass
    the filter. Without one (benchmark items), use only the largest window that fits the text.
    """

    def extract_block_seeds(block: TextBlock) -> pa.Array:
        words = block.ascii_lowered().words(IN_WORDS.take(block.units))
        hashes = words.hashes()
        text_indices = offsets_to_parent_indices(words.bounds)
        n_words = np.diff(words.bounds)
        seeds, seed_text_indices = [], []
        for window in window_sizes:
            gram = min(gram_words, window)
            gram_hashes = hash_ngrams(hashes, gram)
            starts = winnow(gram_hashes, text_indices, window, gram)
            if bloom is None:
                starts = starts[
                    np.minimum(n_words, max(window_sizes))[text_indices[starts]]
                    == window
                ]
            else:
                starts = starts[_might_contain(bloom, gram_hashes[starts])]
            seeds.append(
                _add_seed_context(
                    words,
                    starts,
                    text_indices[starts],
                    gram_hashes[starts],
                    window,
                    gram,
                )
            )
            seed_text_indices.append(text_indices[starts])
        seed_text_indices = np.concatenate(seed_text_indices)
        sorted_seeds = pa.concat_arrays(seeds).take(
            np.argsort(seed_text_indices, kind="stable")
        )
        offsets = lengths_to_offsets(
            np.bincount(seed_text_indices, minlength=len(n_words))
        )
        return to_struct_array(
            n_words=n_words, seeds=to_list_array(sorted_seeds, offsets)
        )

    return map_texts(F.col("text"), extract_block_seeds, SEEDED_TYPE)


def _add_seed_context(
    words: WordSpans,
    seed_starts: np.ndarray,
    text_indices: np.ndarray,
    hashes: np.ndarray,
    window: int,
    gram: int,
) -> pa.Array:
    """Build seed structs with up to ``window - gram`` context words per side, nearest first."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.units))
    words_and_gaps = to_binary_array(words.units, offsets)

    def gather_words(starts: np.ndarray, lengths: np.ndarray, step: int) -> pa.Array:
        seed_indices, list_positions = enumerate_lists(lengths)
        return to_list_array(
            words_and_gaps.take(2 * (starts[seed_indices] + step * list_positions)),
            lengths_to_offsets(lengths),
        )

    positions = seed_starts - words.bounds[text_indices]
    max_context = window - gram
    return to_struct_array(
        fingerprint=hashes.view(np.int64),
        window=np.full(len(seed_starts), window, np.int32),
        position=positions,
        gram=gather_words(seed_starts, np.full(len(seed_starts), gram), 1),
        before=gather_words(seed_starts - 1, np.minimum(positions, max_context), -1),
        after=gather_words(
            seed_starts + gram,
            np.minimum(
                words.bounds[text_indices + 1] - seed_starts - gram, max_context
            ),
            1,
        ),
    )


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter so tasks can drop non-matching seeds before the join.

    A saturated filter drops fewer seeds but does not affect the result.
    """
    n_cells = min(max(1 << n_seeds.bit_length(), MIN_FILTER_CELLS), MAX_FILTER_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {s}) & 63))" for s in FILTER_SHIFTS
    )
    cell = F.col("fingerprint").bitwiseAND(n_cells - 1).alias("cell")
    cells = (
        item_seeds.groupBy(cell).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    bloom = np.zeros(n_cells, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cells = bloom[(fingerprints & len(bloom) - 1).view(np.int64)]
    return np.all(
        [cells >> (fingerprints >> shift & 63) & 1 for shift in FILTER_SHIFTS], axis=0
    )


def _extend_seed_matches(
    doc_seeds: DataFrame, item_seeds: DataFrame, item_bytes: int
) -> DataFrame:
    """Extend seed matches in both directions and return word ranges at least one window long."""
    items = item_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    join_keys = ["fingerprint", "window", "gram"]
    if item_bytes <= MAX_BROADCAST_BYTES:
        matches = doc_seeds.join(F.broadcast(items), join_keys)
    else:
        salted_docs = doc_seeds.withColumn(
            "salt", F.pmod(F.hash("row"), F.lit(JOIN_SALTS))
        )
        salted_items = items.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1)))
        )
        matches = salted_docs.join(salted_items, [*join_keys, "salt"])

    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = (
        F.col("position")
        + F.size("gram")
        + _common_prefix_length("after", "item_after")
    )
    ranges = matches.select(
        "row", "item_id", "window", start.alias("start"), end.alias("end")
    )
    return ranges.filter(F.col("end") - F.col("start") >= F.col("window"))


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_hit_ranges(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per document and collect the matching item ids."""
    window_spec = Window.partitionBy("row").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
