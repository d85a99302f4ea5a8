"""Batch whole texts into contiguous blocks for vectorized processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.llm.arrays import lengths_to_offsets, hash_spans

BLOCK_BYTES = 1 << 19
MAX_TEXTS_PER_BLOCK = 4096


class WordSpans(NamedTuple):
    """A block's words as spans of ``units``; ``bounds`` holds each text's first word index."""

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.units, self.starts, self.ends)


class TextBlock(NamedTuple):
    """Texts as UTF-8 bytes or as code points; text i is ``units[bounds[i]:bounds[i + 1]]``."""

    units: np.ndarray
    bounds: np.ndarray

    def decoded(self) -> TextBlock:
        """Decode UTF-8 bytes into code points. Invalid bytes become replacement characters."""
        raw_bytes = self.units.tobytes()
        texts = [
            raw_bytes[start:end].decode(errors="replace")
            for start, end in pairwise(self.bounds.tolist())
        ]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return TextBlock(
            code_points, lengths_to_offsets(np.array([len(text) for text in texts]))
        )

    def ascii_lowered(self) -> TextBlock:
        """Return a copy of the block with ASCII letters lowercased."""
        is_upper = (self.units >= ord("A")) & (self.units <= ord("Z"))
        return TextBlock(self.units | is_upper * np.uint8(0x20), self.bounds)

    def words(self, char_classes: np.ndarray) -> WordSpans:
        """Tokenize each text into maximal runs of one character class. Class 0 is a delimiter."""
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(char_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return WordSpans(
            self.units,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield (row slice, byte block) pairs without splitting texts. Nulls are treated as empty."""
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    units = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(texts):
        candidate_end = int(np.searchsorted(offsets, offsets[start] + block_bytes)) - 1
        end = min(max(candidate_end, start + 1), start + MAX_TEXTS_PER_BLOCK)
        block_offsets = offsets[start : end + 1]
        yield slice(start, end), TextBlock(
            units[block_offsets[0] : block_offsets[-1]],
            block_offsets - block_offsets[0],
        )
        start = end


def map_texts(
    text: Column,
    kernel: Callable[[TextBlock], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to each text block in an Arrow UDF. It must return one value per text."""

    def apply(texts):
        return pa.concat_arrays(
            [kernel(block) for _, block in iter_text_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(apply, result_type)(text.cast("string"))
