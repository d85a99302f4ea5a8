"""Feature hashing for words and their character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from cartloom.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    concatenate_ranges,
    mix64,
)
from cartloom.llm.blocks import WordSpans

# Word boundary markers, outside the Unicode code point range.
WORD_START, WORD_END = 0x110000, 0x110001


class Subwords(NamedTuple):
    """Features of a block's distinct words; ``codes`` maps each occurrence to its distinct word."""

    codes: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    def count_by(
        self, group_ids: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (group, feature, count) arrays, given the group id of every word."""
        pairs, pair_counts = np.unique(group_ids << 32 | self.codes, return_counts=True)
        codes = pairs & 0xFFFFFFFF
        lengths = np.diff(self.bounds)[codes]
        features = self.features[concatenate_ranges(self.bounds[codes], lengths)]
        inverse, keys = pd.factorize(
            np.repeat(pairs >> 32, lengths) << bits | features, sort=True
        )
        counts = np.bincount(inverse, np.repeat(pair_counts, lengths)).astype(np.int64)
        return keys >> bits, (keys & (1 << bits) - 1).astype(np.int32), counts


def extract_subwords(
    words: WordSpans, gram_sizes: Sequence[int], bits: int
) -> Subwords:
    """Hash each distinct word and its n-grams, with boundary markers, to ``2 ** bits`` buckets."""
    codes, hashes = pd.factorize(words.hashes())
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    lengths = (words.ends - words.starts)[word_indices] + 2
    offsets = lengths_to_offsets(lengths)
    padded = words.units.take(
        concatenate_ranges(words.starts[word_indices] - 1, lengths), mode="clip"
    )
    padded[offsets[:-1]], padded[offsets[1:] - 1] = WORD_START, WORD_END
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(padded))

    # One row per character: the word feature if a word starts here, then n-grams starting here.
    feature_matrix = np.full((len(padded), len(gram_sizes) + 1), -1, np.int32)
    feature_matrix[offsets[:-1], 0] = hashes >> 64 - bits
    char_hashes = mix64(padded)
    gram_hashes = np.zeros(len(padded), np.uint64)
    for size in range(1, max(gram_sizes) + 1):
        gram_hashes += np.roll(char_hashes, 1 - size)
        gram_hashes *= GOLDEN_RATIO
        if size in gram_sizes:
            buckets = (gram_hashes >> 64 - bits).astype(np.int32)
            feature_matrix[:, gram_sizes.index(size) + 1] = np.where(
                remaining >= size, buckets, -1
            )
    n_features = 1 + sum(np.maximum(lengths - size + 1, 0) for size in set(gram_sizes))
    return Subwords(
        codes, feature_matrix[feature_matrix >= 0], lengths_to_offsets(n_features)
    )
