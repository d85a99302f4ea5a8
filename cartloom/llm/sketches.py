"""Shingle sets, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
shared by two sets cancel in the XOR of their sketches, so the Hamming distance reflects only their
differences, and a few bits per sample are enough to estimate high similarities precisely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from cartloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concatenate_ranges,
    hash_ngrams,
    to_list_array,
    mix64,
    to_struct_array,
)
from cartloom.llm.blocks import TextBlock, map_texts


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    With the defaults, a pair at exactly 80% similarity shares no band with probability 1e-7 and
    fails the sketch filter with probability about 1e-6. Both fall quickly as similarity rises. A
    lower threshold needs more or shorter bands; check ``band_miss_chance`` when tuning.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_samples: int = 5
    sketch_samples: int = 512
    sketch_bits: int = 1024
    sketch_deviations: float = 5.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Needs a percentage, a word per shingle and sketches of 64-bit cells"
            )

    @property
    def band_miss_chance(self) -> float:
        """The probability that a pair at the threshold shares no band."""
        return (1 - (self.min_percent / 100) ** self.band_samples) ** self.bands

    @property
    def min_estimate(self) -> float:
        """The lower confidence bound on the estimated similarity of a pair at the threshold."""
        threshold = self.min_percent / 100
        load_factor = 2 * self.sketch_samples * (1 - threshold) / self.sketch_bits
        decay = math.exp(-4 * load_factor)
        expected_distance = self.sketch_bits / 2 * (1 - math.sqrt(decay))
        sampling_variance = (
            4 * self.sketch_samples * threshold * (1 - threshold) * decay
        )
        collision_variance = self.sketch_bits / 4 * (1 - decay * (1 + 4 * load_factor))
        stddev = math.sqrt(sampling_variance + collision_variance)
        return float(
            self.estimate(np.ceil(expected_distance + self.sketch_deviations * stddev))
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distances between sketches."""
        even_bias = np.maximum(
            1 - 2 * distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.sketch_samples) * np.log(even_bias), 0
        )


def signature(text: Column, settings: SimilaritySettings) -> Column:
    """Compute a text's ``n_shingles``, ``set_digest`` and LSH ``buckets`` (one per band)."""

    def compute_signatures(block: TextBlock) -> pa.Array:
        shingles, offsets = compute_shingle_sets(block, settings.shingle_words)
        minhashes = compute_minhashes(
            shingles, offsets, settings.bands * settings.band_samples
        )
        buckets = (
            minhashes.reshape(-1, settings.band_samples).sum(axis=1).view(np.int64)
        )
        digests = [
            xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_digest=pa.array(digests, pa.binary()),
            buckets=to_list_array(buckets, np.arange(len(offsets)) * settings.bands),
        )

    return map_texts(
        text,
        compute_signatures,
        "struct<n_shingles:long, set_digest:binary, buckets:array<long>>",
    )


def profile(text: Column, settings: SimilaritySettings) -> Column:
    """Compute a text's odd ``sketch`` and ``shingles``, both as packed 64-bit integers."""

    def compute_profiles(block: TextBlock) -> pa.Array:
        shingles, offsets = compute_shingle_sets(block, settings.shingle_words)
        minhashes = compute_minhashes(shingles, offsets, settings.sketch_samples)
        sketches = compute_odd_sketches(minhashes, settings.sketch_bits)
        return to_struct_array(
            sketch=to_binary_array(
                sketches.ravel(), np.arange(len(offsets)) * sketches.shape[1]
            ),
            shingles=to_binary_array(shingles, offsets),
        )

    return map_texts(text, compute_profiles, "struct<sketch: binary, shingles: binary>")


def compute_shingle_sets(
    block: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    is_whitespace = (block.units == 0x20) | (
        (block.units >= 0x09) & (block.units <= 0x0D)
    )
    words = block.ascii_lowered().words(~is_whitespace)
    n_words = np.diff(words.bounds)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(n_words))
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = hash_ngrams(padded, shingle_size)[concatenate_ranges(starts, counts)]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed with the permutation id."""
    perm_ids = np.arange(1, n_samples + 1, dtype=np.uint64)
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    values = shingles.astype(np.uint32) | 1
    multipliers = mix64(perm_ids).astype(np.uint32) | 1
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(values)
    minima = np.empty((n_samples, len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    minhashes = np.zeros((len(is_nonempty), n_samples), np.uint64)
    minhashes[is_nonempty] = mix64(minima.T | perm_ids << 32)
    return minhashes


def compute_odd_sketches(minhashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitmap per row, setting each bit that an odd number of its MinHash values map to."""
    parities = np.zeros((len(minhashes), n_bits), np.uint8)
    rows = np.arange(len(minhashes))[:, None]
    np.bitwise_xor.at(parities, (rows, (minhashes % n_bits).astype(np.intp)), 1)
    return np.packbits(parities, axis=1).view(np.uint64)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every left sketch and every right sketch."""
    return np.stack([np.bitwise_count(right ^ sketch).sum(axis=1) for sketch in left])
