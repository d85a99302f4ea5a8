"""NumPy and Arrow helpers for variable-length lists stored as flat values and offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 finalizer multipliers and golden-ratio increment.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_lists(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent index and position within its list."""
    offsets = lengths_to_offsets(lengths)
    parent_indices = offsets_to_parent_indices(offsets)
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root in a forest by pointer jumping. Roots must be their own parents."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``units[start:end]``, reading eight bytes at a time."""
    padded_bytes = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))
    byte_starts = starts * units.itemsize
    n_bytes = (ends - starts) * units.itemsize
    hashes = mix64(
        uint64_view[byte_starts] & LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]
    ) + n_bytes.astype(np.uint64)

    long_spans = np.flatnonzero(n_bytes > 8)
    n_extra_chunks = (n_bytes[long_spans] - 1) >> 3
    parent_indices, positions = enumerate_lists(n_extra_chunks)
    spans = long_spans[parent_indices]
    chunk_offsets = 8 * (positions + 1)
    chunks = (
        uint64_view[byte_starts[spans] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(n_bytes[spans] - chunk_offsets, 8)]
    )
    chunks += chunk_offsets.astype(np.uint64) * GOLDEN_RATIO
    hashes[long_spans] += sum_lists(mix64(chunks), lengths_to_offsets(n_extra_chunks))
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes, indexed by start position."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += hashes[shift : shift + n_ngrams]
    return mix64(ngram_hashes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each list."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
