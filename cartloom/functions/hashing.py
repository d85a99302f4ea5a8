"""Deterministic pseudorandom numbers, buckets and fingerprints derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash each key to a number in [0, 1), uniform and independent across keys and seeds.

    Unlike ``rand``, the result does not depend on row order, partitioning or task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def hash_to_bucket(key: str, n_buckets: Column | int) -> Column:
    """Hash a key to a uniformly distributed, zero-based bucket index."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def fingerprint(column: str) -> list[Column]:
    """Return two salted 64-bit hashes; collision probability is about 1e-15 for a trillion values."""
    return [F.xxhash64(F.lit(salt), column) for salt in (1, 2)]
