"""Join helpers that check sizes before broadcasting, handle skew and avoid shuffling wide rows.

Documents are joined to a set of keys using one of three equivalent strategies. A small key set is
broadcast. A larger one is hashed into a fixed-size bitmap filter, and only rows that pass the
filter are shuffled. A full shuffle is used only when the keys would saturate the bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom import execution
from cartloom.execution import broadcast_if_small, materialize

MAX_BROADCAST_GROUPS = 100_000
# Maximum number of 64-bit rows in a bitmap.
BITMAP_CELLS = 1 << 20


def count_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of narrow rows and add a broadcast hint if it is small."""
    return broadcast_if_small(df, df.count())


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Add group-level columns to ``rows`` using a skew-aware inner or left join.

    ``groups`` must be materialized and have one row per key, with its row count in ``group_size``.
    Groups holding more than ``1 / MAX_BROADCAST_GROUPS`` of all rows are always few enough to
    broadcast, so only the rows of smaller groups are shuffled.
    """
    n_groups, n_rows = groups.agg(F.count("*"), F.sum("group_size")).first()
    if n_groups <= MAX_BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), key, how)
    skewed_groups = F.broadcast(
        groups.filter(F.col("group_size") > n_rows / MAX_BROADCAST_GROUPS)
    )
    non_skewed_rows = rows.join(skewed_groups, key, "left_anti").join(groups, key, how)
    return rows.join(skewed_groups, key).unionByName(non_skewed_rows)


def lookup_rows(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join wide rows to a narrow lookup table that selects a subset of them."""
    lookup = materialize(lookup)
    n_keys = lookup.count()
    if _should_use_bitmap(n_keys):
        rows, _ = split_by_bitmap_filter(
            rows, F.xxhash64(key), lookup.select(F.xxhash64(key))
        )
    return rows.join(broadcast_if_small(lookup, n_keys), key)


def split_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by whether ``key`` appears in ``keys``.

    ``keys`` must be a materialized single-column DataFrame with ``n_keys`` rows.
    """
    lookup = broadcast_if_small(keys, n_keys)
    is_match = key == keys[0]
    if not _should_use_bitmap(n_keys):
        return rows.join(lookup, is_match, "left_semi"), rows.join(
            lookup, is_match, "left_anti"
        )
    candidates, non_candidates = split_by_bitmap_filter(
        rows, F.xxhash64(key), keys.select(F.xxhash64(keys[0]))
    )
    unmatched = non_candidates.union(candidates.join(lookup, is_match, "left_anti"))
    return candidates.join(lookup, is_match, "left_semi"), unmatched


def split_by_bitmap_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (possible matches, definite non-matches) using a bitmap of ``hashes``.

    ``hashes`` is a single-column DataFrame of 64-bit hashes. ``rows`` is not shuffled. A saturated
    bitmap only adds false positives to the first result.
    """
    cell, bit = _get_bitmap_position(hashes[0])
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = F.broadcast(
        hashes.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    )
    cell, bit = _get_bitmap_position(row_hash)
    is_bit_set = (cell == bitmap["cell"]) & (F.bit_get(bitmap["bits"], bit) == 1)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def _get_bitmap_position(hash_col: Column) -> tuple[Column, Column]:
    return F.pmod(F.shiftright(hash_col, 6), F.lit(BITMAP_CELLS)), hash_col.bitwiseAND(
        63
    ).cast("int")


def _should_use_bitmap(n_keys: int) -> bool:
    return execution.MAX_BROADCAST_ROWS < n_keys <= 64 * BITMAP_CELLS
