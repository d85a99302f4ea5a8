"""Semi-joins and anti-joins against a set of keys that avoid a full shuffle of a large table.

Small key sets are broadcast directly. For larger ones, a size-bounded Bloom filter is broadcast
instead, and only the rows that pass it are shuffled for an exact join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartloom import execution
from cartloom.execution import materialize

# Each key sets one bit in every 64-bit word of its cell (a Bloom filter block).
FILTER_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
KEYS_PER_CELL = 16
MAX_CELLS = 1 << 20


@dataclass(frozen=True)
class KeySet:
    """A checkpointed table of join keys, with a Bloom filter if it is too large to broadcast."""

    keys: DataFrame
    cells: DataFrame | None = None
    n_cells: int = 0

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Build a key set from a DataFrame whose columns form the join key."""
        keys = materialize(keys)
        n_keys = keys.count()
        if n_keys <= execution.MAX_BROADCAST_ROWS:
            return cls(F.broadcast(keys))
        n_cells = min(math.ceil(n_keys / KEYS_PER_CELL), MAX_CELLS)
        cell, bits = _get_filter_position(keys, keys.columns, n_cells)
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in bits
        )
        words = (
            F.bit_or(mask).alias(word) for word, mask in zip(FILTER_WORD_COLUMNS, masks)
        )
        cells = materialize(keys.groupBy(cell.alias("_cell")).agg(*words))
        return cls(keys, F.broadcast(cells), n_cells)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        candidates = df if self.cells is None else self._sifted(df, "left_semi")
        return candidates.join(self.keys, self.keys.columns, "left_semi").select(
            df.columns
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Prefilter to matching rows without a shuffle. The result may include false positives."""
        return self.pick(df) if self.cells is None else self._sifted(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join).

        ``df`` may be read twice, so it should be stored or checkpointed.
        """
        candidates = df if self.cells is None else self._sifted(df, "left_semi")
        unmatched = candidates.join(self.keys, self.keys.columns, "left_anti").select(
            df.columns
        )
        return (
            unmatched
            if self.cells is None
            else unmatched.union(self._sifted(df, "left_anti"))
        )

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        cell, bits = _get_filter_position(df, self.keys.columns, self.n_cells)
        bit_checks = (
            F.bit_get(word, bit) == 1 for word, bit in zip(FILTER_WORD_COLUMNS, bits)
        )
        return df.join(
            self.cells, reduce(and_, bit_checks, cell == F.col("_cell")), how
        )


def _get_filter_position(
    df: DataFrame, key_cols: list[str], n_cells: int
) -> tuple[Column, list[Column]]:
    # Cast integral keys to bigint so that values that match in a join also have the same hash.
    is_integral = {
        name: isinstance(df.schema[name].dataType, IntegralType) for name in key_cols
    }
    hashed = F.xxhash64(
        *(
            F.col(name).cast("bigint") if is_integral[name] else name
            for name in key_cols
        )
    )
    bits = [
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(FILTER_WORD_COLUMNS))
    ]
    return (
        F.pmod(F.shiftright(hashed, 6 * len(FILTER_WORD_COLUMNS)), F.lit(n_cells)),
        bits,
    )
