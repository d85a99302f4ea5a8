"""Verify near-duplicate candidates in bounded tiles, without materializing all candidate pairs.

A tile is a set of assignments (``tile``, ``node``, ``side``, ``probe``). Its candidate pairs match
a probe with a non-probe that has a higher ``side``; nodes with the same ``side`` are already known
to be connected. Pairs are prefiltered with odd sketches, and full shingle sets are fetched only
for nodes that still have a candidate match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartloom.execution import materialize_lookup
from cartloom.llm.arrays import lengths_to_offsets, concatenate_ranges
from cartloom.llm.joins import lookup_rows
from cartloom.llm.sketches import SimilaritySettings, pairwise_hamming_distances

ROWS_PER_BATCH = 1024


class TileAssignment(NamedTuple):
    """The assignment of a shingle set to a tile."""

    tile: int
    node: int
    side: int
    probe: bool
    sketch: bytes
    shingles: bytes = b""


def verified_links(
    assignments: DataFrame, profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting all candidates that meet the Jaccard threshold.

    Similarity is checked on full shingle sets. Each tile emits a spanning forest, so it has fewer
    edges than assignments.
    """

    def prefilter_tile(tile: list[TileAssignment]) -> Iterable[tuple]:
        probes, targets, candidate_mask = _find_candidate_pairs(tile, similarity)
        candidate_idx = [
            *probes[candidate_mask.any(axis=1)],
            *targets[candidate_mask.any(axis=0)],
        ]
        return (tile[i][:4] for i in candidate_idx)

    def verify_tile(tile: list[TileAssignment]) -> Iterable[tuple]:
        return _find_spanning_edges(tile, similarity)

    with_sketches = profiles.join(materialize_lookup(assignments), "node").select(
        *TileAssignment._fields[:-1]
    )
    candidates = _map_tiles(
        with_sketches, prefilter_tile, "tile long, node long, side long, probe boolean"
    )
    with_shingles = lookup_rows(profiles, candidates, "node").select(
        *TileAssignment._fields
    )
    return _map_tiles(with_shingles, verify_tile, "left long, right long")


def _find_candidate_pairs(
    tile: list[TileAssignment], similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return probe indices, non-probe indices and a mask of pairs that pass the sketch filter."""
    is_probe = np.array([row.probe for row in tile])
    sides = np.array([row.side for row in tile])
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    candidate_mask = sides[probes, None] < sides[targets]
    if candidate_mask.any():
        sketches = np.frombuffer(
            b"".join(row.sketch for row in tile), np.uint64
        ).reshape(len(tile), -1)
        estimates = similarity.estimate(
            pairwise_hamming_distances(sketches[probes], sketches[targets])
        )
        candidate_mask &= estimates >= similarity.min_estimate
    return probes, targets, candidate_mask


def _find_spanning_edges(
    tile: list[TileAssignment], similarity: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    probes, targets, candidate_mask = _find_candidate_pairs(tile, similarity)
    components = np.array([row.side for row in tile])
    sizes = np.array([len(row.shingles) // 8 for row in tile])
    codes, uniques = pd.factorize(
        np.frombuffer(b"".join(row.shingles for row in tile), np.int64)
    )
    offsets = lengths_to_offsets(sizes)
    in_probe = np.zeros(len(uniques), np.int64)
    for probe, is_candidate in zip(probes, candidate_mask):
        candidates = targets[is_candidate & (components[targets] != components[probe])]
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        lengths = sizes[candidates]
        in_probe[probe_codes] = 1
        matches = in_probe[codes[concatenate_ranges(offsets[candidates], lengths)]]
        in_probe[probe_codes] = 0
        intersection_sizes = np.add.reduceat(matches, lengths_to_offsets(lengths)[:-1])
        is_similar = 100 * intersection_sizes >= similarity.min_percent * (
            len(probe_codes) + lengths - intersection_sizes
        )
        for neighbor in candidates[is_similar].tolist():
            if components[neighbor] != components[probe]:
                components[components == components[neighbor]] = components[probe]
                yield tile[probe].node, tile[neighbor].node


def _map_tiles(
    assignments: DataFrame,
    func: Callable[[list[TileAssignment]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream sorted tiles through ``func``; most are too small to justify a separate UDF call."""
    names = StructType.fromDDL(schema).names

    def iter_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[TileAssignment]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                columns = batch.slice(start, ROWS_PER_BATCH).columns
                yield from map(
                    TileAssignment,
                    *(c.to_numpy(zero_copy_only=False).tolist() for c in columns),
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_assignments(batches), attrgetter("tile"))
        results = (row for _, tile in tiles for row in func(list(tile)))
        for rows in batched(results, ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], names=names
            )

    return (
        assignments.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(process_partition, schema)
    )
