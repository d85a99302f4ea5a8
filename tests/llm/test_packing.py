"""Tests for sequence packing, using exhaustive search, naive best fit and round-trip checks."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from cartloom.llm.packing_plan import best_fit_decreasing, plan_packing, reduce_instance
from cartloom.llm.tokenizer import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_random_text


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    bin_counts = (
        (length > room)
        + fewest_bins(
            lengths[:i] + lengths[i + 1 :],
            capacity,
            (capacity if length > room else room) - length,
        )
        for i, length in enumerate(lengths)
    )
    return min(bin_counts, default=0)


def group_runs_by_sequence(runs):
    sequences = defaultdict(list)
    for run in runs:
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.n_sequences
        ):
            assert run.offset == sum(sequences[sequence_id])
            sequences[sequence_id] += [run.length] * run.per_sequence
    assert sorted(sequences) == list(range(len(sequences)))
    return list(sequences.values())


def test_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(1), Counter()
    for _ in range(400):
        lengths = sorted(rng.randint(5, 24) for _ in range(rng.randint(1, 8)))
        fixed_bins, remaining = reduce_instance(Counter(lengths), 30)
        remaining = sorted(Counter(remaining).elements())
        assert (
            sorted(remaining + [x for members, n in fixed_bins for x in members * n])
            == lengths
        )
        assert all(sum(members) <= 30 for members, _ in fixed_bins)
        n_fixed = sum(count for _, count in fixed_bins)
        assert n_fixed + fewest_bins(tuple(remaining), 30) == fewest_bins(
            tuple(lengths), 30
        )
        fixed_bin_sizes.update(len(members) for members, _ in fixed_bins)
    assert set(fixed_bin_sizes) == {1, 2, 3}


def test_best_fit_decreasing_matches_naive_reference():
    rng = random.Random(2)
    for _ in range(50):
        lengths, loads = [rng.randint(1, 40) for _ in range(120)], []
        for length in sorted(lengths, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + length <= 50), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + length)
        sequences = group_runs_by_sequence(best_fit_decreasing(Counter(lengths), 50))
        assert sorted(map(sum, sequences)) == sorted(loads)


def test_plan_for_trillions_of_pieces_has_few_runs_and_little_padding():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    runs = plan_packing(histogram, 2048)
    packed_counts = Counter()
    for run in runs:
        packed_counts[run.length] += run.n_sequences * run.per_sequence
    n_sequences = max(run.first_sequence + run.n_sequences for run in runs)
    assert packed_counts == histogram and len(runs) < 20_000
    assert n_sequences * 2048 < 1.0001 * sum(
        length * n for length, n in histogram.items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_str(read_tokenizer().definition)
    texts = [
        make_random_text(rng, rng.randint(1, 60)) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    texts += [" a" * n for n in (62, 63, 64, 127)] + ["same"] * 40
    packed = pack_pieces(split_into_pieces(corpus(spark, enumerate(texts)), 64), 64)

    pieces = defaultdict(dict)
    sequences = assemble_sequences(packed).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        position = 0
        for offset, length, doc_id, piece in sequence.pieces:
            assert offset == position
            pieces[doc_id][piece], position = (
                ids[offset : offset + length],
                position + length,
            )
        assert position == len(ids) == sequence.n_tokens <= 64
    for doc_id, text in enumerate(texts):
        doc_pieces = [pieces[doc_id][piece] for piece in range(len(pieces[doc_id]))]
        assert sum(doc_pieces, []) == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        assert all(len(piece) == 64 for piece in doc_pieces[1:])
    assert len(sequences) <= sum(sequence.n_tokens for sequence in sequences) / 64 + 2


def test_duplicate_and_null_id_pieces_get_distinct_positions(spark):
    pieces = split_into_pieces(
        corpus(spark, [(1, "a"), (1, "a"), (None, "a"), (None, None)]), 4
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'x' AS rank", "'x' AS offset"), 4
    ).collect()
    assert len({(row.sequence_id, row.offset) for row in packed}) == 4
    assert {(row.sequence_id, row.rank) for row in packed} == {(0, "x"), (1, "x")}
    with pytest.raises(ValueError, match="3 piece"):
        pack_pieces(pieces, 1)


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_pieces(split_into_pieces(corpus(spark, []))).collect() == []
