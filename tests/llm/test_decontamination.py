"""Test benchmark overlap detection against a brute-force n-gram search."""

import random
import re

import pytest

from cartloom.llm import decontamination
from cartloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_random_text
from tests.support import assert_rows


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_overlap(doc_id, text, items):
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(item_ids - {None}),
        sorted(matched_positions),
    )


def make_benchmark_df(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "gram_words, broadcast_bytes", [(6, 1 << 26), (2, 0), (10, 1 << 26)]
)
def test_overlap_matches_brute_force_reference(
    spark, monkeypatch, gram_words, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    passages = [make_random_text(rng, 30) for _ in range(8)] + [
        make_random_text(rng, 60, ["x", "y"])
    ]
    items = [*enumerate(passages + ["la " * 12, "Short ITEM!", "漢字かな", "?!", None])]
    items += [
        items[0],
        (1, "second text of item one"),
        (None, "nameless item"),
        (99, passages[2]),
    ]
    texts = [make_random_text(rng, 80, ["x", "y"]) for _ in range(10)]
    texts += ["la " * 9, "la " * 500, *EDGE_CASE_TEXTS]
    for length in list(range(7, 14)) * 10:
        start = rng.randrange(31 - length)
        words = rng.choice(passages[:8]).split()
        injected_text = ", ".join(words[start : start + length]).upper()
        texts.append(
            f"{make_random_text(rng, rng.randrange(3))} {injected_text}.{make_random_text(rng, length % 3)}"
        )
    texts += ["a short-item", "short", "a nameless item", "Second text of item one"]
    rows = [*enumerate(texts), (None, passages[3]), (0, texts[0])]

    overlap = compute_benchmark_overlap(
        corpus(spark, rows), make_benchmark_df(spark, items), 10, gram_words
    )
    actual = [
        (*row[:4], [position for span in row.spans for position in range(*span)])
        for row in overlap.collect()
    ]
    assert_rows(actual, [compute_expected_overlap(*row, items) for row in rows])


def test_filter_evaluates_rows_with_null_or_duplicate_ids_independently(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (3, None)]
    docs = corpus(
        spark, [*clean_rows, (1, "the secret answer"), (None, "Secret answer")]
    )
    filtered_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(7, "secret answer")])
    )
    assert filtered_docs.columns == docs.columns
    assert_rows(filtered_docs.select("doc_id", "text"), clean_rows)


def test_overlap_handles_empty_inputs(spark):
    rows, empty_rows = [(1, "a b")], []
    overlap = compute_benchmark_overlap(
        corpus(spark, rows), make_benchmark_df(spark, empty_rows)
    )
    assert_rows(overlap, [(1, 2, 0, [], [])])
    assert (
        compute_benchmark_overlap(
            corpus(spark, empty_rows), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
