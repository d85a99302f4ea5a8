"""Tests for exact deduplication, compared with a reference that groups by the full text."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartloom.llm import exact_dedup, joins
from cartloom.llm.exact_dedup import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    verified_width,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_random_text
from tests.support import assert_rows

SENTENCES = [
    make_random_text(random.Random(seed), 6) + ".\n"[seed % 2] for seed in range(300)
]


def compute_expected_groups(rows):
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    for doc_id, text in rows:
        keep_id = max(
            (other for other in ids[text or ""] if other is not None), default=None
        )
        yield doc_id, keep_id, len(ids[text or ""]), doc_id == keep_id


def test_chunking_is_lossless_and_stable_after_edit(spark):
    texts = ["".join(SENTENCES), "New start. " + "".join(SENTENCES), *EDGE_CASE_TEXTS]
    chunks = dict(chunk_documents(corpus(spark, enumerate(texts)), 200).collect())
    assert ["".join(chunks[i]) for i in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert len(chunks[0]) > 30 and len(set(chunks[0]) - set(chunks[1])) <= 1


@pytest.mark.parametrize("identifier_bytes, max_groups", [(1, 3), (12, 1000)])
def test_groups_are_exact_despite_hash_collisions(
    spark, monkeypatch, identifier_bytes, max_groups
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", max_groups)
    long_text = "".join(SENTENCES)
    texts = (
        SENTENCES
        + EDGE_CASE_TEXTS * 2
        + ["hot"] * 200
        + ["Hot", "hot ", "a.b.", "b.a.", "a.a.b."]
    )
    rows = [
        *enumerate(texts + [long_text, long_text, long_text + "!"]),
        (0, texts[0]),
        (None, "hot"),
        (None, "?"),
    ]
    groups = find_exact_duplicate_groups(corpus(spark, rows), 1, identifier_bytes)
    assert_rows(groups, compute_expected_groups(rows))


def test_identifier_width_grows_only_on_collision(spark):
    chunks_df = chunk_documents(corpus(spark, enumerate(SENTENCES)))
    assert verified_width(chunks_df, 1) > 1 and verified_width(chunks_df, 8) == 8


def test_saturated_bitmap_filter_does_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_CELLS", 1)
    rows = list(enumerate(SENTENCES + SENTENCES[:100]))
    assert_rows(
        find_exact_duplicate_groups(corpus(spark, rows), 1, 1),
        compute_expected_groups(rows),
    )


def test_chunks_are_verified_only_for_duplicate_candidates(spark, monkeypatch):
    verified_ids = []

    def verified_width_spy(chunks_df, width):
        verified_ids.extend(row.doc_id for row in chunks_df.collect())
        return verified_width(chunks_df, width)

    monkeypatch.setattr(exact_dedup, "verified_width", verified_width_spy)
    find_exact_duplicate_groups(corpus(spark, enumerate([*SENTENCES, SENTENCES[7]])))
    assert sorted(verified_ids) == [7, len(SENTENCES)]


def test_invalid_utf8_is_compared_bytewise(spark):
    # Synthetic texts that are deliberately not valid UTF-8.
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "string(if(id = 0, X'61FF', X'61FE')) AS text"
    )
    assert_rows(
        find_exact_duplicate_groups(docs).select("doc_id", "keep_id"),
        [(0, 0), (1, 2), (2, 2)],
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
    ]
    docs = corpus(spark, [*rows, (0, "")]).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "a"), (3, "b"), (None, "c"), (4, None)],
    )
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []
