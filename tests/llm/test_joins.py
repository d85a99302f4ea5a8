"""Tests that the broadcast, bitmap filter and shuffle join strategies return the same rows."""

import pytest
from pyspark.sql import functions as F

from cartloom import execution
from cartloom.llm import joins
from cartloom.llm.corpus import apply_dedup_decisions, row_key, exclude_rows
from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tests.support import assert_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS + ["plain"] * 200),
    (1, "other"),
    (None, "anonymous"),
    (None, None),
]
DUPLICATE_ROWS = [(9, "plain"), (10, "plain"), (None, "anonymous")] * 40


@pytest.fixture(
    params=[(1000, 1 << 20), (0, 1 << 20), (0, 2), (0, 1)],
    ids=["broadcast", "bitmap", "crowded bitmap", "shuffle"],
)
def every_way(request, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", request.param[0])
    monkeypatch.setattr(joins, "BITMAP_CELLS", request.param[1])


def stays(row):
    return row[1] is not None and (row[0] is None or row[0] % 3 > 0)


@pytest.mark.usefixtures("every_way")
def test_keep_and_drop_decisions_apply_only_to_matching_rows(spark):
    docs = corpus(spark, ROWS + DUPLICATE_ROWS)
    is_kept = F.expr("text IS NOT NULL AND (doc_id IS NULL OR doc_id % 3 > 0)")
    decisions_df = docs.select(
        row_key(docs).alias("row_key"), is_kept.alias("kept"), "doc_id", "text"
    )
    excluded_keys_df = decisions_df.filter("NOT kept").select("row_key").distinct()

    filtered_df = exclude_rows(docs, excluded_keys_df)
    deduped_df = apply_dedup_decisions(docs, decisions_df)
    assert filtered_df.columns == deduped_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text"), filter(stays, ROWS + DUPLICATE_ROWS)
    )
    assert_rows(deduped_df.select("doc_id", "text"), filter(stays, ROWS))
    matched_df = joins.lookup_rows(decisions_df, excluded_keys_df, "row_key").select(
        "doc_id", "text"
    )
    assert_rows(matched_df, [row for row in ROWS + DUPLICATE_ROWS if not stays(row)])


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    id_hash = F.xxhash64("id")
    candidates_df, unmatched_df = joins.split_by_bitmap_filter(
        spark.range(100_000), id_hash, spark.range(5000).select(id_hash)
    )
    ids = {row.id for row in candidates_df.collect()}
    assert (
        ids >= set(range(5000))
        and len(ids) < 5050
        and unmatched_df.count() == 100_000 - len(ids)
    )
