"""Tests that key sets too large to broadcast do not cause a full-table shuffle."""

from cartloom import execution
from cartloom.operators.key_sets import KeySet
from tests.support import QUERIES, STATEMENTS, assert_matches_sql, assert_rows


def test_prefilter_prunes_most_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)
    rows = [(n // 2, n % 3) for n in range(-9_000, 9_000)] * 2 + [(None, 1)]
    df = spark.createDataFrame(rows, "id int, value int")
    key_set = KeySet.of(spark.range(-5_000, 5_000, 20))
    expected_ids = set(range(-5_000, 5_000, 20))
    assert_rows(key_set.pick(df), [row for row in rows if row[0] in expected_ids])
    assert_rows(key_set.drop(df), [row for row in rows if row[0] not in expected_ids])
    assert key_set._sifted(df, "left_semi").count() < 0.06 * len(rows)


def test_model_update_matches_sql_when_batch_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    name = "update_model_tables"
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])
