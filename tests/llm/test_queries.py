"""Tests for the named corpus queries and the corpus pipeline, run on generated tables."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartloom.llm import queries, queries_sql
from tests.llm.support import make_random_text
from tests.support import assert_matches_sql, collect_sorted_rows, stop

TABLES = ("documents", "labels", "benchmark")


def make_modified_source(folder, source_dir, **transforms):
    """Copy the corpus tables to `folder`, applying any per-table transform to their rows."""
    folder.mkdir()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = transforms.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_column_by_doc_id(folder, table, column):
    rows = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "benchmark_contamination"]
)
def test_query_matches_sql(spark, medium_dir, name):
    result = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(result, medium_dir, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize(
    "query, table, column, fold, wrong, floor",
    [
        (queries.toxicity_scores, "labels", "toxic", (3, 1), 1, 0.94),
        (queries.quality_scores, "labels", "quality", (5, 0), 0, 0.98),
        (queries.document_languages, "documents", "lang", (4, 2), "xx", 0.98),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, table, column, fold, wrong, floor
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    labels = read_column_by_doc_id(medium_dir, table, column)
    result = query(spark, medium_dir)
    rows = collect_sorted_rows(result)
    pred_idx = 2 if column == "lang" else 3
    assert [row[:2] for row in rows] == [(i, is_held_out(i)) for i in range(len(rows))]
    correct = [
        row[pred_idx] == labels[row[0]] for row in rows if row[1] and row[0] in labels
    ]
    assert sum(correct) / len(correct) >= floor

    def corrupt_labels(rows):
        return [
            {**row, column: wrong} if is_held_out(row["doc_id"]) else row
            for row in rows
        ]

    corrupted_dir = make_modified_source(
        tmp_path / "source", medium_dir, **{table: corrupt_labels}
    )
    assert collect_sorted_rows(query(spark, corrupted_dir)) == rows


def test_packed_lengths_match_section_token_counts_per_document(spark, small_dir):
    pieces = queries.packed_pieces(spark, small_dir).toPandas()
    sections = queries.section_token_counts(spark, small_dir).toPandas()
    n_tokens = sections.groupby("doc_id").n_tokens.sum()
    assert pieces.groupby("doc_id").length.sum().equals(n_tokens + 1)
    loads = pieces.groupby("sequence_id").length.sum()
    assert loads.max() <= 2048 and len(loads) <= loads.sum() / 2048 + 2


def test_shards_are_balanced_by_byte_size(spark, medium_dir):
    shards = queries.balanced_shards(spark, medium_dir).toPandas()
    texts = read_column_by_doc_id(medium_dir, "documents", "text")
    assert shards.text_crc32.tolist() == [
        zlib.crc32(texts[i].encode()) for i in shards.doc_id
    ]
    loads = shards.groupby("shard")["size"].sum()
    assert loads.index.tolist() == list(range(24)) and loads.max() < 1.001 * loads.min()


def test_each_stage_drops_its_injected_bad_document(spark, small_dir, tmp_path):
    texts = read_column_by_doc_id(small_dir, "documents", "text")
    quality_texts = [
        texts[i]
        for i, label in read_column_by_doc_id(small_dir, "labels", "quality").items()
        if label
    ]
    rng = random.Random(1)
    words = " ".join(quality_texts).split()
    first, second, third, fourth = (make_random_text(rng, 300, words) for _ in range(4))
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    # Synthetic rows: all-caps noise, exact and near duplicates, a benchmark leak, then rows to keep.
    bad_texts = [
        first.upper().replace(" ", "!! "),
        first,
        f"{second} more",
        f"{third} {benchmark_text}",
    ]
    extra = [
        *zip(range(-4, 0), bad_texts),
        (900, first),
        (-9, second),
        (-9, second),
        (None, fourth),
    ]
    extra = [{"doc_id": doc_id, "text": text} for doc_id, text in [*extra, (901, None)]]
    source = make_modified_source(
        tmp_path / "source", small_dir, documents=lambda rows: rows + extra
    )

    pieces = corpus_pipeline.run(spark, source, str(tmp_path / "out"))
    for stage, (name, _) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage_output = pq.read_table(tmp_path / "out" / name)
        ids = stage_output["doc_id"].to_pylist()
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert [i for i in range(-4, 0) if i in ids] == list(range(stage - 3, 0))
    assert len(ids) == len(set(ids)) > len(texts) / 2 and {900, -9, None} <= set(ids)
    assert {row.doc_id for row in pieces.collect()} == set(ids)


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    transforms = dict.fromkeys(TABLES, lambda rows: [])
    source = make_modified_source(tmp_path / "source", small_dir, **transforms)
    assert corpus_pipeline.run(spark, source).collect() == []


def test_pipeline_resumes_from_failed_stage(spark, small_dir, tmp_path, monkeypatch):
    def run_pipeline(first, second, **options):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first), ("second", second)]
        )
        return corpus_pipeline.run(spark, small_dir, str(tmp_path), **options)

    def make_filter(condition):
        return lambda spark, docs, sf_dir: docs.where(condition)

    with pytest.raises(Exception, match="stopped halfway"):
        run_pipeline(
            make_filter("doc_id < 5"),
            make_filter("if(doc_id = 3, raise_error('stopped halfway'), true)"),
        )
    with pytest.raises(FileExistsError, match="first"):
        run_pipeline(stop, stop)
    assert collect_sorted_rows(
        run_pipeline(stop, make_filter("doc_id > 2"), resume=True).select("doc_id")
    ) == [(3,), (4,)]
    assert run_pipeline(stop, stop, resume=True).count() == 2
