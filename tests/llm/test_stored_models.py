"""Tests that text models give identical predictions after a save/load round trip."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartloom.llm.language import train_language_model
from cartloom.llm.quality import QualitySettings, train_quality_model
from cartloom.llm.stored_models import load_model, save_model
from cartloom.llm.toxicity import ToxicitySettings, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_random_text, make_vocabulary

WORDS = [make_vocabulary(1, 30, "abcdef"), make_vocabulary(2, 30, "uvwxyz")]


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    texts = [make_random_text(rng, 20, WORDS[i % 2]) for i in range(60)]
    return corpus(spark, enumerate(texts + EDGE_CASE_TEXTS)).withColumn(
        "lang", F.col("doc_id") % 2
    )


def save_and_reload(spark, model, model_dir):
    save_model(spark, model, str(model_dir))
    return load_model(spark, str(model_dir))


@pytest.mark.parametrize(
    "train, chosen",
    [
        (
            train_quality_model,
            QualitySettings(gram_sizes=(2, 5), feature_bits=12, min_steps=500),
        ),
        (train_toxicity_model, ToxicitySettings(steps=50)),
    ],
)
def test_reloaded_classifier_returns_same_scores(spark, docs, tmp_path, train, chosen):
    model = train(docs, docs.selectExpr("doc_id", "lang AS label"), chosen)
    reloaded = save_and_reload(spark, model, tmp_path / "model")
    scores = docs.select(
        model.score(docs["text"]), reloaded.score(docs["text"])
    ).collect()
    before, after = zip(*scores)
    assert before == after and min(after) < 0.3 < 0.7 < max(after)


def test_reloaded_language_model_returns_same_spans(spark, docs, tmp_path):
    model = train_language_model(docs)
    reloaded = save_and_reload(spark, model, tmp_path / "model")
    predictions = docs.select(
        model.identify(docs["text"]), reloaded.identify(docs["text"])
    ).collect()
    before, after = zip(*predictions)
    assert before == after and {row.lang for row in after} == {"0", "1", "und"}
    assert (
        save_and_reload(
            spark, train_language_model(docs.limit(0)), tmp_path / "empty"
        ).languages
        == []
    )


def test_non_model_tables_are_not_loaded_or_overwritten(spark, docs, tmp_path):
    table_dir = str(tmp_path / "table")
    spark.range(100).write.parquet(table_dir)
    with pytest.raises(ValueError, match="no complete text model"):
        load_model(spark, table_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, train_language_model(docs.limit(0)), table_dir)
