"""Test held-out accuracy of the toxicity and quality models on synthetic texts and insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.llm.quality import QualitySettings, drop_low_quality, train_quality_model
from cartloom.llm.toxicity import ToxicitySettings, train_toxicity_model
from cartloom.llm.training import sample_labelled_docs
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_random_text
from tests.support import collect_sorted_rows

INSULTS = ["grobbish", "snarvy"]
COMPLIMENTS = ["lovely", "splendid"]
GROUPS = ["zorblings", "quuxfolk"]
THINGS = ["weather", "soup"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def collect_scores(docs, model):
    return np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                docs.select("doc_id", model.score(F.col("text")))
            )
        ]
    )


def compute_holdout_accuracy(spark, train, examples, n_train, *settings):
    texts, labels = zip(*examples)
    docs = corpus(spark, enumerate(texts))
    model = train(docs, make_labels_df(spark, enumerate(labels[:n_train])), *settings)
    return ((collect_scores(docs, model) >= 0.5) == labels)[n_train:].mean()


def make_low_quality_text(rng):
    words = make_random_text(rng, rng.randint(10, 80)).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * len(words),
    ]
    return rng.choice(variants)


def test_toxicity_model_learns_pairwise_term_interactions(spark):
    rng, examples = random.Random(1), []
    for _ in range(900):
        has_insult = rng.random() < 0.5
        mentions_group = rng.random() < 0.5
        vocabularies = [
            INSULTS if has_insult else COMPLIMENTS,
            GROUPS if mentions_group else THINGS,
        ]
        text = " ".join([make_random_text(rng, 15), *map(rng.choice, vocabularies)])
        examples.append((text, int(has_insult == mentions_group)))
    assert compute_holdout_accuracy(spark, train_toxicity_model, examples, 700) > 0.95
    additive_settings = ToxicitySettings(rank=0)
    assert (
        compute_holdout_accuracy(
            spark, train_toxicity_model, examples, 700, additive_settings
        )
        < 0.8
    )


def test_toxicity_model_detects_insults_at_end_of_long_text(spark):
    rng = random.Random(2)

    def make_example(n_words, label):
        insults = make_random_text(rng, label * (1 + n_words // 100), INSULTS)
        return f"{make_random_text(rng, n_words)} {insults.upper()}!", label

    examples = [make_example(rng.randint(5, 300), int(i % 8 == 0)) for i in range(600)]
    examples += [make_example(30_000, label) for label in (0, 1)]
    assert compute_holdout_accuracy(spark, train_toxicity_model, examples, 400) == 1


def test_quality_model_separates_low_and_high_quality_text(spark):
    rng = random.Random(3)
    examples = [
        (
            (make_low_quality_text(rng), 0)
            if i % 4 == 0
            else (make_random_text(rng, rng.randint(10, 80)), 1)
        )
        for i in range(500)
    ]
    examples += [
        (make_random_text(rng, 30_000), 1),
        (make_random_text(rng, 300) + " WIN!!  NOW!!" * 9000, 0),
    ]
    assert compute_holdout_accuracy(spark, train_quality_model, examples, 300) == 1
    small_sample_settings = QualitySettings(sample_bytes=30_000)
    assert (
        compute_holdout_accuracy(
            spark, train_quality_model, examples, 300, small_sample_settings
        )
        > 0.97
    )


@pytest.mark.parametrize("train", [train_toxicity_model, train_quality_model])
def test_edge_case_scores_are_valid_and_independent_of_partitioning(spark, train):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (0, "second text"),
        (1, ""),
        (None, "anonymous"),
    ]
    docs = corpus(spark, rows)
    labels = [(i, i % 2) for i in range(30)] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (3, None),
        (4, 7),
    ]
    labels = make_labels_df(spark, labels)
    scores = collect_scores(docs, train(docs, labels))
    assert len(scores) == len(rows) and ((scores >= 0) & (scores <= 1)).all()
    np.testing.assert_allclose(
        scores, collect_scores(docs, train(docs.coalesce(1), labels)), atol=1e-6
    )


@pytest.mark.parametrize("train", [train_toxicity_model, train_quality_model])
def test_scores_fall_back_to_prior_with_fewer_than_two_classes(spark, train):
    docs = corpus(spark, enumerate(["a b", "a c", None]))
    empty_docs = corpus(spark, [])
    labels = make_labels_df(spark, [(0, 1), (1, 1)])
    assert collect_scores(docs, train(docs, labels)) == pytest.approx([0.75] * 3)
    untrained_model = train(empty_docs, labels)
    assert collect_scores(docs, untrained_model) == pytest.approx([0.5] * 3)
    assert not len(collect_scores(empty_docs, untrained_model))


def test_sample_size_is_capped_per_class(spark):
    docs = corpus(spark, [(i, "text") for i in range(100)] * 2)
    labels = make_labels_df(spark, [(i, int(i < 3)) for i in range(100)])
    sample = sample_labelled_docs(docs, labels, 10, 0)
    assert collect_sorted_rows(sample.groupBy("label").count()) == [(0, 10), (1, 3)]


def test_filter_keeps_high_quality_rows_with_all_columns(spark):
    rng = random.Random(4)
    docs = corpus(
        spark,
        [
            (i, make_random_text(rng, 40) if i % 2 else make_low_quality_text(rng))
            for i in range(80)
        ],
    )
    model = train_quality_model(
        docs, make_labels_df(spark, [(i, i % 2) for i in range(60)])
    )
    filtered_docs = drop_low_quality(docs, model, 0.3)
    assert filtered_docs.columns == docs.columns and collect_sorted_rows(
        filtered_docs
    ) == collect_sorted_rows(docs.filter("doc_id % 2 = 1"))
