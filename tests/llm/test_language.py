"""Tests for language span detection and Viterbi decoding, using synthetic languages."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.llm import viterbi
from cartloom.llm.language import train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_random_text,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORDS = {
    "north": make_vocabulary(1, letters="aeiklmnst"),
    "south": make_vocabulary(2, letters="aeobdgrué"),
    "east": make_vocabulary(3, letters="абвгдежзи"),
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, make_random_text(rng, 50, words[::2]))
        for lang, words in list(WORDS.items()) * 20
    ]
    rows += [(None, "unlabelled"), ("north", None), ("wordless", "123"), rows[0]]
    return train_language_model(make_labelled_df(spark, rows))


def predict_languages(spark, model, texts):
    docs = corpus(spark, enumerate(texts))
    return [
        pred
        for _, pred in collect_sorted_rows(
            docs.select("doc_id", model.identify(F.col("text")))
        )
    ]


@pytest.mark.parametrize("penalty, stretch", [(0, 4), (5, 3), (5, 64), (60, 2)])
def test_decoded_path_score_matches_reference_viterbi(monkeypatch, penalty, stretch):
    monkeypatch.setattr(viterbi, "STRETCH_WORDS", stretch)
    scores = np.random.default_rng(1).integers(-6, 1, (3, 400)).astype(np.int32)
    bounds = np.array([0, 0, 1, 2, 64, 64, 130, 400, 400])
    labels = viterbi.decode_labels(scores, bounds, penalty)
    for start, end in pairwise(bounds):
        best_scores, path = np.zeros(3), labels[start:end]
        for word_idx in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, word_idx]
            )
        path_score = scores[
            path, np.arange(start, end)
        ].sum() - penalty * np.count_nonzero(np.diff(path))
        assert path_score == best_scores.max()


def test_identifies_language_of_unseen_words(spark, model):
    rng = random.Random(2)
    languages = list(WORDS) * 30
    texts = [make_random_text(rng, 6, WORDS[lang][1::2]).upper() for lang in languages]
    predictions = predict_languages(spark, model, texts)
    assert (
        model.languages == sorted(WORDS)
        and [pred.lang for pred in predictions] == languages
    )
    assert all(0.6 < pred.score <= 1 for pred in predictions)


def test_spans_split_on_foreign_sentences_and_scripts_but_not_single_words(
    spark, model
):
    rng = random.Random(3)
    north = make_random_text(rng, 30, WORDS["north"])
    south = make_random_text(rng, 12, WORDS["south"])
    texts = [f"{north}. 🙂 {south}. {north}", f"{north} {WORDS['south'][-1]} {north}"]
    texts += [f"{north} где {north}", f"{north} {f'{south} ' * 3000}"]
    sentence_pred, word_pred, script_pred, long_text_pred = predict_languages(
        spark, model, texts
    )
    segments = [
        (texts[0][span.start : span.end], span.lang) for span in sentence_pred.spans
    ]
    assert segments == [(north, "north"), (south, "south"), (north, "north")]
    assert (
        sentence_pred.lang == "north"
        and sentence_pred.score < word_pred.score
        and len(word_pred.spans) == 1
    )
    assert [span.lang for span in script_pred.spans] == ["north", "east", "north"]
    assert long_text_pred.lang == "south"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "́", "漢字"]
    for text, pred in zip(texts, predict_languages(spark, model, texts), strict=True):
        if any(map(str.isalpha, text or "")):
            assert pred.lang in WORDS and 0 <= pred.score <= 1
        else:
            assert pred == ("und", 0, [])
    assert predict_languages(spark, model, []) == []


def test_empty_model_returns_undetermined(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, ["text", None]) == [("und", 0, [])] * 2
