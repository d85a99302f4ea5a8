"""Span-level language identification for mixed-language texts.

Each word's candidate languages are restricted to those that use its script, then scored by its
character n-grams. Viterbi decoding with a switch penalty converts the scores into spans, so an
isolated foreign word does not trigger a language switch but a foreign sentence does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.alphabet import N_SCRIPTS, UnicodeTables, build_unicode_tables
from cartloom.llm.arrays import (
    to_list_array,
    sum_lists,
    offsets_to_parent_indices,
    to_struct_array,
)
from cartloom.llm.blocks import TextBlock, WordSpans, map_texts, iter_text_blocks
from cartloom.llm.subwords import extract_subwords
from cartloom.llm.viterbi import decode_labels

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256
BLOCK_BYTES = 1 << 21
MIN_SCRIPT_SHARE = 0.02
BACKGROUND_SHARE = 0.01
# In nats: the language switch penalty, and the cap on one word's evidence against a candidate.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 6.0
POINTS_PER_NAT = 64
SPAN_TYPE = "struct<start: long, end: long, lang: string>"
RESULT_TYPE = f"struct<lang: string, score: double, spans: array<{SPAN_TYPE}>>"


class LanguageModel(NamedTuple):
    """Per-language feature log probabilities and script usage."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def identify(self, text: Column, switch_penalty: float = SWITCH_PENALTY) -> Column:
        """Return a struct with the primary ``lang``, its ``score`` and the full text's ``spans``.

        Each span covers a single-language run from its first to its last letter, in zero-based
        character offsets. The primary language has the most letters, with ties broken by name. The
        score is its per-word probability averaged over all letters, so mixed or ambiguous texts
        score low. A null text, a text without letters or an empty model returns 'und', a score of
        0 and no spans.
        """
        unicode_tables = build_unicode_tables()
        penalty = round(switch_penalty * POINTS_PER_NAT)
        block_bytes = BLOCK_BYTES * 4 // max(len(self.languages), 4)
        return map_texts(
            text,
            lambda block: _identify_block_languages(
                self, unicode_tables, block, penalty
            ),
            RESULT_TYPE,
            block_bytes,
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from n-gram and script counts over the full ``text`` of rows with a ``lang``.

    Duplicate rows are each counted, ids and other columns are ignored, and languages with no words
    are omitted. The model has a fixed size per language. Raises ``ValueError`` if there are more
    than 256 languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    lang_rows = (
        docs.select(F.col("lang").cast("string"))
        .dropna()
        .distinct()
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    languages = sorted(name for (name,) in lang_rows)

    counts = _count_features(labelled, languages)
    has_data = counts.any(axis=1)
    ngram_counts = counts[has_data, :N_FEATURES]
    script_counts = counts[has_data, N_FEATURES:]
    freqs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    # Smooth with a background distribution so globally rare features do not favour any language.
    background = (freqs.sum(axis=0) + 1 / N_FEATURES) / (len(freqs) + 1)
    return LanguageModel(
        [language for language, has_words in zip(languages, has_data) if has_words],
        np.log((1 - BACKGROUND_SHARE) * freqs + BACKGROUND_SHARE * background).astype(
            np.float32
        ),
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def _count_features(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """Return one row per language: feature counts followed by word counts per script."""
    unicode_tables = build_unicode_tables()
    lang_to_id = {name: i for i, name in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(N_FEATURES + N_SCRIPTS))
        for batch in batches:
            lang_ids = np.array(
                [lang_to_id[name] for name in batch["lang"].to_pylist()]
            )
            for lang_id in np.unique(lang_ids).tolist():
                for _, block in iter_text_blocks(
                    batch["text"].filter(lang_ids == lang_id), BLOCK_BYTES
                ):
                    totals[lang_id] += _count_block(unicode_tables, block)
        for lang_id, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": lang_id * len(total) + nonzero,
                    "n": total[nonzero].astype(np.int64),
                }
            )

    partial_counts = labelled.mapInArrow(count_partition, "cell long, n long")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), N_FEATURES + N_SCRIPTS))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts


def _count_block(unicode_tables: UnicodeTables, block: TextBlock) -> np.ndarray:
    words = unicode_tables.words(block.decoded())
    word_ids, features, offsets = extract_subwords(words, NGRAM_SIZES, FEATURE_BITS)
    weights = np.repeat(np.bincount(word_ids), np.diff(offsets))
    script_counts = np.bincount(
        _get_word_scripts(unicode_tables, words), minlength=N_SCRIPTS
    )
    return np.concatenate([np.bincount(features, weights, N_FEATURES), script_counts])


def _get_word_scripts(unicode_tables: UnicodeTables, words: WordSpans) -> np.ndarray:
    return unicode_tables.script.take(words.units[words.starts])


def _score_words(
    model: LanguageModel, unicode_tables: UnicodeTables, words: WordSpans, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's quantized score per word and its probability given that word alone."""
    word_ids, features, offsets = extract_subwords(words, NGRAM_SIZES, FEATURE_BITS)
    scripts = np.zeros(len(offsets) - 1, np.uint8)
    scripts[word_ids] = _get_word_scripts(unicode_tables, words)
    # If no language is known to use a script, all languages remain candidates.
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0)).take(
        scripts, axis=1
    )

    log_probs = np.full(is_candidate.shape, -np.inf, np.float32)
    for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
        # Average over n-gram sizes, since each size covers the same letters.
        lang_log_probs = sum_lists(
            model.log_probabilities[lang_id].take(features), offsets
        ) / len(NGRAM_SIZES)
        np.copyto(log_probs[lang_id], lang_log_probs, where=is_candidate[lang_id])
    log_probs -= log_probs.max(axis=0)
    odds = np.exp(log_probs)
    scores = np.rint(np.maximum(log_probs, -MAX_WORD_EVIDENCE) * POINTS_PER_NAT).astype(
        np.int32
    )
    scores[~is_candidate] = -2 * penalty - 1
    return scores.take(word_ids, axis=1), (odds / odds.sum(axis=0)).take(
        word_ids, axis=1
    )


def _identify_block_languages(
    model: LanguageModel, unicode_tables: UnicodeTables, block: TextBlock, penalty: int
) -> pa.Array:
    code_points = block.decoded()
    n_texts = len(code_points.bounds) - 1
    n_languages = len(model.languages)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    has_letter = sum_lists(
        unicode_tables.is_letter.take(code_points.units), code_points.bounds
    )
    is_identifiable = has_letter & (n_languages > 0)
    if not is_identifiable.all():
        code_points = TextBlock(
            code_points.units
            * is_identifiable[offsets_to_parent_indices(code_points.bounds)],
            code_points.bounds,
        )
    words = unicode_tables.words(code_points)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_lengths = words.ends - words.starts

    primary_langs = np.full(n_texts, n_languages)
    scores = np.zeros(n_texts)
    labels = np.zeros(0, np.int64)
    if is_identifiable.any():
        word_scores, probabilities = _score_words(model, unicode_tables, words, penalty)
        labels = decode_labels(word_scores, words.bounds, penalty)
        letter_counts = np.bincount(
            text_indices * n_languages + labels, word_lengths, n_texts * n_languages
        )
        letter_counts = letter_counts.reshape(n_texts, n_languages)
        primary_langs[is_identifiable] = letter_counts.argmax(axis=1)[is_identifiable]
        weighted_probs = (
            word_lengths
            * probabilities[primary_langs[text_indices], np.arange(len(text_indices))]
        )
        scores = np.minimum(
            sum_lists(weighted_probs, words.bounds)
            / np.maximum(letter_counts.sum(axis=1), 1),
            1,
        )

    is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
    is_boundary[words.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    spans = to_struct_array(
        start=words.starts[first_words],
        end=words.ends[last_words],
        lang=lang_names.take(labels[first_words]),
    )
    spans = to_list_array(spans, np.searchsorted(first_words, words.bounds))
    return to_struct_array(
        lang=lang_names.take(primary_langs), score=scores, spans=spans
    )
