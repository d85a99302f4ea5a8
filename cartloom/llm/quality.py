"""Quality scoring with supervised subword embeddings.

Every word and character n-gram is hashed to a learned embedding. A document is represented by its
mean embedding, which a softmax layer classifies as high or low quality (Joulin et al., 2017). Case
and punctuation are preserved because they help identify low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.arrays import (
    to_list_array,
    sum_lists,
    offsets_to_parent_indices,
    to_struct_array,
)
from cartloom.llm.blocks import TextBlock, map_texts
from cartloom.llm.subwords import Subwords, extract_subwords
from cartloom.llm.training import sample_labelled_docs, prior_logit

SCORING_BLOCK_BYTES = 1 << 21
REPEATED_WORD_FEATURE = 0


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality model.

    The training sample is capped at ``sample_per_class`` documents per class and ``sample_bytes``
    of untruncated text, so scores reflect the class balance of that sample. Training runs for
    ``epochs`` epochs, or more if needed to reach ``min_steps`` single-document steps.
    """

    sample_per_class: int = 3000
    sample_bytes: int = 1 << 25
    gram_sizes: tuple[int, ...] = (3, 4)
    feature_bits: int = 18
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 8000
    learning_rate: float = 1.0
    seed: int = 0


class QualityModel(NamedTuple):
    """Hashed feature embeddings and a softmax layer over low (0) and high (1) quality."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    settings: QualitySettings

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, averaging over all its words.

        Null, empty and blank texts have a zero embedding, so their score depends only on the bias.
        """
        # Averaging and the output layer commute, so tasks need only each feature's two logits.
        feature_logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        bias, settings = self.bias, self.settings

        def score_block(block: TextBlock) -> pa.Array:
            subwords, word_offsets = _extract_features(block, settings)

            def sum_per_text(word_values: np.ndarray) -> np.ndarray:
                return sum_lists(
                    word_values.astype(np.float64)[subwords.codes], word_offsets
                )

            subword_logits = (row.take(subwords.features) for row in feature_logits)
            word_logits = [sum_lists(row, subwords.bounds) for row in subword_logits]
            n_features = np.maximum(sum_per_text(np.diff(subwords.bounds)), 1)
            logits = (
                np.column_stack([sum_per_text(row) / n_features for row in word_logits])
                + bias
            )
            return pa.array(_softmax(logits)[:, 1])

        return map_texts(text, score_block, "double", SCORING_BLOCK_BYTES)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null ids and labels are dropped, duplicate rows count once, and other columns are ignored.
    With no labelled documents every text scores 0.5; with a single class, every text scores the
    smoothed positive rate.
    """

    def featurize_block(block: TextBlock) -> pa.Array:
        subwords, word_offsets = _extract_features(block, settings)
        text_indices, features, counts = subwords.count_by(
            offsets_to_parent_indices(word_offsets), settings.feature_bits
        )
        offsets = np.searchsorted(text_indices, np.arange(len(block.bounds)))
        freqs = (counts / sum_lists(counts, offsets)[text_indices]).astype(np.float32)
        return to_struct_array(
            features=to_list_array(features, offsets),
            shares=to_list_array(freqs, offsets),
        )

    sample = sample_labelled_docs(
        docs, labels, settings.sample_per_class, settings.seed
    )
    bag = map_texts(
        F.col("text"),
        featurize_block,
        "struct<features: array<int>, shares: array<float>>",
    )
    examples = _limit_to_byte_budget(sample, settings.sample_bytes).select(
        "draw", "label", bag.alias("bag")
    )
    return _fit(examples.select("draw", "label", "bag.*").toArrow(), settings)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= min_score)


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Take documents in ``draw`` order up to ``max_bytes``, skipping any that exceed it alone."""
    sample = materialize(sample.filter(F.octet_length("text") <= max_bytes))
    sizes = (
        sample.select("draw", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    n_within_budget = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_bytes, "right"
    )
    if n_within_budget == len(sizes):
        return sample
    return sample.filter(F.col("draw") < sizes["draw"][n_within_budget].as_py())


def _extract_features(
    block: TextBlock, settings: QualitySettings
) -> tuple[Subwords, np.ndarray]:
    """Return the subwords of a block's whitespace-separated words and each text's word offset.

    Averaging does not capture repetition, so a word that repeats the previous word is replaced
    with a reserved token.
    """
    code_points = block.decoded()
    words = code_points.words(code_points.units > ord(" "))
    codes, features, offsets = extract_subwords(
        words, settings.gram_sizes, settings.feature_bits
    )
    is_repeat = np.zeros(len(codes) + 1, bool)
    is_repeat[1:-1] = codes[1:] == codes[:-1]
    is_repeat[words.bounds] = False
    codes[is_repeat[:-1]] = len(offsets) - 1
    features = np.append(features, np.int32(REPEATED_WORD_FEATURE))
    return Subwords(codes, features, np.append(offsets, len(features))), words.bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit(examples: pa.Table, settings: QualitySettings) -> QualityModel:
    """Minimize cross-entropy with SGD, one document per step, with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    labels = examples["label"].to_numpy()
    draw_order = np.argsort(examples["draw"].to_numpy())
    embeddings = np.zeros((1 << settings.feature_bits, settings.dimensions), np.float32)
    output = rng.normal(0, 1, (settings.dimensions, 2)).astype(np.float32)
    bias = np.array([0, prior_logit(labels)], np.float32)
    if len(np.unique(labels)) < 2:
        return QualityModel(embeddings, output, bias, settings)

    bags = [
        (features.values.to_numpy(), freqs.values.to_numpy())
        for features, freqs in zip(examples["features"], examples["shares"])
    ]
    n_epochs = max(settings.epochs, -(-settings.min_steps // len(bags)))
    training_order = np.concatenate(
        [rng.permutation(draw_order) for _ in range(n_epochs)]
    )
    for step, row in enumerate(training_order.tolist()):
        features, freqs = bags[row]
        vectors = embeddings.take(features, axis=0)
        pooled = freqs @ vectors
        grad = _softmax(pooled @ output + bias)
        grad[labels[row]] -= 1
        grad *= settings.learning_rate * (1 - step / len(training_order))
        # Limit how far one step moves the logits; texts with very few features would overshoot.
        damping = (
            1 + float(freqs @ freqs) * float((output**2).sum()) + float(pooled @ pooled)
        )
        grad /= max(1, damping / 8)
        embeddings[features] = vectors - np.outer(freqs, output @ grad)
        output -= np.outer(pooled, grad)
        bias -= 0.1 * grad
    return QualityModel(embeddings, output, bias, settings)
