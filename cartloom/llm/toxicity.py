"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors (Rendle, 2010). This captures interactions that a linear model cannot,
such as an insult and a group mention that are toxic together but harmless separately.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.execution import materialize
from cartloom.llm.alphabet import UnicodeTables, build_unicode_tables
from cartloom.llm.arrays import GOLDEN_RATIO, to_binary_array, offsets_to_parent_indices
from cartloom.llm.blocks import TextBlock, map_texts, iter_text_blocks
from cartloom.llm.training import sample_labelled_docs, prior_logit, sigmoid

STEM_LENGTHS = (3, 4, 5, 6)
# Frequency thresholds for a word or stem: (minimum count in a text, minimum fraction of its words).
TERM_FREQUENCY_LEVELS = ((1, 0), (1, 1 / 256), (2, 1 / 1024), (2, 1 / 256))
TERM_BITS, LEVEL_BITS, SIEVE_BITS = 40, 2, 18
COUNTING_BLOCK_BYTES = 1 << 21
RIDGE = 0.01
MAX_STEP = 3.0
REVISITED_TERMS = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    Training uses at most ``sample_per_class`` documents per class, so scores reflect the class
    balance of that sample. The features are the top ``max_terms`` terms whose G statistic against
    the label is at least ``min_evidence``, plus the ``frequent_terms`` most common terms, which may
    matter only in interactions. A training row has one bit per feature. A term gets a linear weight
    if it reduces the deviance by at least ``min_weight_evidence``, and keeps its latent vector of
    size ``rank`` if the norm of its loss gradient exceeds ``factor_penalty``.
    """

    sample_per_class: int = 15_000
    max_terms: int = 2048
    min_evidence: float = 7.9
    frequent_terms: int = 256
    rank: int = 8
    steps: int = 1500
    batch_rows: int = 128
    weight_rate: float = 0.5
    factor_rate: float = 0.05
    min_weight_evidence: float = 6.0
    factor_penalty: float = 1e-3
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Model parameters: sorted term hashes, a weight and latent vector per term, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based on all of its distinct terms.

        Null texts, empty texts and texts with no known terms are scored from the bias alone.
        """
        unicode_tables = build_unicode_tables()

        def score_block(block: TextBlock) -> pa.Array:
            features = _build_presence_matrix(block, unicode_tables, self.terms).astype(
                np.float32
            )
            logits, _ = _forward(features, self.weights, self.factors)
            return pa.array(sigmoid(logits.astype(np.float64) + self.bias))

        return map_texts(text, score_block, "double")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Terms are the lowercased words of the full text and their three- to six-letter prefixes (so
    inflections share features), each at several frequency levels. Null ids and labels are dropped,
    rows are deduplicated, and other columns are ignored. With no labelled documents, every text
    scores 0.5; with only one class, every text scores the smoothed fraction of toxic documents.
    """
    unicode_tables = build_unicode_tables()
    sample = materialize(
        sample_labelled_docs(docs, labels, settings.sample_per_class, settings.seed)
    )
    terms = _select_terms(sample, unicode_tables, settings)

    def pack_features(block: TextBlock) -> pa.Array:
        bits = np.packbits(_build_presence_matrix(block, unicode_tables, terms), axis=1)
        return to_binary_array(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1])

    bits = map_texts(F.col("text"), pack_features, "binary").alias("bits")
    rows = sample.select("draw", "label", bits).toArrow().sort_by("draw")
    packed_features = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8)
    packed_features = packed_features.reshape(len(rows), -(-len(terms) // 8))
    return _fit(
        terms, packed_features, rows["label"].to_numpy().astype(np.float32), settings
    )


def _extract_terms(
    block: TextBlock,
    unicode_tables: UnicodeTables,
    vocabulary: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct term in each text.

    A term is a word or stem plus a frequency level it reaches, stored in the low bits of the hash.
    If given, ``vocabulary`` prefilters terms by hash prefix, so false positives are possible.
    """
    words = unicode_tables.words(block.decoded())
    text_idx = offsets_to_parent_indices(words.bounds)
    lengths = words.ends - words.starts
    prefilter = np.full(1 << SIEVE_BITS, vocabulary is None)
    if vocabulary is not None:
        prefilter[vocabulary >> TERM_BITS - SIEVE_BITS] = True

    def pack_text_term_pairs(hashes: np.ndarray, min_length: int) -> np.ndarray:
        is_candidate = prefilter.take((hashes >> 64 - SIEVE_BITS).view(np.int64))
        word_idx = np.flatnonzero(is_candidate & (lengths >= min_length))
        terms = (hashes[word_idx] >> 64 - TERM_BITS + LEVEL_BITS << LEVEL_BITS).view(
            np.int64
        )
        return text_idx[word_idx] << TERM_BITS | terms

    pairs, stem_hashes = [pack_text_term_pairs(words.hashes(), 1)], np.zeros(
        len(lengths), np.uint64
    )
    for length in range(1, max(STEM_LENGTHS) + 1):
        stem_hashes += words.units.take(words.starts + length - 1, mode="clip")
        stem_hashes *= GOLDEN_RATIO
        if length in STEM_LENGTHS:
            pairs.append(pack_text_term_pairs(stem_hashes, length))

    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    frequencies = counts / np.diff(words.bounds)[pairs >> TERM_BITS]
    pairs_by_level = (
        pairs[(counts >= min_count) & (frequencies >= min_frequency)] | level
        for level, (min_count, min_frequency) in enumerate(TERM_FREQUENCY_LEVELS)
    )
    pairs = np.sort(np.concatenate(list(pairs_by_level)))
    return pairs >> TERM_BITS, pairs & (1 << TERM_BITS) - 1


def _build_presence_matrix(
    block: TextBlock, unicode_tables: UnicodeTables, terms: np.ndarray
) -> np.ndarray:
    """Build a boolean document-term matrix for a block. ``terms`` must be sorted."""
    text_idx, hashes = _extract_terms(block, unicode_tables, terms)
    term_idx = np.searchsorted(terms, hashes)
    in_vocabulary = np.append(terms, -1)[term_idx] == hashes
    presence = np.zeros((len(block.bounds) - 1, len(terms)), bool)
    presence[text_idx[in_vocabulary], term_idx[in_vocabulary]] = True
    return presence


def _select_terms(
    sample: DataFrame, unicode_tables: UnicodeTables, settings: ToxicitySettings
) -> np.ndarray:
    n_rows, n_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_rows:
        return np.zeros(0, np.int64)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], COUNTING_BLOCK_BYTES):
                text_idx, hashes = _extract_terms(block, unicode_tables)
                terms, n = np.unique(hashes, return_counts=True)
                toxic_hashes = hashes[batch["label"][rows].to_numpy()[text_idx] == 1]
                toxic = np.bincount(
                    np.searchsorted(terms, np.sort(toxic_hashes)), minlength=len(terms)
                )
                yield pa.record_batch({"term": terms, "n": n, "toxic": toxic})

    counts = materialize(
        sample.mapInArrow(count_terms, "term long, n long, toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(F.col("n") > 1)
    )
    n, toxic = F.col("n"), F.col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic, n)
        + _log_likelihood(n_toxic - toxic, n_rows - n)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_rows))
    )
    significant = counts.filter(g_statistic >= settings.min_evidence).orderBy(
        g_statistic.desc(), "term"
    )
    frequent = counts.orderBy(n.desc(), "term")
    selected = significant.limit(settings.max_terms).union(
        frequent.limit(settings.frequent_terms)
    )
    return np.unique(selected.toArrow()["term"].to_numpy())


def _log_likelihood(successes: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n`` trials at the maximum-likelihood rate."""
    return sum(
        F.when(k > 0, k * F.log(F.try_divide(k, n))).otherwise(0)
        for k in (successes, n - successes)
    )


def _forward(
    features: np.ndarray, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits without the bias, and each row's sum of latent vectors.

    All pairwise interactions are computed from a single squared sum.
    """
    factor_sums = features @ factors
    adjusted_weights = weights - 0.5 * (factors**2).sum(axis=1)
    return features @ adjusted_weights + 0.5 * (factor_sums**2).sum(axis=1), factor_sums


def _fit(
    terms: np.ndarray,
    packed_features: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Minimize the logistic loss with mini-batch AdaGrad, warm-started from sparse linear weights.

    Unselected weights stay at zero, and a group lasso penalty shrinks uninformative vectors to
    zero, so the many harmless terms in a long text do not affect its score.
    """
    rng = np.random.default_rng(settings.seed)
    factors = rng.normal(0, 0.01, (len(terms), settings.rank)).astype(np.float32)
    weights, bias = _fit_sparse_weights(packed_features, len(terms), labels, settings)
    has_weight = weights != 0
    weight_grad_sq_sum, factor_grad_sq_sum = np.full((2, len(terms)), 1e-2, np.float32)
    for step in range(settings.steps if len(terms) else 0):
        batch = rng.integers(len(labels), size=settings.batch_rows)
        features = np.unpackbits(
            packed_features[batch], axis=1, count=len(terms)
        ).astype(np.float32)
        logits, factor_sums = _forward(features, weights, factors)
        errors = (sigmoid(logits + bias) - labels[batch]) / len(batch)
        weight_grads = errors @ features
        factor_grads = (
            features.T @ (errors[:, None] * factor_sums)
            - weight_grads[:, None] * factors
        )

        weight_grad_sq_sum += weight_grads**2
        factor_grad_sq_sum += (factor_grads**2).sum(axis=1)
        factor_step_sizes = settings.factor_rate / np.sqrt(factor_grad_sq_sum)[:, None]
        weights -= (
            settings.weight_rate
            / np.sqrt(weight_grad_sq_sum)
            * weight_grads
            * has_weight
        )
        factors -= factor_step_sizes * factor_grads
        bias -= float(errors.sum())

        # Warm up the penalty, because a zeroed vector contributes no gradient to other vectors.
        penalty = settings.factor_penalty * min(1, 4 * step / settings.steps) ** 2
        norms = np.maximum(np.linalg.norm(factors, axis=1, keepdims=True), 1e-12)
        factors *= np.maximum(1 - factor_step_sizes * penalty / norms, 0)
    is_active = has_weight | factors.any(axis=1)
    return ToxicityModel(terms[is_active], weights[is_active], factors[is_active], bias)


def _fit_sparse_weights(
    packed_features: np.ndarray,
    n_terms: int,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the linear weights and bias by greedy coordinate descent.

    The term that reduces the loss most is always updated next, so its effect is not attributed to
    rare terms that merely co-occur with it.
    """
    weights = np.zeros(n_terms, np.float32)
    bias = prior_logit(labels)
    rows_by_term = [
        np.flatnonzero(packed_features[:, term >> 3] & 128 >> (term & 7))
        for term in range(n_terms)
    ]
    logits = np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray | slice, coefficient: float
    ) -> tuple[float, float]:
        """Return the step for a coefficient shared by these rows, and its deviance reduction."""
        row_logits = logits[rows]
        probs = sigmoid(row_logits)
        gradient = (labels[rows] - probs).sum() - RIDGE * coefficient
        step = np.clip(gradient / (probs @ (1 - probs) + RIDGE), -MAX_STEP, MAX_STEP)
        softplus_delta = (
            np.logaddexp(0, row_logits + step) - np.logaddexp(0, row_logits)
        ).sum()
        return float(step), 2 * float(step * labels[rows].sum() - softplus_delta)

    # Lazy greedy selection: gains mostly fall as the fit improves, so only recompute the top one.
    heap = [(-np.inf, term) for term in range(n_terms)]
    selected = []
    while heap:
        _, term = heapq.heappop(heap)
        _, gain = newton_step(rows_by_term[term], 0)
        if gain < settings.min_weight_evidence:
            continue
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, term))
            continue
        selected.append(term)
        for coordinate in [term] * 3 + selected[-REVISITED_TERMS:]:
            step, _ = newton_step(rows_by_term[coordinate], weights[coordinate])
            weights[coordinate] += step
            logits[rows_by_term[coordinate]] += step
        step, _ = newton_step(slice(None), bias)
        bias += step
        logits += step
    return weights, bias
