"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, xxhash64

from cartlake.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    apply_text_udf,
    mix64,
    parent_indices,
)
from cartlake.llm.columns import text_or_empty
from cartlake.sources.scratch import materialize

NUM_FEATURES = 1 << 18
MAX_CHAR_NGRAM = 3

MAX_EXAMPLES = 10_000
EXAMPLES_PER_SHARD = 2_000
CALIBRATION_FOLDS = 5
STEPS_PER_SHARD = 20_000
LEARNING_RATE = 1.0


@dataclass(frozen=True)
class Classifier:
    """Linear model over hashed n-gram counts, normalised by each text's word count."""

    weights: np.ndarray
    bias: float

    def margins(self, words: Words) -> np.ndarray:
        """Return the log-odds for each text."""
        ngrams = _Grams.of(words)
        word_scores = np.bincount(
            ngrams.words, self.weights[ngrams.features], len(words.distinct)
        )
        bigram_scores = np.bincount(
            ngrams.pair_texts, self.weights[ngrams.pairs], len(words.counts)
        )
        return self.bias + (
            words.sum_by_text(word_scores) + bigram_scores
        ) / np.maximum(words.counts, 1)

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _sigmoid(self.margins(words))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> Classifier:
    """Fit a classifier to the 0/1 column ``label_col`` using at most ``max_examples`` documents.

    Labelled documents are sampled by id hash. Shards are trained in parallel with stochastic
    gradient descent and their weights averaged. A fifth is held out for Platt scaling. Null labels
    and ids are ignored, conflicting labels resolve to the lowest, and duplicate ids use the first
    text in sort order. With no examples, every probability is 0.5.
    """
    examples = materialize(
        _sample_examples(docs, labels, label_col, max_examples), "examples"
    )
    is_holdout = pmod(xxhash64("doc_id", lit("fold")), CALIBRATION_FOLDS) == 0
    training = examples.filter(~is_holdout)
    n_shards = math.ceil(training.count() / EXAMPLES_PER_SHARD)
    if not n_shards:
        return Classifier(np.zeros(NUM_FEATURES), 0.0)

    training = training.withColumn("shard", pmod(F.hash("doc_id"), n_shards))
    sharded = training.repartitionById(n_shards, "shard")
    models = sharded.groupBy("shard").applyInArrow(
        _fit_shard, "shard int, weights binary"
    )
    weights = np.mean(
        [np.frombuffer(model.weights) for model in sorted(models.collect())], axis=0
    )
    uncalibrated = Classifier(weights[:NUM_FEATURES], weights[NUM_FEATURES])

    margin = apply_text_udf(
        lambda texts: pa.array(uncalibrated.margins(Words.of(texts))), "double"
    )
    holdout = sorted(examples.filter(is_holdout).select(margin, "label").collect())
    slope, intercept = fit_platt_scaling(*np.array(holdout, float).reshape(-1, 2).T)
    return Classifier(
        slope * uncalibrated.weights, slope * uncalibrated.bias + intercept
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds (Platt, 1999).

    Calibration requires both classes; if either is missing, return the identity transform.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    if not (positives and negatives):
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


@dataclass(frozen=True)
class _Grams:
    """Hashed unigrams and character n-grams per distinct word, and word bigrams per text."""

    words: np.ndarray
    features: np.ndarray
    pair_texts: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Grams":
        hashes = words.hashes()
        padded = "".join(
            f" {word} " for word in words.distinct.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        char_to_word = parent_indices(pc.utf8_length(words.distinct).to_numpy() + 2)
        word_indices = [np.arange(len(hashes))]
        ngrams = [hashes]
        rolling_hash = np.zeros_like(code_points)
        for offset in range(MAX_CHAR_NGRAM):
            last_chars = code_points[offset:]
            rolling_hash = (rolling_hash[: len(last_chars)] + last_chars) * GOLDEN_GAMMA
            is_within_word = char_to_word[: len(last_chars)] == char_to_word[offset:]
            word_indices.append(char_to_word[offset:][is_within_word])
            ngrams.append(rolling_hash[is_within_word])

        is_bigram = words.owners[1:] == words.owners[:-1]
        first = hashes[words.codes[:-1][is_bigram]]
        second = hashes[words.codes[1:][is_bigram]]
        # All repeated-word bigrams share one feature, so the model can learn to detect repetition.
        bigrams = np.where(first == second, GOLDEN_GAMMA, first * GOLDEN_GAMMA + second)
        features = np.concatenate(
            [_hash_features(ngram_hashes) for ngram_hashes in ngrams]
        )
        return cls(
            np.concatenate(word_indices),
            features,
            words.owners[1:][is_bigram],
            _hash_features(bigrams),
        )


def _hash_features(ngram_hashes: np.ndarray) -> np.ndarray:
    return (mix64(ngram_hashes) & np.uint64(NUM_FEATURES - 1)).view(np.int64)


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.min(col(label_col).cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _to_sparse_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and values, with a constant 1 appended for the bias."""
    words = Words.of(pa.array([text]))
    ngrams = _Grams.of(words)
    word_freqs = np.bincount(words.codes, minlength=len(words.distinct))[ngrams.words]
    features, inverse = np.unique(
        np.append(ngrams.features, ngrams.pairs), return_inverse=True
    )
    counts = np.bincount(inverse, np.append(word_freqs, np.ones(len(ngrams.pairs))))
    values = counts / max(words.counts[0], 1)
    return np.append(features, NUM_FEATURES), np.append(values, 1).astype(np.float32)


def _fit_shard(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("doc_id")
    vectors = [_to_sparse_vector(text.as_py()) for text in examples["text"]]
    labels = examples["label"].to_pylist()
    weights = np.zeros(NUM_FEATURES + 1)
    order = np.random.default_rng(0).permutation(STEPS_PER_SHARD) % len(labels)
    for step, example_index in enumerate(order):
        features, values = vectors[example_index]
        error = _sigmoid(weights[features] @ values) - labels[example_index]
        # A very long word yields large feature values, so scale the step to keep updates stable.
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS_PER_SHARD)
            / max(1.0, values @ values / 10)
        )
        weights[features] -= step_size * error * values
    return pa.table({"shard": examples["shard"][:1], "weights": [weights.tobytes()]})
