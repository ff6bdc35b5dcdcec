"""Document quality filtering with heuristic rules and a trained classifier, in Arrow batches."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cartlake.llm.batches import Words, apply_text_udf, to_struct_array
from cartlake.llm.classifier import Classifier

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_VERDICT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "probability": "double",
}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def evaluate_quality(
    docs: DataFrame, classifier: Classifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add each text's quality metrics and verdict, replacing columns of the same names.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated 8-gram. ``base_failed`` flags texts with too few words or too
    many repeated ones. A document is ``kept`` if it passes these rules and the classifier's
    ``probability`` is high enough; all thresholds are inclusive.

    Texts of any length are evaluated in full. A null or empty text has zero counts and fails. All
    rows, including duplicates, and all other columns are preserved. Empty input gives empty output.
    """
    verdict = _compute_verdict(classifier, thresholds)
    return docs.withColumns({name: verdict[name] for name in _VERDICT_FIELDS})


def filter_by_quality(
    docs: DataFrame, classifier: Classifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, unchanged."""
    return docs.where(_compute_verdict(classifier, thresholds)["kept"])


def _compute_verdict(classifier: Classifier, thresholds: Thresholds) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_repeated = _count_repeated_words(words)
        probability = classifier.probabilities(words)
        is_repetitive = 100 * n_repeated > thresholds.max_repeat_percent * words.counts
        failed = (words.counts < thresholds.min_words) | is_repetitive
        symbol_counts = pc.count_substring_regex(words.distinct, SYMBOLS)
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.sum_by_text(pc.utf8_length(words.distinct).to_numpy()),
            n_symbols=words.sum_by_text(symbol_counts.to_numpy()),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeated,
            base_failed=failed,
            kept=~failed & (probability >= thresholds.min_probability),
            probability=probability,
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _VERDICT_FIELDS.items()
    )
    return apply_text_udf(evaluate_batch, schema)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.listed(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    is_duplicate = pd.Index(
        lines.owners * len(lines.distinct) + lines.codes
    ).duplicated()
    return np.bincount(
        lines.owners[is_duplicate & has_word[lines.codes]], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated 8-grams in each text exactly, using prefix doubling.

    Each distinct 2-, 4- and 8-gram gets a code derived from the codes of its two halves. A word's
    code includes its text index, so an n-gram that crosses a text boundary is always unique.
    """
    codes = pd.factorize(words.owners * len(words.distinct) + words.codes)[0]
    width = 1
    while width < REPEAT_WINDOW:
        codes = pd.factorize(codes[:-width] * len(codes) + codes[width:])[0]
        width *= 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
