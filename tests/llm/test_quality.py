"""Tests for quality metrics against brute force, and for the classifier on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartlake.llm import queries
from cartlake.llm.classifier import (
    NUM_FEATURES,
    Classifier,
    fit_classifier,
    fit_platt_scaling,
)
from cartlake.llm.quality import evaluate_quality, filter_by_quality
from cartlake.llm.tables import read_corpus_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_docs_df,
    random_prose,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
NEUTRAL_CLASSIFIER = Classifier(np.zeros(NUM_FEATURES), 0.0)


def reference_measures(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + i
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force_including_edge_case_and_long_texts(spark):
    parts = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "\n",
        "é#\x0b",
        "\xa0",
        "\r",
        "\x1c",
        "<\U0001f600> ",
    ]
    texts = [*random_texts(7, parts, 3000, longest=40), random_prose(1, 200_000) * 2]
    rows = [*enumerate(texts, 1000), *EDGE_CASE_ROWS]
    scored_df = evaluate_quality(
        with_conflicting_columns(make_docs_df(spark, rows)), NEUTRAL_CLASSIFIER
    )
    expected = [(doc_id, *reference_measures(text or "")) for doc_id, text in rows]
    assert_rows_equal(scored_df.select("doc_id", *MEASURES), expected)


def test_thresholds_are_inclusive(spark):
    def make_text(n_words: int, n_repeated: int = 0) -> str:
        return " ".join(map(str, [*range(n_words - n_repeated), *range(n_repeated)]))

    rows = [
        (1, make_text(19)),
        (2, make_text(20)),
        (3, make_text(100, 15)),
        (4, make_text(99, 15)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    assert_rows_equal(
        filter_by_quality(docs_df, NEUTRAL_CLASSIFIER),
        collect_rows(docs_df.where("doc_id IN (2, 3)")),
    )
    assert filter_by_quality(
        docs_df, Classifier(NEUTRAL_CLASSIFIER.weights, -1e-9)
    ).isEmpty()
    assert filter_by_quality(docs_df.limit(0), NEUTRAL_CLASSIFIER).isEmpty()


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 8, 20_000)
    labels = (
        rng.random(len(margins)) < 1 / (1 + np.exp(-(0.25 * margins + 1)))
    ).astype(float)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.25, 1), abs=0.05)
    assert fit_platt_scaling(margins, np.ones(len(margins))) == (1, 0)
    assert np.isfinite(fit_platt_scaling(np.zeros(3), np.array([0.0, 1, 1]))).all()


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, corpus):
    docs_df, labels_df = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    classifier = fit_classifier(docs_df, labels_df.where(~is_held_out), "quality")
    predictions = evaluate_quality(
        docs_df.join(labels_df.where(is_held_out), "doc_id"), classifier
    ).toPandas()
    assert ((predictions.probability >= 0.5) == predictions.quality).mean() >= 0.97
    assert predictions.probability.mean() == pytest.approx(
        predictions.quality.mean(), abs=0.03
    )
    decided_by_model = predictions[~predictions.base_failed]
    assert not decided_by_model.quality.all()
    assert (decided_by_model.kept == decided_by_model.quality).mean() >= 0.98


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, None), (None, 0), (404, 0)],
        [(1, 1), (1, 1), (901, 1), (904, 1), (902, 1)],
    ],
)
def test_classifier_rejects_nothing_without_negative_examples(spark, labels):
    docs_df = make_docs_df(
        spark, [(1, random_prose(1, 50)), (2, random_prose(2, 50)), *EDGE_CASE_ROWS]
    )
    classifier = fit_classifier(
        docs_df, table(spark, "doc_id bigint, good int", labels), "good"
    )
    assert_rows_equal(
        filter_by_quality(docs_df, classifier).select("doc_id"), [(1,), (2,)]
    )


def test_corpus_metrics_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.quality_verdicts(spark, corpus), "quality_measures", corpus
    )
