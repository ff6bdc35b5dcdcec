"""Tests for segmentation sampling against exhaustive enumeration, and for exact round trips."""

import math
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from cartlake.llm import queries
from cartlake.llm.lattice import Vocabulary
from cartlake.llm.segmentation import (
    ALPHA,
    NUM_SAMPLES,
    decode_ids,
    sample_segmentations,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    read_corpus_texts,
    make_docs_df,
    random_prose,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table

SHORT_TEXT = "the\n1 cat"


@pytest.fixture(scope="module")
def vocabulary(sentencepiece_model) -> Vocabulary:
    return Vocabulary.read(sentencepiece_model)


@pytest.fixture(scope="module")
def processor(sentencepiece_model):
    return sentencepiece.SentencePieceProcessor(model_file=sentencepiece_model)


@pytest.fixture(scope="module")
def chances(vocabulary, processor) -> dict[tuple, float]:
    """Map every segmentation of SHORT_TEXT to its probability."""

    def enumerate_segmentations(text: str):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := processor.piece_to_id(text[:end].replace("\n", "<0x0A>")):
                yield from (
                    (piece_id, *rest) for rest in enumerate_segmentations(text[end:])
                )

    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(f" {SHORT_TEXT}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_excess_samples_returns_each_segmentation_once(
    spark, vocabulary, chances
):
    samples_df = sample_segmentations(
        make_docs_df(spark, [(1, SHORT_TEXT)]), vocabulary, len(chances) + 5
    )
    assert_rows_equal(
        samples_df.select("ids", "log_probability", "log_inclusion"),
        [(ids, math.log(probability), 0.0) for ids, probability in chances.items()],
    )


def test_samples_without_replacement_and_inclusion_weights_correct_bias(
    spark, vocabulary, chances
):
    n_docs = 20_000
    docs_df = spark.range(n_docs).select(
        col("id").alias("doc_id"), lit(SHORT_TEXT).alias("text")
    )
    samples = collect_rows(sample_segmentations(docs_df, vocabulary, samples=3))
    counts = Counter((sample, ids) for _, sample, ids, *_ in samples)
    for ids, p_first in chances.items():
        p_second = sum(
            p * p_first / (1 - p)
            for other_ids, p in chances.items()
            if other_ids != ids
        )
        for sample, probability in enumerate([p_first, p_second]):
            assert abs(
                counts[sample, ids] - n_docs * probability
            ) < 2 + 4.5 * math.sqrt(n_docs * probability)
    weights = [
        math.exp(log_p - log_inclusion) for *_, log_p, log_inclusion, _ in samples
    ]
    assert sum(weights) / n_docs == pytest.approx(1, abs=0.02)


def test_samples_depend_on_row_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs_df = make_docs_df(spark, [(n, random_prose(n % 5, 40)) for n in range(50)])
    samples = collect_rows(sample_segmentations(docs_df.coalesce(1), vocabulary))
    assert_rows_equal(sample_segmentations(docs_df.repartition(7), vocabulary), samples)
    reseeded = collect_rows(sample_segmentations(docs_df, vocabulary, seed=1))
    assert len({ids for _, _, ids, *_ in samples + reseeded}) == 2 * 50 * NUM_SAMPLES


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    texts = random_texts(
        11, [*"  \n\t\x00a▁ﬁ梦\U0001f9ff", "<s>", "<0x41>", "the"], 300
    )
    rows = [
        *enumerate([*texts, random_prose(1, 100_000), "a" * 20_000, " " * 999], 1000),
        *EDGE_CASE_ROWS,
    ]
    samples_df = sample_segmentations(
        with_conflicting_columns(make_docs_df(spark, rows)), vocabulary
    )
    actual = collect_rows(
        samples_df.select(
            "doc_id", decode_ids(col("ids"), vocabulary), "sample", "decodes"
        )
    )
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert Counter(row[:2] for row in actual if row[2] == 0) == Counter(expected)
    assert {row[:2] for row in actual} == set(expected) and all(
        row[3] for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_returns_no_ids(spark, vocabulary, rows):
    samples_df = sample_segmentations(make_docs_df(spark, rows), vocabulary)
    assert_rows_equal(samples_df, [(1, 0, [], 0.0, 0.0, True)] * len(rows))


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, processor):
    hello_ids = processor.encode("hello")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, lead_byte_id], "hello�"),
    ]
    cases.append(([*hello_ids, None, -5, 10**6], "hello" + " ⁇ " * 3))
    df = table(spark, "ids array<int>", [case[:1] for case in cases])
    assert_rows_equal(df.select("ids", decode_ids(col("ids"), vocabulary)), cases)


def test_sentencepiece_decodes_corpus_samples_to_original_text(
    spark, corpus, processor
):
    texts = read_corpus_texts(corpus)
    samples = defaultdict(set)
    for doc_id, _, ids, *_ in collect_rows(
        queries.sampled_segmentations(spark, corpus)
    ):
        assert processor.decode(list(ids)) == texts[doc_id]
        samples[doc_id].add(ids)
    assert {
        doc_id: len(doc_samples) for doc_id, doc_samples in samples.items()
    } == dict.fromkeys(texts, NUM_SAMPLES)
