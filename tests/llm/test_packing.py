"""Tests for the cutting-stock solver and lossless packing of token IDs into sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from tokenizers import Tokenizer, normalizers

from cartlake.llm import packing, queries
from cartlake.llm.cutting_stock import find_best_patterns, plan_bins, solve_relaxation
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    read_corpus_texts,
    make_docs_df,
    random_prose,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table


def make_demand(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(size, 0) for size in range(capacity + 1)])


def all_patterns(capacity: int, max_size: int):
    yield []
    for size in range(1, min(capacity, max_size) + 1):
        yield from ([size, *rest] for rest in all_patterns(capacity - size, size))


def token_ids(path: str, texts) -> list[list[int]]:
    encoded = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [[*encoding.ids, packing.END_ID] for encoding in encoded]


def test_knapsack_finds_highest_value_pattern():
    for seed in range(50):
        prices = np.append(
            0, np.random.default_rng(seed).normal(1, 1, 14) * np.arange(1, 15)
        )
        best = find_best_patterns(prices, 3)[0]
        assert best @ np.arange(15) <= 14
        assert best @ prices == pytest.approx(
            max(prices[p].sum() for p in all_patterns(14, 14))
        )


def test_column_generation_is_optimal_where_first_fit_decreasing_needs_11_bins():
    demand = make_demand(100, {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000})
    assert solve_relaxation(demand)[1].sum() == pytest.approx(9_000)
    assert sum(bins for _, bins in plan_bins(demand)) == 9_000


@pytest.mark.parametrize("most", [1, 2, 50, 10**10])
def test_rounded_plans_meet_demand_exactly(most):
    for seed in range(10):
        demand = np.random.default_rng(seed).integers(0, most, 65) * (
            np.arange(65) % 32 > 9
        )
        plan = plan_bins(demand)
        assert np.all(sum(pattern * bins for pattern, bins in plan) == demand)
        assert all(0 < pattern @ np.arange(65) <= 64 for pattern, _ in plan)
        assert sum(bins for _, bins in plan) <= solve_relaxation(demand)[1].sum() + 3


def test_per_word_encoding_matches_full_text_encoding(spark, word_tokenizer):
    parts = [*" \n\t\xa0\x1c eΣİ'1.,́\U0001f600", "'ll", "The", "<|endoftext|>"]
    texts = random_texts(8, parts, 1500)
    pieces_df = packing.tokenize_and_split(
        make_docs_df(spark, enumerate(texts)), word_tokenizer, by_word=True
    )
    actual = [
        np.frombuffer(ids, packing.ID_TYPE).tolist()
        for *_, ids in collect_rows(pieces_df)
    ]
    assert actual == token_ids(word_tokenizer, texts)


@pytest.mark.parametrize(
    ("limit", "value", "most_chunks"),
    [
        ("REMEMBERED_CHUNKS", 100, 12),
        ("REMEMBERED_CHUNKS", 3, 3),
        ("REMEMBERED_BYTES", 1, 1),
    ],
)
def test_word_cache_is_bounded_and_preserves_token_ids(
    word_tokenizer, monkeypatch, limit, value, most_chunks
):
    monkeypatch.setattr(packing, limit, value)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    cache = []
    batches = [random_texts(seed, [*"  \nabÄ1.", "The"], 30) for seed in range(5)]
    for texts in [[""], *batches, *batches, [" ", ""]]:
        encoded = packing.encode_by_word(tokenizer, pa.array(texts), cache).to_pylist()
        actual = [
            [*np.frombuffer(ids, packing.ID_TYPE), packing.END_ID] for ids in encoded
        ]
        assert actual == token_ids(word_tokenizer, texts)
        words = [word for chunk in cache for word in chunk["word"].to_pylist()]
        assert len(words) == len(set(words))
        assert len(cache) <= most_chunks


@pytest.mark.parametrize("drops_the_mark", [False, True])
def test_encoding_handles_word_separator_in_text_or_dropped_by_normalizer(
    spark, word_tokenizer, tmp_path, drops_the_mark
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    path = str(tmp_path / "tokenizer.json")
    if drops_the_mark:
        tokenizer.normalizer = normalizers.BertNormalizer()
    tokenizer.save(path)
    separator = packing.WORD_SEPARATOR.strip()
    texts = [
        " ".join(f"Word{n}," for n in range(700)),
        separator,
        f"a{separator}b {separator}{separator} \xa0 c",
    ]
    docs_df = make_docs_df(spark, enumerate(texts)).coalesce(1)
    pieces = collect_rows(packing.tokenize_and_split(docs_df, path, by_word=True))
    actual = [np.frombuffer(ids, packing.ID_TYPE).tolist() for *_, ids in pieces]
    assert actual == token_ids(path, texts)


@pytest.mark.parametrize("length", [64, 1000])
def test_sequences_preserve_token_ids_of_edge_case_and_long_documents(
    spark, word_tokenizer, length
):
    rows = [(n, random_prose(n, n % 40)) for n in range(200)] + [
        (-1, random_prose(0, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    rows.append((-2, "a " * (length - 1)))
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    assigned_df = packing.assign_to_sequences(
        packing.tokenize_and_split(docs_df, word_tokenizer, length), length
    )
    sequences = {}
    for sequence_id, n_tokens, _, _, ids in collect_rows(
        packing.assemble_sequences(assigned_df, length, 7)
    ):
        sequences[sequence_id] = np.frombuffer(ids, packing.ID_TYPE).tolist()
        assert sequences[sequence_id][n_tokens:] == [7] * (length - n_tokens) * (
            n_tokens.bit_count() > 1
        )
    assert sorted(sequences) == list(range(len(sequences)))

    assignments = collect_rows(
        assigned_df.select("doc_id", "start", "sequence_id", "offset", "length")
    )
    actual = [
        (doc_id, start, sequences[n][offset : offset + size])
        for doc_id, start, n, offset, size in assignments
    ]
    encoded = zip(rows, token_ids(word_tokenizer, (text or "" for _, text in rows)))
    expected = [
        (doc_id, start, ids[start : start + length])
        for (doc_id, _), ids in encoded
        for start in range(0, len(ids), length)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_many_duplicate_pieces_fill_sequences_completely(spark, like_a_cluster):
    pieces_df = spark.range(40_000).selectExpr(
        "1 AS doc_id", "0 AS start", "1024 AS length"
    )
    assigned_df = packing.assign_to_sequences(
        with_conflicting_columns(pieces_df).withColumn("offset", lit("x"))
    )
    counts_df = assigned_df.groupBy("offset").agg(
        count_distinct("sequence_id"), F.max("sequence_id")
    )
    assert_rows_equal(
        counts_df, [(offset, 10_000, 9_999) for offset in range(0, 4096, 1024)]
    )


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark, word_tokenizer):
    assert packing.assign_to_sequences(
        packing.tokenize_and_split(make_docs_df(spark, []), word_tokenizer)
    ).isEmpty()
    rows = [(1, 0, length) for length in (None, 0, 4097, 5)]
    with pytest.raises(ValueError, match="3 pieces"):
        packing.assign_to_sequences(
            table(spark, "doc_id int, start int, length int", rows)
        )


def test_corpus_is_packed_losslessly_with_little_padding(spark, corpus, word_tokenizer):
    texts = read_corpus_texts(corpus)
    ids_by_doc = dict(zip(texts, token_ids(word_tokenizer, texts.values())))
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for row in queries.packed_pieces(spark, corpus).orderBy("offset").collect():
        piece_ids = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], packing.ID_TYPE
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(piece_ids),
            len(ids_by_doc[row.doc_id]),
        )
        assert row.offset == tokens_per_sequence[row.sequence_id]
        tokens_per_sequence[row.sequence_id] += row.length
        tokens_per_doc[row.doc_id] += row.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(tokens_per_sequence.values()) <= 4096
        and np.mean(list(tokens_per_sequence.values())) >= 0.99 * 4096
    )
