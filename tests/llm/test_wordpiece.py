"""Tests for WordPiece token counts against a reference tokenizer."""

from tokenizers.models import WordPiece

from cartlake.llm import queries
from cartlake.llm.wordpiece import Automaton, count_tokens, read_vocabulary
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    read_corpus_texts,
    make_docs_df,
    get_physical_plan,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_token_counter(vocabulary: list[str]):
    piece_to_id = {
        piece: n for n, piece in enumerate(dict.fromkeys(["[UNK]", *vocabulary]))
    }
    model = WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10_000)
    return lambda word: sum(token.id != 0 for token in model.tokenize(word))


def test_failure_links_match_greedy_count_for_random_vocabularies():
    for seed in range(150):
        pieces = [
            piece for piece in random_texts(seed, [*"aabé"], 30, longest=5) if piece
        ]
        vocabulary = pieces[:10] + [f"##{piece}" for piece in pieces[10:]]
        words = [
            word for word in random_texts(-seed - 1, [*"aabé"], 200, longest=12) if word
        ]
        automaton = Automaton.of(vocabulary)
        assert list(map(automaton.count, words)) == list(
            map(make_token_counter(vocabulary), words)
        )


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n", encoding="utf-8")
    automaton = Automaton.of(read_vocabulary(str(tmp_path / "vocab.txt")))
    assert [automaton.count(word) for word in ("unaffable", "able", "unab")] == [
        3,
        0,
        0,
    ]


def test_counts_tokens_in_edge_case_rows_and_long_words(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*EDGE_CASE_ROWS, (1, "t" + "wice" * 250_000)])
    )
    counts_df = count_tokens(docs_df, ["t", "##wice", "no"])
    expected = (
        [(0, 0, 0)] * 3 + [(1, 0, 2)] * 2 + [(1, 1, 1), (3, 2, 3), (1, 0, 250_001)]
    )
    assert_rows_equal(counts_df.select("n_words", "n_unknown", "n_tokens"), expected)
    assert set(docs_df.columns) < set(counts_df.columns)
    assert count_tokens(docs_df.limit(0), []).isEmpty()


def test_corpus_token_counts_match_reference_tokenizer(
    spark, corpus, sentencepiece_model
):
    count_pieces = make_token_counter(read_vocabulary(sentencepiece_model))
    expected = []
    for doc_id, text in read_corpus_texts(corpus).items():
        counts = [count_pieces(word) for word in text.split()]
        expected.append(
            (doc_id, len(counts), counts.count(0), sum(counts) + counts.count(0))
        )
    result_df = queries.token_counts(spark, corpus)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)
