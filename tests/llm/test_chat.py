"""Tests for chat windowing. All conversation turns are synthetic."""

import random
import re
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from cartlake.llm import chat
from cartlake.llm.tables import read_corpus_table
from tests.llm.texts import (
    assert_matches_sql,
    get_physical_plan,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_PARTS = [
    *"<[\\|>\n é",
    "</s>",
    "<s>",
    "<|user|>",
    "[INST]",
    "[/INST]",
    "/s>",
    "INST]",
]


def collect_windows(windows_df) -> list[tuple]:
    """Collect sorted (conv_id, first_turn, n_repeated, n_tokens, turns, targets) tuples."""
    text = col("text")
    parsed_columns = chat.parse_turns(text), chat.extract_targets(
        text, col("loss_spans")
    )
    columns = "conv_id", "first_turn", "n_repeated", "n_tokens", *parsed_columns
    return collect_rows(windows_df.orderBy("conv_id", "first_turn").select(*columns))


def test_escaping_round_trips_and_removes_control_tokens(spark):
    texts = random_texts(5, CONTROL_PARTS, 2000, longest=8)
    escaped = chat.escape(col("text"))
    df = table(spark, "text string", [(text,) for text in texts])
    escaped_texts, restored_texts = zip(
        *collect_rows(df.select(escaped, chat.unescape(escaped)))
    )
    assert list(restored_texts) == texts
    assert not any(re.search(r"<\||</?s>|\[/?INST\]", text) for text in escaped_texts)


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    turns = [("system", "S"), ("user", "q1"), ("assistant", "a1")]
    turns += [("user", "q2"), ("assistant", "a2")]
    turns_df = table(
        spark, TURNS_SCHEMA, [(7, n, *turn) for n, turn in enumerate(turns)]
    )
    windows_df = chat.build_chat_windows(
        turns_df, budget=23, history_turns=2, tokens=length("text")
    )
    system = "<|system|>\nS</s>\n"
    overlap = "<|assistant|>\na1</s>\n<|user|>\nq2</s>\n"
    assert_rows_equal(
        windows_df,
        [
            (7, 0, 0, 4, 23, False, f"{system}<|user|>\nq1</s>\n{overlap}", [(47, 49)]),
            (
                7,
                4,
                3,
                1,
                23,
                False,
                f"{system}{overlap}<|assistant|>\na2</s>\n",
                [(68, 70)],
            ),
        ],
    )


def test_windows_introduce_each_turn_once_and_respect_limits_across_blocks(spark):
    rng = random.Random(6)
    texts = iter(random_texts(6, CONTROL_PARTS, 2000, longest=12))
    conversations = {
        conv_id: [
            (rng.choice(["system", "user", "assistant"]), next(texts))
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 2, 5, 6, 10, 11, 60] * 6)
    }
    rows = [
        (c, 1000 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = table(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    windows = collect_windows(
        chat.build_chat_windows(turns_df, 70, 3, 30, length("text"), turns_per_block=5)
    )

    def count_tokens(messages) -> int:
        return sum(len(text) + chat.MARKER_TOKENS for _, text in messages)

    assert {window[0] for window in windows} == conversations.keys()
    for conv_id, conv_windows in groupby(windows, key=lambda window: window[0]):
        turns, position = conversations[conv_id], 0
        for _, first_turn, n_repeated, n_tokens, window_turns, targets in conv_windows:
            system = turns[:1] if turns[0][0] == "system" and position else []
            history, new_turns = list(window_turns[len(system) : n_repeated]), list(
                window_turns[n_repeated:]
            )
            assert first_turn == position and new_turns
            assert (
                list(window_turns)
                == system + turns[position - len(history) : position + len(new_turns)]
            )
            assert list(targets) == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert (
                len(history) <= 3
                and count_tokens(history) <= 30
                and n_tokens == count_tokens(window_turns)
            )
            assert n_tokens <= 70 or len(window_turns) <= 1 + (turns[0][0] == "system")
            position += len(new_turns)
        assert position == len(turns)


def test_edge_case_rows_are_ordered_deterministically_without_truncation(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "x|>\n", None),
    ]
    rows += [
        (None, 1, None, ""),
        (None, 2, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    windows_df = chat.build_chat_windows(turns_df)
    assert [(window[0], *window[4:]) for window in collect_windows(windows_df)] == [
        (None, (("", ""), ("assistant", "")), ("",)),
        (1, (("x|>\n", ""), ("user", "a"), ("user", "a"), ("user", "b")), ()),
        (2, (("assistant", long_text),), (long_text,)),
    ]
    assert_rows_equal(windows_df.filter("over_budget").select("conv_id"), [(2,)])
    assert chat.build_chat_windows(turns_df.limit(0)).isEmpty()


def test_skewed_duplicate_turns_are_spread_across_partitions(spark, like_a_cluster):
    turns_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS conv_id",
        "0 AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    partitions_df = (
        chat.build_chat_windows(turns_df)
        .groupBy(spark_partition_id())
        .agg(F.sum("n_new"))
    )
    sizes = [size for _, size in collect_rows(partitions_df)]
    assert sum(sizes) == 30_000 and max(sizes) < 6_000


def test_corpus_round_trips_without_python_udfs(spark, corpus):
    windows_df = chat.build_chat_windows(
        read_corpus_table(spark, corpus, "conversations"), budget=600
    )
    digests_df = chat.conversation_digests(windows_df)
    assert_matches_sql(digests_df, "conversation_digests", corpus)
    assert not digests_df.filter("n_windows > 1").isEmpty()
    assert not re.search("Python|Arrow", get_physical_plan(digests_df))
