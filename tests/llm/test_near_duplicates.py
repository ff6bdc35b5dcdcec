"""Tests for ProbMinHash and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import near_duplicates, queries, tiles
from cartlake.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from cartlake.llm.probminhash import Shingles
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    read_corpus_texts,
    make_docs_df,
    random_prose,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

REPETITIVE_TEXTS = random_texts(9, ["a ", "a ", "B ", "c\n"], 25, longest=40)


def reference_shingles(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        " ".join(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )


def reference_clusters(texts: dict[int, str]) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        x, y = shingles[a], shingles[b]
        # The fraction of a text's shingles that are shared is an upper bound on the similarity.
        is_candidate = (
            2 * sum(x[shingle] for shingle in x.keys() & y.keys()) >= x.total()
        )
        if is_candidate and reference_similarity(x, y) >= 0.8 - 1e-12:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def mutate_text(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def test_similarity_matches_reference_and_upper_bound_holds():
    shingles = Shingles.of(pa.array(REPETITIVE_TEXTS), 2)
    bounds = shingles.upper_bounds(np.arange(len(REPETITIVE_TEXTS)))
    for (a, text_a), (b, text_b) in combinations(enumerate(REPETITIVE_TEXTS), 2):
        expected = reference_similarity(
            reference_shingles(text_a, 2), reference_shingles(text_b, 2)
        )
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert bounds[a, b] >= expected


def test_signature_collision_rate_estimates_weighted_similarity():
    shingles = Shingles.of(pa.array(REPETITIVE_TEXTS), 2)
    signatures = shingles.signatures(8_000)
    for a, b in combinations(range(len(REPETITIVE_TEXTS)), 2):
        collision_rate = (signatures[a] == signatures[b]).mean()
        assert collision_rate == pytest.approx(shingles.similarity(a, b), abs=0.025)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_prose(1, 60_000), "one", random_prose(2, 300), ""]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(320)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            Shingles.of(pa.array([text]), 5).signatures(320)[0], signature
        )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(bands=8, rows_per_band=1, texts_per_block=8, crowd_blocks=1_000),
        MatchConfig(bands=8, rows_per_band=1, texts_per_block=8, crowd_blocks=0),
    ],
)
def test_transitive_and_borderline_clusters_match_brute_force(spark, matching):
    rng = random.Random(10)
    chain = [random_prose(0, 120)]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], rng, 2))
    variants = [
        mutate_text(random_prose(1, 100), rng, rng.choice([1, 2, 3])) for _ in range(50)
    ]
    boilerplate = [
        f"{random_prose(2, 100)} {random_prose(100 + n, 20)}" for n in range(40)
    ]
    borderline = [" ".join(map(str, range(n_words))) for n_words in (44, 54, 35)]
    texts = chain + variants + boilerplate + [f"{boilerplate[0]} more"] + borderline
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        find_duplicate_clusters(make_docs_df(spark, texts.items()), matching),
        reference_clusters(texts),
    )


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(spark):
    long_text = random_prose(3, 150_000)
    different_suffix = f"{long_text[: len(long_text) // 2]} {random_prose(4, 75_000)}"
    rows = [
        *EDGE_CASE_ROWS,
        (None, "TWICE"),
        (1, long_text),
        (2, f"{long_text} end"),
        (3, different_suffix),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    expected = [
        (901, None),
        (904, "twice"),
        (904, "else"),
        EDGE_CASE_ROWS[-1],
        rows[-3],
        rows[-1],
    ]
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df, collect_rows(with_conflicting_columns(make_docs_df(spark, expected)))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_large_exact_and_near_duplicate_clusters_avoid_pairwise_comparison(spark):
    text_expr = (
        f"if(id % 2 = 0, '{random_prose(5, 80)}', concat('{random_prose(6, 80)} ', id))"
    )
    docs_df = spark.range(40_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    assert_rows_equal(
        find_duplicate_clusters(docs_df).groupBy("class_id", "kept").count(),
        [(0, True, 1), (0, False, 19_999), (1, True, 1), (1, False, 19_999)],
    )


def test_skewed_bucket_just_below_threshold_scales_linearly_without_losing_matches(
    spark, monkeypatch
):
    tiled_row_counts = []

    def spy_for_each_tile(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return tiles.for_each_tile(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "for_each_tile", spy_for_each_tile)
    # All texts share 96 shingles, so a pair matches if it has at most 24 unique words in total.
    unique_word_counts = [11, 13, 13, 14, *[15] * 1_500, *[40] * 1_500]
    texts = [
        " ".join([random_prose(7, 100), *(f"w{doc_id}x{n}" for n in range(count))])
        for doc_id, count in enumerate(unique_word_counts)
    ]
    config = MatchConfig(bands=6, rows_per_band=1, texts_per_block=64)
    clusters_df = find_duplicate_clusters(
        make_docs_df(spark, list(enumerate(texts))), config
    )
    assert_rows_equal(clusters_df.filter("NOT kept"), [(1, 0, False), (2, 0, False)])
    assert tiled_row_counts[0] < config.bands * len(texts)


def test_corpus_clusters_match_brute_force(spark, corpus):
    expected = reference_clusters(read_corpus_texts(corpus))
    assert_rows_equal(queries.near_duplicate_documents(spark, corpus), expected)
