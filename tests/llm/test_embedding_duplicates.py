"""Tests for binary quantisation, and for embedding deduplication against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import queries
from cartlake.llm.binary_codes import Quantiser, learn_rotation
from cartlake.llm.embedding_duplicates import SearchConfig, find_embedding_components
from tests.llm.texts import assert_matches_sql, with_conflicting_columns
from tests.support import assert_rows_equal, table

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return a random unit vector at exactly the given cosine similarity to each input vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_components(spark, vectors: np.ndarray, config: SearchConfig = SearchConfig()):
    vectors_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    return find_embedding_components(vectors_df, config).orderBy("vec_id").toPandas()


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    sample = l2_normalize(rng.normal(size=(2000, 32)) * np.linspace(2, 0.3, 32) + 0.5)
    centred = sample - sample.mean(axis=0)
    random_rotation = learn_rotation(centred, 0, steps=0)
    learned_rotation = learn_rotation(centred, 0)
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(32), abs=1e-9)
    assert (
        np.abs(centred @ learned_rotation).sum()
        > 1.01 * np.abs(centred @ random_rotation).sum()
    )
    codes = Quantiser.fit(sample, 10, 0.95, 0.99).codes(pa.array(sample.tolist()))
    assert codes.mean(axis=0) == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize("offset", [0, 0.8], ids=["centred", "lopsided"])
def test_finds_pairs_just_above_threshold_and_none_below(spark, offset):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(1500, 64)) + offset)
    neighbours = vectors_at_cosine(anchors[:1000], 0.9501, rng), vectors_at_cosine(
        anchors[1000:], 0.9499, rng
    )
    vectors = np.vstack([anchors, *neighbours])
    expected_links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    components = find_components(spark, vectors)
    assert (components.n_links <= expected_links).all()
    assert components.n_links.sum() >= 0.98 * expected_links.sum() >= 0.98 * 2000


def test_skewed_bucket_is_tiled_and_each_pair_is_counted_once(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(300, 64)))
    dense_cluster = vectors_at_cosine(np.tile(background[0], (200, 1)), 0.9937, rng)
    chain = [background[1:2]]
    for _ in range(30):
        chain.append(vectors_at_cosine(chain[-1], 0.97, rng))
    vectors = rng.permutation(
        np.vstack([background, dense_cluster, dense_cluster[:50], *chain])
    )
    reachable = adjacency = vectors @ vectors.T >= 0.95
    for _ in range(5):
        reachable = reachable.astype(float) @ reachable > 0
    components = find_components(
        spark, vectors, SearchConfig(recall=0.9999, vectors_per_block=40)
    )
    assert components.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert components.component_id.tolist() == reachable.argmax(axis=1).tolist()
    assert components.kept.equals(components.vec_id == components.component_id)


def test_large_dense_cluster_is_counted_without_enumerating_pairs(spark):
    jittered = (
        "transform(sequence(1, 32), axis -> sin(axis * axis) + hash(id, axis) / 1e11)"
    )
    vectors_df = spark.range(100_000).selectExpr(
        "id AS vec_id", f"{jittered} AS embedding"
    )
    counts_df = (
        find_embedding_components(vectors_df).groupBy("n_links", "component_id").count()
    )
    assert_rows_equal(counts_df, [(99_999, 0, 100_000)])


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [
        (22, [1.0, 2.0, 0.0]),
        (23, [2.0, 4.0, 0.1]),
        (24, [-1.0, -2.0]),
        (None, None),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, [*enumerate(invalid_vectors), *rows])
    )
    assert_rows_equal(
        find_embedding_components(vectors_df),
        [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 24, None]]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(22, 1, 22, True), (23, 1, 22, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(table(spark, SCHEMA, [])).isEmpty()


def test_corpus_components_match_reference_sql(spark, corpus):
    components_df = queries.near_duplicate_embeddings(spark, corpus)
    assert_matches_sql(components_df, "near_duplicate_embeddings", corpus)
