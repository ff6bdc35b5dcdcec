"""Near-duplicate embedding detection using multi-index hashing and cosine reranking.

Identical vectors are deduplicated into one node. Each substring of a node's binary code is its key
in one hash table, and key length grows with the input to keep buckets small. Within a bucket, nodes
are filtered by Hamming distance first, and only the remaining candidates are joined to their
vectors. A pair is counted only in the first table in which it collides.

Oversized buckets are split into tiles, which emit link counts and spanning edges instead of all
pairs. In these buckets, vectors within half the threshold angle of the same pivot are all linked to
each other. Links in such a *clique* are counted rather than enumerated, so a dense cluster of any
size takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.batches import to_binary_array, to_byte_buffer
from cartlake.llm.binary_codes import Quantiser, normalize_vectors
from cartlake.llm.tiles import (
    count_blocks,
    for_each_tile,
    replicate_to_tiles,
    build_pair_mask,
)
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import skew_join
from cartlake.sources.scratch import materialize

MIN_KEY_BITS = 8

_ENTRY_SCHEMA = (
    "node long, code binary, bucket struct<dimension:int,table:long,key:long>"
)
_LINK_SCHEMA = "source long, target long, links long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index settings for the near-duplicate search.

    The hash tables are sized to reach ``recall`` for pairs exactly at ``min_cosine``; recall is
    higher for more similar pairs. The rotation is fitted on at most ``max_sample`` vectors, but all
    vectors are indexed. ``vectors_per_bucket`` and ``vectors_per_block`` only partition the work.
    """

    min_cosine: float = 0.95
    recall: float = 0.995
    max_sample: int = 5_000
    vectors_per_bucket: int = 128
    vectors_per_block: int = 512


def find_embedding_components(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Rows are
    linked only if their double-precision cosine similarity is at least ``min_cosine``. ``n_links``
    is the number of other rows linked to a row, including identical vectors and duplicate rows.
    ``component_id`` is the smallest id in the component, and ``kept`` marks rows with that id.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different lengths are never linked. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    digest = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    hashed = vectors.select("vec_id", vector, when(is_valid, digest).alias("digest"))
    nodes = (
        hashed.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            first(vector).alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    edges = materialize(_find_links(nodes, config), "findings")
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = connected_components(edges).join(degrees, "node")
    linked = materialize(
        linked.join(nodes.select("node", "first_id"), "node"), "linked"
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = skew_join(linked.drop("first_id"), component_ids, ["component"])
    results = nodes.drop("embedding").join(labeled, "node", "left")

    component_id = coalesce("component_id", "first_id", "vec_id").cast("long")
    return skew_join(hashed.drop("embedding"), results, ["digest"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_links(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Return a spanning edge and a ``links`` count for each linked node in each tile or clique."""
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", "node", "copies").toDF("source", "target", "links")
    quantiser = _fit_quantiser(nodes, n_nodes, config)
    entries = nodes.select("node", "embedding").mapInArrow(
        lambda batches: _generate_bucket_entries(batches, quantiser), _ENTRY_SCHEMA
    )
    oversized_entries = materialize(
        _find_oversized_buckets(entries, config.vectors_per_block), "crowds"
    )
    cliques = materialize(
        _find_cliques(oversized_entries, nodes, config.min_cosine), "cliques"
    )

    def add_clique_id(df: DataFrame) -> DataFrame:
        joined = df.join(cliques.select("node", "component"), "node", "left")
        return joined.withColumn("component", coalesce("component", -1 - col("node")))

    block_counts = count_blocks(
        add_clique_id(oversized_entries), lit(1 / config.vectors_per_block)
    )
    entries = skew_join(
        add_clique_id(entries), materialize(block_counts, "blocks"), ["bucket"]
    )
    tiled = replicate_to_tiles(entries.fillna({"inside": 0, "outside": 1}))

    def filter_candidates(tile: pa.Table) -> pa.Table:
        pair_mask = _mask_candidate_pairs(tile, quantiser)
        return tile.filter(pair_mask.any(axis=1))

    def rerank(tile: pa.Table) -> pa.Table:
        vectors = tile["embedding"].combine_chunks()
        normalized = normalize_vectors(vectors, len(vectors[0]))
        adjacency = np.triu(
            _mask_candidate_pairs(tile, quantiser)
            & (normalized @ normalized.T >= config.min_cosine)
        )
        adjacency |= adjacency.T
        node_ids = tile["node"].to_numpy()
        n_links = adjacency @ tile["copies"].to_numpy()
        edges = pa.table(
            {
                "source": node_ids,
                "target": node_ids[_find_component_roots(adjacency)],
                "links": n_links,
            }
        )
        return edges.filter(n_links > 0)

    candidates = for_each_tile(tiled, filter_candidates, tiled.schema.simpleString())
    candidates = candidates.join(nodes.select("node", "embedding", "copies"), "node")
    return for_each_tile(candidates, rerank, _LINK_SCHEMA).union(
        _link_within_cliques(cliques)
    )


def _find_oversized_buckets(entries: DataFrame, vectors_per_block: int) -> DataFrame:
    """Return the entries of buckets larger than one block, each with its bucket's ``pivot``."""
    pivot = min_by("node", xxhash64("node")).alias("pivot")
    buckets = entries.groupBy("bucket").agg(count("*").alias("size"), pivot)
    oversized = materialize(buckets.filter(col("size") > vectors_per_block), "crowded")
    return skew_join(entries, oversized, ["bucket"], "inner").select(
        "bucket", "node", "pivot"
    )


def _find_cliques(
    oversized_entries: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return nodes close to their pivot, with their ``copies`` and the pivot as ``component``.

    Pivots are chosen by the same hash in every bucket, so a cluster's members agree on one.
    """

    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        dimension = left.value_lengths().to_numpy().max()
        return pa.array(
            (
                normalize_vectors(left, dimension) * normalize_vectors(right, dimension)
            ).sum(axis=1)
        )

    assignments = oversized_entries.groupBy("node").agg(
        min_by("pivot", xxhash64("pivot")).alias("component")
    )
    pivots = nodes.select("node", "embedding").toDF("component", "centre")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12
    return (
        skew_join(assignments.join(nodes, "node"), pivots, ["component"], "inner")
        .filter(
            arrow_udf(cosine_similarity, "double")("embedding", "centre")
            >= half_angle_cosine
        )
        .select("node", "copies", "component")
    )


def _link_within_cliques(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("component").agg(F.min("node"), F.sum("copies"))
    members = skew_join(
        cliques, totals.toDF("component", "first", "all_copies"), ["component"]
    )
    return members.select("node", "first", col("all_copies") - col("copies"))


def _fit_quantiser(nodes: DataFrame, n_nodes: int, config: SearchConfig) -> Quantiser:
    is_sampled = (
        pmod("digest.low", max(1, n_nodes // (2 * config.max_sample + 100))) == 0
    )
    sampled_nodes = nodes.filter(is_sampled).orderBy("digest").limit(config.max_sample)
    sample = sampled_nodes.select("embedding").toArrow()["embedding"].combine_chunks()
    dimension = int(np.bincount(sample.value_lengths().to_numpy()).argmax())
    key_bits = max(
        MIN_KEY_BITS, math.ceil(math.log2(n_nodes / config.vectors_per_bucket))
    )
    return Quantiser.fit(
        normalize_vectors(sample, dimension), key_bits, config.min_cosine, config.recall
    )


def _generate_bucket_entries(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser
) -> Iterator[pa.RecordBatch]:
    """Yield one entry per node and hash table, containing the node's binary code and bucket."""
    for batch in batches:
        codes = quantiser.codes(batch["embedding"])
        packed = np.packbits(codes, axis=1)
        code = to_binary_array(
            packed.ravel(), np.arange(len(batch) + 1) * packed.shape[1]
        )
        for table_id, keys in enumerate(quantiser.substrings(codes).T):
            bucket = [
                batch["embedding"].value_lengths(),
                np.full(len(batch), table_id),
                keys,
            ]
            bucket = pa.StructArray.from_arrays(bucket, ["dimension", "table", "key"])
            yield pa.record_batch(
                {"node": batch["node"], "code": code, "bucket": bucket}
            )


def _mask_candidate_pairs(tile: pa.Table, quantiser: Quantiser) -> np.ndarray:
    """Return a symmetric mask of the tile's pairs that are within the Hamming radius.

    Pairs that share a clique or already collided in an earlier hash table are excluded.
    """
    packed = to_byte_buffer(tile["code"].combine_chunks())[0].reshape(len(tile), -1)
    codes = np.unpackbits(packed, axis=1, count=quantiser.tables * quantiser.bits)
    signs = 2 * codes.astype(np.float32) - 1
    pair_mask = build_pair_mask(tile) & (
        signs @ signs.T >= codes.shape[1] - 2 * quantiser.radius
    )
    if pair_mask.any():
        clique_ids = tile["component"].to_numpy()
        pair_mask &= clique_ids[:, None] != clique_ids
        for keys in quantiser.substrings(codes).T[: tile["bucket"][0]["table"].as_py()]:
            pair_mask &= keys[:, None] != keys
    return pair_mask | pair_mask.T


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    while is_unvisited.any():
        root = is_unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
