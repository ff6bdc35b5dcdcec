"""Near-duplicate document clustering using ProbMinHash LSH and exact verification.

Exact duplicates are first collapsed into one node. Nodes with the same band hash share a bucket,
and sufficiently similar nodes in a bucket end up in one cluster without enumerating all pairs:

1. Compare each bucket's members with its most central member, the pivot. This resolves groups of
   near-duplicates of any size in linear time.
2. If a bucket still contains multiple clusters, compare the members outside its largest cluster
   with all its members, tile by tile. A tile emits only links that merge two clusters.

Shared boilerplate can produce oversized buckets of dissimilar texts. Before the second step, a
single count of their shingles therefore prunes members with too little overlap to link.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline_outer,
    isnull,
    left,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cartlake.llm.batches import (
    GOLDEN_GAMMA,
    chunks,
    apply_text_udf,
    to_list_array,
    mix64,
    to_struct_array,
)
from cartlake.llm.columns import text_or_empty
from cartlake.llm.probminhash import Shingles
from cartlake.llm.tiles import (
    count_blocks,
    for_each_tile,
    replicate_to_tiles,
    build_pair_mask,
)
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import skew_join
from cartlake.sources.scratch import materialize

_LINK_SCHEMA = "source long, target long"

# Members that cannot link to each other are tiled under this sentinel, which is never a node id.
_PRUNED_COMPONENT = -1


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and candidate search settings for near-duplicate matching.

    Texts of similarity s share a bucket with probability 1 - (1 - s ** rows_per_band) ** bands:
    by default 0.9994 at 0.8 and 0.999997 at 0.85. The block sizes and ``crowd_blocks``, the block
    count above which a bucket is oversized, affect only performance and never change the clusters.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 8
    texts_per_block: int = 256
    bytes_per_block: int = 1 << 20
    crowd_blocks: int = 4


def find_duplicate_clusters(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's smallest id as ``class_id``, and a ``kept`` flag.

    A cluster is a connected component of the similarity graph. Exactly one row per cluster is kept,
    even if ids tie: the one with the smallest id, nulls last. Texts are compared in full, ignoring
    case and whitespace differences. A text shorter than a shingle matches only texts with the same
    words, and null, empty and blank texts form one cluster. Other columns are ignored, and empty
    input gives empty output.
    """
    return _assign_clusters(docs, config).select("key.doc_id", "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_clusters` marks as kept.

    All input columns are preserved, regardless of their names. Ties between rows with the same id
    and text are broken by a hash of the other columns.
    """
    kept_keys = _assign_clusters(docs, config).filter("kept").select("key")
    row = col("row")
    return (
        docs.select(_row_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by(row, xxhash64(to_json(row.dropFields("text")))).alias("row"))
        .join(kept_keys, "key", "semi")
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a join key from the id and a 128-bit text digest, since ids may be null or duplicated."""
    digest = unhex(left(sha2(text_or_empty(), 256), lit(32)))
    return struct("doc_id", digest.alias("digest"))


def _assign_clusters(docs: DataFrame, config: MatchConfig) -> DataFrame:
    keyed = docs.select(_row_key().alias("key"), text_or_empty().alias("text"))
    sketches = keyed.select("key", _hash_bands(config).alias("buckets"))
    sketches = materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    sort_key = struct(isnull("key.doc_id"), "key", "node")
    distinct_docs = sketches.groupBy("key.digest").agg(
        F.min(sort_key).alias("original")
    )
    distinct_docs = materialize(
        distinct_docs.withColumn("node", col("original.node")), "originals"
    )

    members = _find_shared_buckets(sketches.join(distinct_docs, "node", "semi"))
    members = materialize(members, "members")
    candidate_keys = distinct_docs.join(members, "node", "semi").select(
        "node", "original.key"
    )
    texts = skew_join(keyed, candidate_keys, ["key"], "inner")
    texts = texts.groupBy("node").agg(first("text").alias("text"))
    texts = materialize(texts.withColumn("bytes", octet_length("text")), "candidates")

    pivot_clusters = connected_components(_link_to_pivots(members, texts, config))
    cross_links = _link_across_clusters(members, texts, pivot_clusters, config)
    clustered = connected_components(cross_links.union(pivot_clusters)).join(
        distinct_docs, "node"
    )
    clustered = materialize(clustered, "linked")
    canonical_by_cluster = clustered.groupBy("component").agg(
        F.min("original").alias("senior")
    )
    merged = skew_join(clustered, canonical_by_cluster, ["component"]).select(
        "digest", "senior"
    )
    canonical_by_digest = distinct_docs.join(merged, "digest", "left").select(
        "digest", coalesce("senior", "original").alias("keeper")
    )
    return skew_join(
        sketches.select("key", "node", "key.digest"), canonical_by_digest, ["digest"]
    ).select(
        "key",
        col("keeper.key.doc_id").alias("class_id"),
        (col("keeper.node") == col("node")).alias("kept"),
    )


def _hash_bands(config: MatchConfig) -> Column:
    """Hash each LSH band of a text's signature."""

    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        length = config.bands * config.rows_per_band
        signatures = Shingles.of(texts, config.shingle_words).signatures(length)
        salted = mix64(signatures + GOLDEN_GAMMA * np.arange(length, dtype=np.uint64))
        hashes = salted.reshape(-1, config.rows_per_band).sum(axis=1)
        return to_list_array(hashes.view(np.int64), np.full(len(texts), config.bands))

    return apply_text_udf(compute_band_hashes, "array<long>")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-member buckets, each with its bucket's ``pivot``.

    The pivot is the member with the largest total bucket size across all bands, so the buckets of
    one group of near-duplicates usually choose the same pivot.
    """
    members = sketches.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = skew_join(members, shared_buckets, ["bucket"], "inner").withColumn(
        "company", total_bucket_size
    )
    members = materialize(members, "company")
    pivot = max_by("node", struct("company", "node"))
    pivots = members.groupBy("bucket").agg(pivot.alias("pivot"))
    return skew_join(members.select("bucket", "node"), pivots, ["bucket"])


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"], batch["pivot_text"]):
                pairs, count = batch[rows], len(batch[rows])
                pair_texts = pa.concat_arrays([pairs["text"], pairs["pivot_text"]])
                shingles = Shingles.of(pair_texts, config.shingle_words)
                similarity = [shingles.similarity(i, count + i) for i in range(count)]
                links = pairs.select(["node", "pivot"]).rename_columns(
                    ["source", "target"]
                )
                yield links.filter(pc.greater_equal(similarity, config.threshold))

    pairs = (
        members.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    pivot_texts = texts.select("node", "text").toDF("pivot", "pivot_text")
    return skew_join(pairs.join(texts, "node"), pivot_texts, ["pivot"]).mapInArrow(
        verify_pairs, _LINK_SCHEMA
    )


def _link_across_clusters(
    members: DataFrame, texts: DataFrame, pivot_clusters: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find the links between clusters that the pivot comparisons missed."""
    cluster_id = coalesce("component", "node")
    non_pivots = members.filter(col("node") != col("pivot")).join(
        pivot_clusters, "node", "left"
    )
    non_pivots = non_pivots.select(
        "bucket", "node", cluster_id.alias("star"), cluster_id.alias("component")
    )
    mixed_buckets = _find_multi_cluster_buckets(non_pivots, texts, config)
    oversized = mixed_buckets.filter(col("outside") > config.crowd_blocks)
    if not oversized.isEmpty():
        pruned = _prune_oversized_buckets(
            skew_join(non_pivots, oversized, ["bucket"], "semi"), texts, config
        )
        non_pivots = materialize(
            skew_join(non_pivots, oversized, ["bucket"], "anti").unionByName(pruned),
            "thinned",
        )
        mixed_buckets = _find_multi_cluster_buckets(non_pivots, texts, config)
    tiled = replicate_to_tiles(
        skew_join(non_pivots, mixed_buckets, ["bucket"], "inner").join(texts, "node")
    )
    return for_each_tile(
        tiled, lambda tile: _find_tile_links(tile, config), _LINK_SCHEMA
    )


def _find_multi_cluster_buckets(
    members: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the block counts of each bucket that contains multiple clusters."""
    block_fraction = greatest(
        col("bytes") / config.bytes_per_block, lit(1 / config.texts_per_block)
    )
    sized = members.join(texts.select("node", "bytes"), "node")
    return materialize(
        count_blocks(sized, block_fraction).filter(col("outside") > 0), "mixed"
    )


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Drop members that cannot link, and put those that cannot link to each other in one component.

    If fractions p and q of two texts also occur in other clusters, their similarity is at most
    1 / (1/p + 1/q - 1). To reach the threshold t, both fractions must therefore be at least t, and
    one at least 2t / (1 + t).
    """
    nodes = members.select("node", "star").distinct().join(texts, "node")
    overlap = col("overlap") + 1e-6
    threshold = config.threshold
    has_low_overlap = overlap < 2 * threshold / (1 + threshold)
    return (
        members.join(
            _compute_shingle_overlaps(nodes, config.shingle_words).filter(
                overlap >= threshold
            ),
            "node",
        )
        .withColumn(
            "component", when(has_low_overlap, _PRUNED_COMPONENT).otherwise(col("star"))
        )
        .select(members.columns)
    )


def _compute_shingle_overlaps(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the fraction of each node's shingle weight shared with another cluster (``star``)."""

    def compute_shingle_weights(texts: pa.Array) -> pa.Array:
        batch_shingles = Shingles.of(texts, shingle_words)
        fractions = (
            batch_shingles.weights
            / np.bincount(batch_shingles.owners, batch_shingles.weights)[
                batch_shingles.owners
            ]
        )
        entries = to_struct_array(
            shingle=batch_shingles.hashes.view(np.int64), share=fractions
        )
        return to_list_array(entries, np.diff(batch_shingles.bounds))

    shingles = apply_text_udf(
        compute_shingle_weights, "array<struct<shingle:long,share:double>>"
    )
    node_shingles = nodes.select("node", "star", inline_outer(shingles))
    is_common = (F.min("star") != F.max("star")).alias("is_common")
    common = materialize(
        node_shingles.groupBy("shingle").agg(is_common).filter("is_common"), "common"
    )
    shared = skew_join(node_shingles, common, ["shingle"], "semi")
    return shared.groupBy("node").agg(F.sum("share").alias("overlap"))


def _find_tile_links(tile: pa.Table, config: MatchConfig) -> pa.Table:
    clusters = tile["star"].to_numpy().copy()
    pair_mask = build_pair_mask(tile) & (clusters[:, None] != clusters)
    query_rows = np.flatnonzero(pair_mask.any(axis=1))
    shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
    candidate_mask = pair_mask[query_rows] & (
        shingles.upper_bounds(query_rows) >= config.threshold
    )
    links = []
    for a, is_candidate in zip(query_rows, candidate_mask):
        for b in np.flatnonzero(is_candidate & (clusters != clusters[a])):
            if (
                clusters[a] != clusters[b]
                and shingles.similarity(a, b) >= config.threshold
            ):
                links.append({"source": clusters[a], "target": clusters[b]})
                clusters[clusters == clusters[b]] = clusters[a]
    return pa.Table.from_pylist(
        links, pa.schema({"source": pa.int64(), "target": pa.int64()})
    )
