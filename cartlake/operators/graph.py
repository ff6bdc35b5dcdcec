"""Graph algorithms on edge lists with non-null ``source`` and ``target`` columns.

Each loop checkpoints to the shared folder, so losing an executor costs at most one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from cartlake.operators.joins import ROWS_PER_SALT_BUCKET, skew_join
from cartlake.sources.scratch import IterativeMaterializer, materialize

ITERATIONS_PER_CHECKPOINT = 5


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Each iteration doubles the maximum path length, so a depth of 1,000 takes ten iterations.
    The loop terminates on cyclic graphs because only shortest paths are extended.
    """
    is_not_self_loop = col("source") != col("target")
    paths = (
        edges.filter(is_not_self_loop)
        .select("source", "target", lit(1).alias("distance"))
        .distinct()
    )
    materializer = IterativeMaterializer("paths")
    max_distance = 1
    while True:
        paths = materializer.store(paths)
        frontier = paths.filter(col("distance") == max_distance)
        if frontier.isEmpty():
            return paths
        extended_paths = skew_join(
            frontier.select("source", col("target").alias("via")),
            paths.withColumnRenamed("source", "via"),
            ["via"],
            "inner",
        ).select("source", "target", (col("distance") + max_distance).alias("distance"))
        paths = (
            paths.unionByName(extended_paths.filter(is_not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node of its ``component``.

    Edges are treated as undirected. Alternating large-star and small-star steps (Kiveris et al.,
    2014) turn each component into a star around its smallest node. The number of edges never
    grows, and even a long chain converges in a roughly logarithmic number of iterations.
    """
    links = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    materializer = IterativeMaterializer("links")
    links = materializer.store(links.filter(col("high") != col("low")))
    while not _is_star_forest(links):
        links = materializer.store(_small_star(_large_star(links)))
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("node", "component")


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``.

    Scores start uniform. Dangling nodes (no outgoing edges) distribute their score across all
    nodes. To avoid a separate job for that in each iteration, a virtual node with a null id
    receives a copy of all contributions to dangling nodes and has an edge to every node. Each
    iteration is then a single join and a single aggregation.
    """
    edges = materialize(edges, "edges")
    nodes = materialize(_node_weights(edges, edges_per_slice), "nodes")
    node_count, dangling_count = nodes.agg(count("*"), count_if("dead_end")).first()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))
    virtual_node_buckets = 1 + node_count // edges_per_slice
    transitions = materialize(
        _transition_probabilities(edges, nodes, node_count, virtual_node_buckets),
        "flows",
    )

    uniform_score = when(isnull("node"), dangling_count / node_count).otherwise(
        1 / node_count
    )
    scores = transitions.select(
        col("target").alias("node"), col("target_slices").alias("slices")
    )
    scores = scores.distinct().withColumn("score", uniform_score)
    materializer = IterativeMaterializer("scores")
    for iteration in range(1, iterations + 1):
        replicated_scores = scores.select(
            "node", "score", explode(sequence(lit(0), col("slices") - 1)).alias("copy")
        )
        join_condition = col("source").eqNullSafe(col("node")) & (
            col("slice") == col("copy")
        )
        scores = (
            replicated_scores.join(transitions, join_condition)
            .groupBy(col("target").alias("node"), col("target_slices").alias("slices"))
            .agg(F.sum(col("score") * col("share")).alias("score"))
            .withColumn("score", (1 - damping) * uniform_score + damping * col("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materializer.store(scores)
    return scores.filter(isnotnull("node")).select("node", "score")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    joined = skew_join(
        links, _min_neighbours(links).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = skew_join(links, _min_neighbours(links), ["high"], "inner")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _node_weights(edges: DataFrame, edges_per_slice: int) -> DataFrame:
    """Return each node's outgoing weight, dangling flag and number of salt buckets (``slices``)."""
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        (count("weight") == 0).alias("dead_end"),
        (1 + floor(count("weight") / edges_per_slice)).alias("slices"),
    )


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: int, virtual_node_buckets: int
) -> DataFrame:
    """Compute each edge's transition probability (``share``), including virtual node edges."""
    sources = nodes.select(col("node").alias("source"), "out_weight", "slices")
    targets = nodes.select(
        col("node").alias("target"), col("slices").alias("target_slices"), "dead_end"
    )
    direct_edges = skew_join(
        skew_join(edges, sources, ["source"]), targets, ["target"]
    ).withColumn("share", col("weight") / col("out_weight"))
    virtual_out_edges = targets.withColumns(
        {"slices": lit(virtual_node_buckets), "share": lit(1 / node_count)}
    )
    transitions = direct_edges.unionByName(
        virtual_out_edges, allowMissingColumns=True
    ).withColumn("slice", pmod(xxhash64("target"), "slices"))
    # The virtual node always has a self-loop, even at zero weight, to keep it in every iteration.
    virtual_in_edges = (
        transitions.filter(col("dead_end") | isnull("source"))
        .groupBy("source", "slice")
        .agg(F.sum(when(col("dead_end"), col("share")).otherwise(0.0)).alias("share"))
        .withColumn("target_slices", lit(virtual_node_buckets))
    )
    return transitions.select(
        "source", "slice", "target", "target_slices", "share"
    ).unionByName(virtual_in_edges, allowMissingColumns=True)
