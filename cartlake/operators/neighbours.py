"""Nearest neighbours and connectivity for data with huge groups, such as crawler carts.

Members that share two huge groups all overlap pairwise, which yields too many pairs to enumerate.
Top-k and connected-component jobs need only a small subset of those pairs. Pairs that share a
regular group are found as usual. For the rest, members with the same huge groups and the same
total group count are interchangeable, and are processed as one *equivalence class*.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from cartlake.operators.joins import skew_join, repartition_for_fanout
from cartlake.operators.overlap import tiled_join, overlapping_pairs
from cartlake.operators.ranking import top_n_per_group, with_global_rank
from cartlake.sources.scratch import materialize

# Groups with more members than this are treated as huge. The threshold does not affect results.
HUGE_GROUP_SIZE = 1_000

# Oversampling factor for the initial candidates that set each class's similarity threshold.
CANDIDATE_FACTOR = 8


def nearest_pairs(
    memberships: DataFrame,
    min_shared: int,
    k: int,
    huge_threshold: int = HUGE_GROUP_SIZE,
) -> DataFrame:
    """Return a subset of :func:`overlapping_pairs` that includes each member's top ``k`` neighbours.

    Neighbours are ranked by Jaccard similarity, with ties broken by the smaller member.
    """
    return _find_pairs(
        memberships,
        min_shared,
        huge_threshold,
        lambda members: _nearest_in_huge_groups(members, min_shared, k),
    )


def connecting_pairs(
    memberships: DataFrame, min_shared: int, huge_threshold: int = HUGE_GROUP_SIZE
) -> DataFrame:
    """Return ``member``, ``other`` edges that preserve the components of :func:`overlapping_pairs`."""
    pairs = _find_pairs(
        memberships,
        min_shared,
        huge_threshold,
        lambda members: _star_edges(members, min_shared),
    )
    return pairs.drop("shared")


def _find_pairs(
    memberships: DataFrame,
    min_shared: int,
    huge_threshold: int,
    find_huge_group_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    sizes = memberships.groupBy("group").count()
    huge_groups = materialize(
        sizes.filter(col("count") > huge_threshold), "huge-groups"
    )
    if huge_groups.count() < min_shared:
        return overlapping_pairs(memberships, min_shared)

    # Collect each member's huge groups as an array of size ranks, smallest first.
    ranked = skew_join(
        memberships,
        with_global_rank(huge_groups, ["count", "group"], "rank"),
        ["group"],
    )
    members = ranked.groupBy("member").agg(
        count("*").alias("groups"), sort_array(collect_list("rank")).alias("huge")
    )
    members = materialize(members.filter(size("huge") > 0), "members-of-huge-groups")
    huge_group_pairs = find_huge_group_pairs(
        members.filter(size("huge") >= min_shared)
    ).select(
        least("member", "other").alias("member"),
        greatest("member", "other").alias("other"),
        "shared",
    )
    # A pair may be found more than once. Keep the highest count, which covers all its groups.
    return (
        _pairs_in_regular_groups(ranked, members)
        .unionByName(huge_group_pairs.filter("member < other"))
        .groupBy("member", "other")
        .agg(F.max("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def _pairs_in_regular_groups(ranked: DataFrame, members: DataFrame) -> DataFrame:
    """Return exact overlap counts for pairs that share a regular group and may share another.

    The huge groups are merged into one, which the prefix filter never expands.
    """
    merged_group_id = ranked.filter(isnotnull("rank")).agg(F.min("group")).scalar()
    regular = ranked.filter(isnull("rank")).select("group", "member")
    merged = materialize(
        regular.union(members.select(merged_group_id, "member")), "merged-groups"
    )
    huge_by_member = members.select("member", "huge")
    pairs = skew_join(
        overlapping_pairs(merged, min_shared=2), huge_by_member, ["member"]
    )
    pairs = skew_join(pairs, huge_by_member.toDF("other", "other_huge"), ["other"])
    correction = when(
        isnotnull("huge") & isnotnull("other_huge"), _shared_huge_group_count() - 1
    ).otherwise(0)
    return pairs.select("member", "other", (col("shared") + correction).alias("shared"))


def _star_edges(members: DataFrame, min_shared: int) -> DataFrame:
    """Link members to their class's smallest member, and that to each group combination's smallest."""
    classes = members.groupBy("huge").agg(F.min("member").alias("other"))
    exploded = repartition_for_fanout(classes, ["other"]).select(
        col("other").alias("member"), "huge"
    )
    group_cols = [f"group_{i}" for i in range(min_shared)]
    for i, name in enumerate(group_cols):
        exploded = exploded.withColumn(name, explode("huge"))
        exploded = (
            exploded.filter(col(name) > col(group_cols[i - 1])) if i else exploded
        )
    centres = exploded.groupBy(group_cols).agg(F.min("member").alias("other"))
    edges = skew_join(members, classes, ["huge"]).select("member", "other")
    edges = edges.union(
        skew_join(exploded, centres, group_cols).select(edges.columns).distinct()
    )
    return edges.withColumn("shared", lit(min_shared))


def _nearest_in_huge_groups(members: DataFrame, min_shared: int, k: int) -> DataFrame:
    """Return each member's nearest neighbours, counting only huge groups as shared.

    Shared regular groups can only increase similarity, so a member that is omitted here and shares
    no regular group cannot be in the true top ``k``. One extra neighbour is kept because the result
    may include the member itself.
    """
    limit = k + 1
    top_members = top_n_per_group(
        members, ["huge", "groups"], ["member"], limit, "position"
    )
    classes = top_members.groupBy("huge", "groups").agg(
        F.min("member").alias("member"), collect_list("member").alias("firsts")
    )
    classes = materialize(
        classes.withColumn("bits", _rank_bitmask(col("huge"))), "classes"
    )
    others = classes.withColumnsRenamed(
        {name: f"other_{name}" for name in classes.columns}
    )
    others = others.withColumnRenamed("other_member", "other")

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        overlapping = pairs.withColumn("shared", _shared_huge_group_count()).filter(
            col("shared") >= min_shared
        )
        similarity = _jaccard_similarity(col("shared")).alias("similarity")
        scored = overlapping.select("member", "shared", similarity, "other_firsts")
        scored = scored.withColumn("other", explode("other_firsts")).drop(
            "other_firsts"
        )
        order_by = [desc("similarity"), "other"]
        return top_n_per_group(scored, ["member"], order_by, limit, "position")

    # Classes adjacent in sort order tend to be similar, so their scores give a pruning threshold.
    ranked = with_global_rank(classes, ["huge", "groups"], "rank")
    blocks = ranked.select(
        "member", floor(col("rank") / (CANDIDATE_FACTOR * limit)).alias("page")
    )
    block_pairs = repartition_for_fanout(classes.join(blocks, "member"), ["page"]).join(
        others.join(blocks.toDF("other", "page"), "other"), "page"
    )
    thresholds = (
        select_top_matches(block_pairs)
        .filter(col("position") == limit)
        .select("member", "similarity", "other")
    )
    queries = classes.join(
        thresholds.toDF("member", "bar", "last"), "member", "left"
    ).fillna(0, "bar")

    matches = select_top_matches(
        _candidate_pairs(materialize(queries, "seekers"), others, min_shared)
    )
    matches = matches.join(classes, "member").select(
        "huge", "groups", "other", "shared"
    )
    return skew_join(members, matches, ["groups", "huge"], "inner")


def _candidate_pairs(
    queries: DataFrame, others: DataFrame, min_shared: int
) -> DataFrame:
    """Return distinct class pairs that may beat the query class's similarity threshold, ``bar``.

    Prefix filter: the threshold implies a minimum overlap, so a match must share one of the class's
    smallest groups. Bitmap filter: each bit set only in the query class marks an unshared group,
    which gives an upper bound on the overlap.
    """
    inverted_index = others.withColumn("group", explode("other_huge"))
    sizes = inverted_index.groupBy("group").agg(count("*").alias("size"))
    threshold = col("bar")
    min_overlap = greatest(ceil(threshold * col("groups") - 1e-9), lit(min_shared))
    prefix = F.slice(
        "huge", 1, greatest(size("huge") - min_overlap + 1, lit(0)).cast("int")
    )
    probes = queries.drop("firsts").withColumn("group", explode(prefix))
    pairs = tiled_join(
        skew_join(probes, sizes, ["group"]), skew_join(inverted_index, sizes, ["group"])
    )

    min_unshared = bit_count(col("bits").bitwiseAND(bitwise_not("other_bits")))
    upper_bound = _jaccard_similarity(
        least(size("huge") - min_unshared, size("other_huge"))
    )
    is_candidate = (upper_bound > threshold) | (
        (upper_bound == threshold) & (col("other") <= col("last"))
    )
    first_shared = array_min(array_intersect("huge", "other_huge"))
    return pairs.filter(when(is_candidate, first_shared == col("group")))


def _rank_bitmask(ranks: Column) -> Column:
    """Encode a set of ranks as a 64-bit mask, setting bit ``rank % 64`` for each."""
    one = lit(1).cast("long")
    bits = transform(
        ranks, lambda n: call_function("shiftleft", one, (n % 64).cast("int"))
    )
    return aggregate(bits, one - 1, lambda acc, bit: acc.bitwiseOR(bit))


def _shared_huge_group_count() -> Column:
    return size(array_intersect("huge", "other_huge"))


def _jaccard_similarity(shared: Column) -> Column:
    return shared / (col("groups") + col("other_groups") - shared)
