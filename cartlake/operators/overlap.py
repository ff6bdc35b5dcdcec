"""Overlap joins that find members with several groups in common, such as items in the same orders.

The input is a table of distinct, non-null ``group`` and ``member`` pairs. It is scanned more than
once, so materialize it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cartlake.operators.copies import union_all
from cartlake.operators.joins import skew_join, repartition_for_fanout
from cartlake.operators.ranking import top_n_per_group
from cartlake.sources.scratch import materialize

# Candidate pairs for a large group are generated on a grid of tiles to spread the work across tasks.
MEMBERS_PER_TILE = 500
MAX_TILES_PER_SIDE = 64


def overlapping_pairs(
    memberships: DataFrame, min_shared: int, members_per_tile: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Return pairs ``member`` < ``other`` with a ``shared`` group count of at least ``min_shared``.

    Enumerating every pair in every group would be quadratic in the largest group. This uses an
    exact prefix filter instead (Chaudhuri, Ganti and Kaushik, 2006): each member's prefix excludes
    its ``min_shared - 1`` largest groups, the suffix. A qualifying pair must still share a prefix
    group, while an oversized group in the suffix of all its members generates no candidates. Suffix
    groups are then counted by looking them up for the candidate pairs only.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    suffix_length = min_shared - 1
    sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    with_sizes = skew_join(memberships, sizes, ["group"], "inner")
    sort_key = struct("size", "group")
    suffixes = (
        top_n_per_group(
            with_sizes,
            ["member"],
            [desc("size"), desc("group")],
            suffix_length,
            "position",
        )
        .groupBy("member")
        .agg(sort_array(collect_list(sort_key)).alias("largest"))
    )
    prefixes = skew_join(with_sizes, suffixes, ["member"], "inner").filter(
        sort_key < col("largest")[0]
    )
    prefixes = materialize(prefixes, "offered-groups")
    other_prefixes = prefixes.withColumnsRenamed(
        {"member": "other", "largest": "other_largest"}
    )
    candidates = tiled_join(prefixes, other_prefixes, members_per_tile).filter(
        "member < other"
    )

    # The suffix that starts earlier in sort order contains every uncounted shared group.
    use_member_suffix = col("largest")[0] <= col("other_largest")[0]
    uncounted = when(use_member_suffix, col("largest")).otherwise(col("other_largest"))[
        "group"
    ]
    lookup_member = when(use_member_suffix, col("other")).otherwise(col("member"))
    pairs = candidates.groupBy(
        "member",
        "other",
        lookup_member.alias("partner"),
        *(uncounted[i].alias(f"group_{i}") for i in range(suffix_length)),
    ).agg(count("*").alias("shared"))
    for i in range(suffix_length):
        lookup = memberships.select(
            col("group").alias(f"group_{i}"),
            col("member").alias("partner"),
            lit(1).alias("found"),
        )
        pairs = (
            skew_join(pairs, lookup, [f"group_{i}", "partner"])
            .withColumn("shared", col("shared") + coalesce("found", lit(0)))
            .drop("found")
        )
    return pairs.filter(col("shared") >= min_shared).select("member", "other", "shared")


def with_group_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``member_groups`` and ``other_groups``, the group count for each side of a pair."""
    counts = memberships.groupBy("member").count()
    pairs = skew_join(pairs, counts.toDF("member", "member_groups"), ["member"])
    return skew_join(pairs, counts.toDF("other", "other_groups"), ["other"])


def overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return every sorted set of two or more ``members`` found in at least ``min_shared`` groups.

    Itemsets are extended one member at a time, from least to most frequent, as in Eclat (Zaki,
    2000). A member is a candidate only if it forms a frequent pair with the set's last member and a
    frequent set when substituted for it, so no group is ever expanded into all its pairs.
    """
    pairs = with_group_counts(overlapping_pairs(memberships, min_shared), memberships)
    by_frequency = when(
        col("member_groups") <= col("other_groups"), array("member", "other")
    ).otherwise(array("other", "member"))
    pairs = pairs.select(
        by_frequency[0].alias("member"), by_frequency[1].alias("other")
    )
    pairs = materialize(pairs, "qualifying-pairs")

    # An itemset is a prefix (``stem``) plus a last ``member``, with one occurrence per containing group.
    empty_prefix = array().cast(ArrayType(pairs.schema["member"].dataType))
    occurrences, extensions = (
        df.withColumn("stem", empty_prefix) for df in (memberships, pairs)
    )
    results = []
    while True:
        occurrences = materialize(
            _extend_sets(occurrences, extensions, memberships), "set-holders"
        )
        itemsets = occurrences.groupBy("stem", "member").agg(count("*").alias("shared"))
        itemsets = materialize(
            itemsets.filter(col("shared") >= min_shared), "qualifying-sets"
        )
        members = sort_array(array_append("stem", col("member")))
        results.append(itemsets.select(members.alias("members"), "shared"))
        if itemsets.isEmpty():
            return union_all(results)
        siblings = itemsets.select("stem", col("member").alias("other"))
        candidates = skew_join(itemsets.drop("shared"), pairs, ["member"], "inner")
        extensions = skew_join(candidates, siblings, ["other", "stem"], "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, members_per_tile: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Join each ``member`` on the left to each ``other`` on the right that has the same ``group``.

    Both sides must include the group's ``size``. Large groups are split into a grid of tiles that
    are processed in parallel.
    """
    num_tiles = least(ceil(col("size") / members_per_tile), lit(MAX_TILES_PER_SIDE))

    def assign_tiles(
        df: DataFrame, id_col: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        salted = df.withColumn(hash_axis, pmod(xxhash64(id_col), num_tiles))
        return salted.withColumn(
            replica_axis, explode(sequence(lit(0), num_tiles - 1))
        ).drop("size")

    join_keys = ["group", "row", "column"]
    left_tiles = assign_tiles(left, "member", "row", "column")
    right_tiles = assign_tiles(right, "other", "column", "row")
    return (
        repartition_for_fanout(left_tiles, join_keys)
        .join(right_tiles, join_keys)
        .drop("row", "column")
    )


def _extend_sets(
    occurrences: DataFrame, extensions: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Extend each itemset with an ``other`` member and return the groups that contain the result."""
    candidates = skew_join(occurrences, extensions, ["member", "stem"], "inner").select(
        array_append("stem", col("member")).alias("stem"),
        col("other").alias("member"),
        "group",
    )
    return skew_join(candidates, memberships, ["group", "member"], "left_semi")
