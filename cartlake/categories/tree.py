"""Category tree traversal along the edges from ``categoryid`` to ``parentid``.

The edges are not guaranteed to form a valid tree, so every traversal handles duplicates, multiple
parents, unknown parents and cycles, at any depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from cartlake.functions.nulls import all_not_null
from cartlake.operators.copies import union_all
from cartlake.operators.graph import transitive_closure
from cartlake.operators.joins import skew_join


def deduplicate_categories(cats: DataFrame) -> DataFrame:
    """Return one row per non-null category with its minimum ``parentid``, or null if it has none."""
    valid_categories = cats.filter(all_not_null("categoryid"))
    return valid_categories.groupBy("categoryid").agg(
        F.min("parentid").alias("parentid")
    )


def get_ancestors(cats: DataFrame) -> DataFrame:
    """Pair each category with every reachable ``ancestorid``, and itself at ``distance`` 0."""
    edges = cats.filter(all_not_null("categoryid", "parentid")).select(
        "categoryid", "parentid"
    )
    closure = transitive_closure(edges.toDF("source", "target"))
    self_pairs = deduplicate_categories(cats).select("categoryid", "categoryid", lit(0))
    return closure.union(self_pairs).toDF("categoryid", "ancestorid", "distance")


def build_category_paths(cats: DataFrame) -> DataFrame:
    """Build each category's root-first ``category_path``, following the minimum parent IDs.

    A path that enters a cycle is truncated before any category repeats.
    """
    sorted_ancestors = sort_array(
        collect_list(struct("distance", "ancestorid")), asc=False
    )
    return (
        get_ancestors(deduplicate_categories(cats))
        .groupBy("categoryid")
        .agg(sorted_ancestors["ancestorid"].alias("category_path"))
    )


def diff_trees(old_cats: DataFrame, new_cats: DataFrame) -> DataFrame:
    """Return the categories ``added``, ``removed`` or ``moved`` to another parent in the new tree.

    Categories with multiple parents are compared on their minimum parent ID.
    """
    old_tree = deduplicate_categories(old_cats).select(
        "categoryid", struct("parentid").alias("old")
    )
    new_tree = deduplicate_categories(new_cats).select(
        "categoryid", struct("parentid").alias("new")
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("moved")
    )
    return (
        old_tree.join(new_tree, "categoryid", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "categoryid",
            change_type.alias("change"),
            col("old.parentid").alias("old_parent"),
            col("new.parentid").alias("new_parent"),
        )
    )


def find_tree_problems(cats: DataFrame) -> DataFrame:
    """Return one row per category and ``problem``. The result is empty for a valid tree.

    Problem types are ``repeated``, ``several_parents``, ``unknown_parent``, ``cycle`` and
    ``no_root``. Rows with a null category ID are reported as a single ``null_id`` row.
    """
    edge_counts = cats.groupBy("categoryid", "parentid").count()
    category_stats = edge_counts.groupBy("categoryid").agg(
        F.sum("count").alias("rows"),
        count("*").alias("parents"),
        bool_or(isnull("parentid")).alias("is_root"),
    )
    nodes = category_stats.filter(all_not_null("categoryid"))
    edges = edge_counts.filter(all_not_null("categoryid", "parentid"))
    ancestors = get_ancestors(cats)
    roots = nodes.filter("is_root").select(col("categoryid").alias("ancestorid"))
    connected_to_root = skew_join(ancestors, roots, ["ancestorid"], "left_semi")
    known_parents = nodes.select(col("categoryid").alias("parentid"))
    reversed_closure = ancestors.toDF("parentid", "categoryid", "distance")
    violations = {
        "null_id": category_stats.filter(isnull("categoryid")),
        "repeated": nodes.filter(col("rows") > 1),
        "several_parents": nodes.filter(col("parents") > 1),
        "unknown_parent": skew_join(edges, known_parents, ["parentid"], "left_anti"),
        "cycle": edges.join(reversed_closure, ["categoryid", "parentid"], "left_semi"),
        "no_root": nodes.join(connected_to_root, "categoryid", "left_anti"),
    }
    return union_all(
        df.select("categoryid", lit(problem).alias("problem"))
        for problem, df in violations.items()
    ).distinct()
