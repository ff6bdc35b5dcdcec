"""Test category jobs on a small malformed tree against hand-computed results."""

import pytest

from cartlake.categories import rollups, tree
from tests.support import (
    assert_rows_equal,
    make_cats_df,
    make_events_df,
    millis,
    make_props_df,
)

# A diamond under root 1, an orphaned branch, a cycle, and a row with a null ID.
CATEGORY_TREE = [
    (1, None),
    (2, 1),
    (3, 1),
    (4, 2),
    (4, 3),
    (5, 404),
    (6, 7),
    (7, 6),
    (None, 1),
]
ITEM_CATEGORIES = {10: "4", 11: "2", 12: "5", 13: "404", 14: "6", 15: "junk"}


@pytest.fixture
def cats(spark):
    return make_cats_df(spark, CATEGORY_TREE)


@pytest.fixture
def props(spark):
    rows = [
        (millis(), item, "categoryid", value) for item, value in ITEM_CATEGORIES.items()
    ]
    return make_props_df(spark, rows)


def test_subtree_rollup_excludes_unknown_categories_and_does_not_double_count(
    spark, cats, props
):
    purchases = [(millis(), 9, "transaction", item, 1) for item in (10, 11, 13)]
    totals = rollups.aggregate_subtree_activity(
        cats, make_events_df(spark, purchases), props
    )
    expected_with_purchases = [(1, 2, 2, 1), (2, 2, 2, 1), (3, 1, 1, 1), (4, 1, 1, 1)]
    assert_rows_equal(
        totals.select("categoryid", "item_count", "purchased", "buyers"),
        [*expected_with_purchases, (5, 1, 0, 0), (6, 1, 0, 0), (7, 1, 0, 0)],
    )


def test_paths_follow_min_parent_id_and_stop_at_cycles(cats, props):
    assert_rows_equal(
        rollups.build_item_paths(cats, props).select("itemid", "category_path"),
        [(10, [1, 2, 4]), (11, [1, 2]), (12, [404, 5]), (13, [404]), (14, [7, 6])],
    )


def test_find_tree_problems_reports_every_problem(cats):
    problems = {
        "null_id": [None],
        "repeated": [4],
        "several_parents": [4],
        "unknown_parent": [5],
        "cycle": [6, 7],
        "no_root": [5, 6, 7],
    }
    expected = [
        (category, name)
        for name, categories in problems.items()
        for category in categories
    ]
    assert_rows_equal(tree.find_tree_problems(cats), expected)


def test_diff_trees_distinguishes_roots_from_missing_categories(spark):
    old_tree = make_cats_df(spark, [(1, None), (2, None), (3, 1), (4, 1)])
    new_tree = make_cats_df(spark, [(1, None), (3, None), (4, 1), (4, 3), (5, None)])
    assert_rows_equal(
        tree.diff_trees(old_tree, new_tree),
        [(2, "removed", None, None), (3, "moved", 1, None), (5, "added", None, None)],
    )
