"""Test operators against brute-force results, forcing salting and chunking on small inputs."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from cartlake.operators import copies, graph, history, joins, overlap, ranking
from cartlake.operators.histograms import histogram_percentiles
from cartlake.operators.neighbours import connecting_pairs, nearest_pairs
from tests import brute_force
from tests.support import assert_rows_equal, timestamp_at, day, collect_rows, table


def make_edges_df(spark, edges):
    return table(spark, "source bigint, target bigint", edges)


def make_memberships_df(spark, groups: dict):
    rows = [(group, member) for group, members in groups.items() for member in members]
    return table(spark, "group bigint, member bigint", rows)


def make_random_groups(seed: int) -> dict:
    """Generate many small groups with tied sizes, plus two containing almost all members."""
    rng = random.Random(seed)
    groups = {n: rng.sample(range(-3, 11), rng.randint(1, 5)) for n in range(40)}
    return groups | {100: range(-3, 10), 101: range(-1, 11)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = table(
        spark, "key int, a int", [(1, 1), (1, 1), (2, 2), (3, 3), (None, 4)]
    )
    right_df = table(spark, "key int, b int", [(1, 10), (2, 20), (2, 21), (None, 30)])
    assert_rows_equal(
        joins.skew_join(left_df, right_df, ["key"], how),
        collect_rows(left_df.join(right_df, "key", how)),
    )


def test_skew_join_matches_int_and_bigint_keys(spark):
    left_df = table(spark, "key bigint", [(1,)])
    right_df = table(spark, "key int, b int", [(1, 10)])
    assert_rows_equal(joins.skew_join(left_df, right_df, ["key"]), [(1, 10)])


@pytest.mark.parametrize("sizes", [[(1, 90), (2, 3)], [(3, 10**12), (404, 50)], []])
def test_salted_join_matches_left_join_regardless_of_size_estimates(spark, sizes):
    rows = [(1, n % 7) for n in range(90)] + [
        (2, 0),
        (3, 0),
        (4, 0),
        (None, 0),
        (None, 1),
    ]
    left_df = table(spark, "key int, a int", rows)
    right_df = table(
        spark, "key int, b int", [(1, 10), (1, 11), (2, 20), (3, 30), (None, 40)]
    )
    key_counts_df = table(spark, "key int, key_rows bigint", sizes)
    joined_df = joins.salted_join(
        left_df, right_df, ["key"], key_counts_df, rows_per_slice=10
    )
    assert_rows_equal(joined_df, collect_rows(left_df.join(right_df, "key", "left")))


def test_count_and_explode_duplicates_round_trip(spark):
    rows = [(1, "a")] * 25 + [(1, None)] * 10 + [(None, None)] * 11 + [(2, "")]
    counts_df = copies.count_duplicates(table(spark, "a int, b string", rows))
    assert counts_df.count() == 4
    assert_rows_equal(copies.explode_duplicates(counts_df, chunk=10), rows)


def test_as_of_join_uses_latest_value_even_if_null(spark):
    prices_df = table(
        spark, "key int, date date, price int", [(1, day(1), 5), (1, day(3), None)]
    )
    left_rows = [(1, day(n)) for n in range(5)] + [
        (1, day(2)),
        (1, None),
        (2, day(2)),
        (None, day(2)),
    ]
    joined_df = history.join_as_of(
        table(spark, "key int, date date", left_rows), prices_df, "key"
    )
    expected_prices = [None, 5, 5, None, None, 5, None, None, None]
    assert_rows_equal(
        joined_df, [(*row, price) for row, price in zip(left_rows, expected_prices)]
    )


def test_validity_intervals_treat_nulls_as_equal_and_restart_when_value_recurs(spark):
    values = [None, None, "a", "a", None, "a"]
    rows = [(1, day(n), value) for n, value in enumerate(values)]
    assert_rows_equal(
        history.build_validity_intervals(
            table(spark, "key int, date date, v string", rows), ["key"], ["v"]
        ),
        [
            (1, day(0), day(2), None),
            (1, day(2), day(4), "a"),
            (1, day(4), day(5), None),
            (1, day(5), None, "a"),
        ],
    )


def test_global_running_totals_accumulate_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(
        ((n, 1 if n % 3 else n % 11) for n in range(300)), key=lambda r: (-r[1], r[0])
    )
    totals_df = ranking.with_global_running_totals(
        table(spark, "id int, amount bigint", rows),
        [desc("amount"), "id"],
        rank=lit(1),
        so_far=col("amount") * 10**9,
    )
    expected_totals = accumulate(amount * 10**9 for _, amount in rows)
    assert_rows_equal(
        totals_df,
        [
            (*row, n + 1, total)
            for n, (row, total) in enumerate(zip(rows, expected_totals))
        ],
    )


def test_percentiles_are_discrete_and_ignore_nulls(spark):
    rows = [(1, 5, 99), (1, 9, 1), (2, 5, 98), (2, 9, 1), (2, None, 500), (3, None, 1)]
    histogram_df = table(spark, "key int, value int, n bigint", rows)
    percentiles_df = histogram_percentiles(
        histogram_df, ["key"], "value", "n", {"p99": 99}
    )
    assert_rows_equal(percentiles_df, [(1, 5), (2, 9), (3, None)])


@pytest.mark.parametrize(("seed", "min_shared"), [(1, 2), (2, 3), (3, 4)])
def test_overlapping_pairs_match_brute_force(spark, seed, min_shared):
    groups = make_random_groups(seed)
    pairs_df = overlap.overlapping_pairs(
        make_memberships_df(spark, groups), min_shared, members_per_tile=4
    )
    counts = brute_force.shared_counts(groups, sizes=[2])
    assert_rows_equal(
        pairs_df, [(*pair, n) for pair, n in counts.items() if n >= min_shared]
    )


@pytest.mark.parametrize(
    ("huge_groups", "min_shared", "nearest"),
    [(2, 2, 3), (4, 3, 2), (20, 2, 1), (70, 2, 2)],
)
def test_pair_pruning_preserves_nearest_neighbours_and_connected_components(
    spark, huge_groups, min_shared, nearest
):
    rng = random.Random(huge_groups)
    sizes = [rng.randint(1, 4) for _ in range(50)] + [45] * huge_groups
    groups = {
        group: rng.sample(range(-10, 60), size) for group, size in enumerate(sizes)
    }
    counts = brute_force.shared_counts(groups, sizes=[2])
    all_pairs = {
        pair: shared for pair, shared in counts.items() if shared >= min_shared
    }
    memberships_df = make_memberships_df(spark, groups)
    pair_rows = collect_rows(nearest_pairs(memberships_df, min_shared, nearest, 20))
    retained_pairs = {(member, other): shared for member, other, shared in pair_rows}
    assert (
        len(retained_pairs) == len(pair_rows)
        and retained_pairs.items() < all_pairs.items()
    )
    assert brute_force.nearest(retained_pairs, groups, nearest) == brute_force.nearest(
        all_pairs, groups, nearest
    )
    edges = set(collect_rows(connecting_pairs(memberships_df, min_shared, 20)))
    assert edges < all_pairs.keys() and brute_force.connected_components(
        edges
    ) == brute_force.connected_components(all_pairs)


def test_overlapping_sets_match_brute_force_for_all_sizes(spark):
    groups = make_random_groups(4)
    counts = brute_force.shared_counts(groups, sizes=range(2, 14))
    sets_df = overlap.overlapping_sets(make_memberships_df(spark, groups), 3)
    assert_rows_equal(
        sets_df, [(members, n) for members, n in counts.items() if n >= 3]
    )


def test_transitive_closure_handles_long_paths_and_cycles(spark):
    edges = [(n, n + 1) for n in range(70)] + [(70, 60), (5, 30), (3, 3), (0, 1)]
    expected = []
    for start in range(71):
        distances, frontier = {}, {start}
        while frontier:
            distances |= dict.fromkeys(
                frontier, max(distances.values(), default=-1) + 1
            )
            frontier = {
                target for source, target in edges if source in frontier
            } - distances.keys()
        expected += [
            (start, end, distance)
            for end, distance in distances.items()
            if end != start
        ]
    assert_rows_equal(graph.transitive_closure(make_edges_df(spark, edges)), expected)


def test_connected_components_handles_long_chains_with_random_node_ids(spark):
    nodes = random.Random(5).sample(range(-200, 200), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = graph.connected_components(
        make_edges_df(spark, [*edges, edges[0][::-1], (999, 999)])
    )
    assert_rows_equal(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(0, n, n) for n in range(1, 12)]
        + [(1, 2, 3), (2, 0, 1), (-7, 0, 2), (3, 11, 1)],
        [(1, 2, 1), (2, 1, 5), (3, 1, 1)],
    ],
    ids=["hub-and-dead-ends", "no-dead-end"],
)
def test_page_rank_matches_reference_implementation(spark, edges):
    edges_df = table(spark, "source bigint, target bigint, weight bigint", edges)
    scores_df = graph.page_rank(edges_df, iterations=7, damping=0.85, edges_per_slice=3)
    assert_rows_equal(scores_df, brute_force.page_rank(edges, 7, 0.85).items())
