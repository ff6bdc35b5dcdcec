"""Tests for model predictions and data leakage on small datasets with malformed rows."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_millis

from cartlake.catalog import get_area_queries
from cartlake.models import (
    cart_conversion,
    categorisation,
    embeddings,
    forecast,
    item_sales,
    recommendations,
    segments,
)
from cartlake.models.common import events_before
from cartlake.sources.exports import Exports
from tests.brute_force import page_rank
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    day,
    make_events_df,
    lake_rows,
    millis,
    make_props_df,
    collect_rows,
)

CUTOFF = date(2024, 4, 22)

# Events with a null timestamp, visitor ID or item ID, or an unknown event type.
EDGE_CASE_EVENTS = [(None, 1, "view", 1, None), (millis(), None, "view", 1, None)]
EDGE_CASE_EVENTS += [
    (millis(), 1, "view", None, None),
    (millis(), 1, "View", 404, None),
]


@pytest.fixture
def exports(spark, odd_exports) -> Exports:
    return Exports(spark, odd_exports)


def make_view_events(items_by_visitor: dict, days: int = 0) -> list[tuple]:
    """Build view events for each visitor's items, spaced one minute apart."""
    return [
        (millis(60 * minute, days), visitor, "view", item, None)
        for visitor, items in items_by_visitor.items()
        for minute, item in enumerate(items)
    ]


@pytest.mark.parametrize("query", [*get_area_queries("models").values()])
def test_empty_exports_return_no_rows(spark, empty_exports, query):
    assert query(spark, empty_exports).count() == 0


def test_sale_scores_use_saved_model_without_data_leakage(exports, tmp_path):
    pre_cutoff_dfs = events_before(exports.events, CUTOFF), exports.props.filter(
        col("date") < CUTOFF
    )
    item_sales.train(*pre_cutoff_dfs, CUTOFF, f"{tmp_path}/past")
    item_sales.train(exports.events, exports.props, CUTOFF, f"{tmp_path}/all")
    baseline_scores = dict(
        collect_rows(item_sales.score(*pre_cutoff_dfs, CUTOFF, f"{tmp_path}/past"))
    )
    full_scores_df = item_sales.score(
        exports.events, exports.props, CUTOFF, f"{tmp_path}/all"
    )
    assert dict(collect_rows(full_scores_df)) == pytest.approx(baseline_scores)
    item_rows = lake_rows(
        f"SELECT itemid FROM lake_events WHERE date < '{CUTOFF}'", exports.folder
    )
    assert baseline_scores.keys() == {item for (item,) in item_rows} - {None}
    assert all(0 <= probability <= 1 for probability in baseline_scores.values())


def test_cart_score_uses_only_data_available_before_add_to_cart(spark, exports):
    def score_addition(events_df, props_df) -> list[tuple]:
        addition_df = make_events_df(
            spark, [(millis(3600, days=112), 1, "addtocart", 2, None)]
        )
        events_df = events_df.drop("delivered").unionByName(addition_df)
        scores = collect_rows(
            cart_conversion.score_additions(events_df, props_df, day(91), day(113))
        )
        return [
            row[3:] for row in scores if row[:3] == (1, 2, timestamp_at(3600, days=112))
        ]

    purchase_df = make_events_df(
        spark, [(millis(3600, days=119), 1, "transaction", 2, None)]
    )
    all_events_df = exports.events.drop("delivered").unionByName(purchase_df)
    prior_events_df = exports.events.filter(
        unix_millis("timestamp") < millis(3600, days=112)
    )
    ((baseline_score, converted),) = score_addition(
        prior_events_df, exports.props.filter(col("date") < day(112))
    )
    assert 0 < baseline_score < 1 and not converted
    assert score_addition(all_events_df, exports.props) == [
        (pytest.approx(baseline_score), True)
    ]


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def get_baseline_views(days: int) -> int:
        return 1 + days % 7

    views_by_day = {days: get_baseline_views(days) for days in range(42)} | {
        17: 90,
        43: 50,
    }
    events = [
        (millis(days=days), 1, "view", item, None)
        for days, count in views_by_day.items()
        for item in [2, 3, 3] * count
    ]
    props = [(millis(), 2, "categoryid", "20"), (millis(), 3, "categoryid", " 30.0")]
    props += [
        (millis(days=42), 2, "categoryid", "30"),
        (millis(), 1, "categoryid", "junk"),
    ]
    forecast_df = forecast.forecast_views(
        make_events_df(spark, events + EDGE_CASE_EVENTS),
        make_props_df(spark, props),
        day(42),
    )
    expected = [
        (
            category,
            day(days),
            float(multiplier * get_baseline_views(days)),
            multiplier * views_by_day.get(days, 0),
        )
        for category, multiplier in ((20, 1), (30, 2))
        for days in range(42, 56)
    ]
    assert_rows_equal(forecast_df, expected)


def test_category_suggestions_use_full_text_and_exclude_labels_from_features(spark):
    def make_item_props(itemid: int, days: int, **properties) -> list[tuple]:
        return [
            (millis(days=days), itemid, name, value)
            for name, value in properties.items()
        ]

    props = [
        *make_item_props(1, 0, categoryid="10", title="Oak table", CategoryID="ten"),
        *make_item_props(2, 0, categoryid="20", title="Wool sock"),
        *make_item_props(3, 0, categoryid="20", title="Silk sock", brand=None),
        *make_item_props(4, 50, categoryid="20", description="very " * 20_000 + "OAK"),
        *make_item_props(5, 0, categoryid="junk", title="table"),
        *make_item_props(6, 50, CategoryID="ten", title="unheard of"),
        (None, 7, None, None),
        (millis(), None, "title", "table"),
    ]
    assert_rows_equal(
        categorisation.suggest_categories(make_props_df(spark, props), day(31)),
        [(4, 10, 20), (5, 10, None), (6, 20, None), (7, 20, None)],
    )


def test_category_features_include_digits_common_tokens_and_similarly_named_properties(
    spark,
):
    training_rows = [(n, "categoryid", str(n)) for n in range(100)] + [
        (100, "categoryid", "0")
    ]
    training_rows += [(n, "title", "common") for n in range(10, 100)]
    training_rows += [
        (1, "model", "X200"),
        (2, "model", "X300"),
        (3, "code", "4711"),
        (4, "code", "4712"),
    ]
    training_rows += [
        (5, "supplier_categoryid_name", "lamps"),
        (6, " CategoryID\t", "giveaway"),
    ]
    unlabelled_rows = [
        (201, "model", "x300"),
        (202, "note", "4712"),
        (203, "note", "common"),
    ]
    unlabelled_rows += [(204, "note", "lamps"), (205, "note", "giveaway")]
    props_df = make_props_df(
        spark, [(millis(), *row) for row in training_rows + unlabelled_rows]
    )
    suggestions_df = categorisation.suggest_categories(props_df, day(31)).drop(
        "known_category"
    )
    assert_rows_equal(
        suggestions_df, [(201, 2), (202, 4), (203, 10), (204, 5), (205, 0)]
    )


def test_recommendations_fall_back_to_best_sellers_and_exclude_seen_items(spark):
    large_id = 2**62
    visits = {
        1: [1],
        2: [1, large_id],
        3: [3],
        4: [3],
        5: [3, 4],
        6: [1, large_id, 3, 4],
    }
    history_df = make_events_df(
        spark,
        make_view_events(visits) + make_view_events(visits, days=1) + EDGE_CASE_EVENTS,
    )
    ranked_rows = collect_rows(
        recommendations.recommend(history_df, count=2).orderBy("item_rank")
    )
    recommended_items = {
        v: [item for visitor, _, item, _ in ranked_rows if visitor == v] for v in visits
    }
    assert recommended_items == {
        1: [large_id, 3],
        2: [3, 4],
        3: [4, large_id],
        4: [4, large_id],
        5: [large_id, 1],
        6: [],
    }


def test_item_rules_include_every_neighbour(spark):
    visits = dict(enumerate([[1, 2]] * 6 + [[3, 1]] * 2 + [[1, 4]]))
    rules_df = recommendations.item_rules(
        make_events_df(spark, make_view_events(visits) * 2)
    )
    hub_rules = [(1, 2, 6 / 10, 1), (1, 3, 2 / 10, 2), (1, 4, 1 / 10, 3)]
    assert_rows_equal(
        rules_df, [*hub_rules, (2, 1, 6 / 7, 1), (3, 1, 2 / 3, 1), (4, 1, 1 / 2, 1)]
    )


def test_top_ten_recommendations_match_brute_force_with_hub_item(spark):
    rng = np.random.default_rng(0)
    visits = {n: [0, n] for n in range(1, 300)} | {300: [0], 301: list(range(200))}
    visits |= {n: rng.choice(300, size=6).tolist() for n in range(400, 500)}
    history_df = make_events_df(spark, make_view_events(visits))
    rules = collect_rows(recommendations.item_rules(history_df))
    scores = {visitor: Counter() for visitor in visits}
    for visitor, item, interest in collect_rows(
        recommendations.visitor_interests(history_df)
    ):
        candidates = {
            target: interest * confidence
            for source, target, confidence, _ in rules
            if source == item
        }
        scores[visitor] |= {
            target: score
            for target, score in candidates.items()
            if target not in visits[visitor]
        }
    expected = [
        (visitor, rank, *candidate)
        for visitor, candidates in scores.items()
        for rank, candidate in enumerate(
            sorted(candidates.items(), key=lambda x: (-x[1], x[0]))[:10], 1
        )
    ]
    assert sum(row[0] == 300 for row in expected) == 10
    assert_rows_equal(
        recommendations.recommend(history_df).filter("score > 0"), expected
    )


def test_segments_separate_activity_levels_with_fewer_levels_than_clusters(spark):
    views_by_item = {1: 0, 2: 2, 3: 2, 4: 500, 2**62: 500}
    rows = [
        (millis(), 1, "view", item, None)
        for item, n in views_by_item.items()
        for _ in range(n)
    ]
    segments_df = segments.item_segments(make_events_df(spark, rows + EDGE_CASE_EVENTS))
    assert_rows_equal(
        segments_df.select("itemid", "views", "segment"),
        [(404, 0, 0), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 500, 2), (2**62, 500, 2)],
    )


def test_co_viewed_items_have_most_similar_embeddings(spark):
    rng = np.random.default_rng(0)
    item_groups = [[(group << 40) + n for n in range(5)] for group in range(-3, 3)]
    visits = {
        visitor: rng.permutation(item_groups[visitor % 6]).tolist()
        for visitor in range(2, 122)
    }
    rows = collect_rows(
        embeddings.item_embeddings(
            make_events_df(spark, make_view_events(visits) + EDGE_CASE_EVENTS)
        )
    )
    vectors = {item: np.array(vector) for item, vector, _ in rows}
    isolated_items = {
        item
        for _, _, event_type, item, _ in EDGE_CASE_EVENTS
        if event_type == "view" and item is not None
    }
    assert vectors.keys() == isolated_items.union(*item_groups)
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-6)
    for group in item_groups:
        for item in group:
            nearest = sorted(vectors, key=lambda other: -vectors[item] @ vectors[other])
            assert set(nearest[:5]) == set(group)
