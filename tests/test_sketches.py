"""Test that sketch estimates match exact results within their error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cartlake.sketches import audiences, frequencies, queries
from tests.support import (
    assert_rows_equal,
    day,
    make_events_df,
    lake_rows,
    millis,
    collect_rows,
)


@pytest.fixture(params=["odd_exports", "empty_exports", "shop_exports"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def test_item_visitors(spark, folder):
    visitors_by_item = group_by_key(
        lake_rows("SELECT itemid, visitorid FROM lake_events", folder)
    )
    estimates = collect_rows(queries.approx_item_visitors(spark, folder))
    assert sorted(item for item, *_ in estimates) == sorted(
        visitors_by_item.keys() - {None}
    )
    for item, event_count, visitor_count in estimates:
        assert event_count == len(visitors_by_item[item])
        assert visitor_count == pytest.approx(
            len(set(visitors_by_item[item]) - {None}), rel=0.05, abs=2
        )


def test_active_visitors(spark, folder):
    visitor_days = lake_rows("SELECT DISTINCT date, visitorid FROM lake_events", folder)
    visitors_by_date = group_by_key(row for row in visitor_days if None not in row)
    estimates = collect_rows(queries.approx_active_visitors(spark, folder))
    assert sorted(end_date for end_date, *_ in estimates) == sorted(visitors_by_date)
    for end_date, *counts in estimates:
        for window_days, count in zip((1, 7, 28), counts, strict=True):
            window_visitors = (
                ids
                for date, ids in visitors_by_date.items()
                if 0 <= (end_date - date).days < window_days
            )
            assert count == pytest.approx(
                len(set().union(*window_visitors)), rel=0.05, abs=3
            )


def test_sketches_of_late_arriving_events_can_be_appended(spark):
    def build_sketches(*visits):
        rows = [
            (millis(days=days), visitor, "view", 1, None) for days, visitor in visits
        ]
        return audiences.daily_visitor_sketches(make_events_df(spark, rows))

    sketches_df = build_sketches((0, 1), (6, 2), (7, 3)).union(
        build_sketches((0, 1), (0, 4))
    )
    assert_rows_equal(
        audiences.active_visitors(sketches_df),
        [(day(0), 2, 2, 2), (day(6), 1, 3, 3), (day(7), 1, 2, 4)],
    )


def test_audience_overlap(spark, folder):
    visits = lake_rows(
        "SELECT categoryid, visitorid FROM lake_events JOIN item_categories USING (itemid)",
        folder,
    )
    visitors_by_category = group_by_key(row for row in visits if None not in row)
    top_categories = sorted(
        visitors_by_category,
        key=lambda category: (-len(visitors_by_category[category]), category),
    )[:20]
    estimates = collect_rows(queries.approx_audience_overlap(spark, folder))
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(top_categories), 2)
    )
    for category_a, category_b, intersection_size, union_size in estimates:
        visitors_a = set(visitors_by_category[category_a])
        visitors_b = set(visitors_by_category[category_b])
        tolerance = max(3, 0.05 * len(visitors_a | visitors_b))
        assert intersection_size == pytest.approx(
            len(visitors_a & visitors_b), abs=tolerance
        )
        assert union_size == pytest.approx(len(visitors_a | visitors_b), abs=tolerance)


def test_audience_sketches_stay_accurate_and_compact_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id div 300000 * 86400) AS timestamp",
        "id % 400000 AS visitorid",
        "id div 300000 AS itemid",
    )
    props_df = spark.range(2).selectExpr(
        "id AS itemid",
        "'categoryid' AS property",
        "string(id) AS value",
        "current_date() AS date",
    )
    ((_, _, intersection_size, union_size),) = collect_rows(
        audiences.audience_overlap(events_df, props_df)
    )
    assert (intersection_size, union_size) == pytest.approx(
        (200_000, 400_000), rel=0.05
    )
    sketches_df = audiences.daily_visitor_sketches(events_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] <= 17_000
    _, *second_day_counts = max(collect_rows(audiences.active_visitors(sketches_df)))
    assert second_day_counts == pytest.approx([300_000, 400_000, 400_000], rel=0.05)


def test_heavy_hitters(spark, folder):
    expected = []
    for column in ("itemid", "visitorid"):
        counts = Counter(
            key for (key,) in lake_rows(f"SELECT {column} FROM lake_events", folder)
        )
        del counts[None]
        threshold = 0.005 * counts.total()
        expected += [(column, key, n) for key, n in counts.items() if n >= threshold]
    assert_rows_equal(queries.approx_heavy_hitters(spark, folder), expected)


def test_heavy_hitter_at_threshold_is_detected_in_mostly_null_column(spark):
    key_expr = "CASE WHEN id % 4000 = 0 THEN -1 WHEN id % 20 = 0 THEN id END AS key"
    keys_df = spark.range(400_000, numPartitions=7).selectExpr(key_expr)
    assert_rows_equal(frequencies.heavy_hitters(keys_df, ["key"]), [("key", -1, 100)])


def test_dwell_quantiles(spark, folder):
    views = lake_rows(
        """
        SELECT v.itemid, epoch(n.ts) - epoch(v.ts) AS dwell
        FROM lake_events v ASOF JOIN lake_events n ON n.visitorid = v.visitorid AND v.ts < n.ts
        WHERE v.event = 'view' AND v.itemid IS NOT NULL AND dwell <= 1800
        ORDER BY dwell
        """,
        folder,
    )
    expected = [
        (
            item,
            len(dwell_times),
            *(
                int(dwell_times[(len(dwell_times) * p - 1) // 100])
                for p in (50, 90, 99)
            ),
        )
        for item, dwell_times in group_by_key(views).items()
    ]
    assert_rows_equal(queries.approx_dwell_quantiles(spark, folder), expected)
