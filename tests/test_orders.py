"""Test order values, revenue and buyer scores against manually calculated results."""

from decimal import Decimal

import pytest

from cartlake.crosscheck import get_query_sql
from cartlake.orders import attribution, fact, queries, revenue
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_events_df,
    millis,
    make_props_df,
)


@pytest.fixture
def props(spark):
    history = [(1, "price", "9.90"), (1, "categoryid", "5"), (2, "categoryid", "6")]
    history.append((3, "price", "12,50"))
    return make_props_df(
        spark, [(millis(80_000, days), 1, *row) for days, *row in history]
    )


def make_purchases(spark, *rows):
    """Build purchase events for item 1 from (day, visitorid, transactionid) tuples."""
    return make_events_df(
        spark,
        [
            (millis(days=days), visitor, "transaction", 1, order)
            for days, visitor, order in rows
        ],
    )


def test_price_applies_from_effective_date_without_fallback_when_malformed(
    spark, props
):
    events_df = make_purchases(
        spark, (0, 1, 10), (1, 1, 11), (1, 1, 11), (3, 1, 11), (2, 1, None)
    )
    orders_df = fact.order_fact(events_df, props)
    assert_rows_equal(
        orders_df.select("transactionid", "line_count", "priced_lines", "amount"),
        [(10, 1, 0, None), (11, 3, 2, Decimal("19.80"))],
    )


def test_revenue_uses_category_as_of_purchase_date(spark, props):
    events_df = make_purchases(spark, (0, 1, 10), (1, 1, 11), (2, 1, 12))
    assert_rows_equal(
        revenue.category_revenue(events_df, props).select(
            "day", "categoryid", "revenue"
        ),
        [
            (day(0), None, None),
            (day(1), 5, Decimal("9.90")),
            (day(2), 6, Decimal("9.90")),
        ],
    )


def test_tied_buyers_share_the_lower_score(spark, props):
    events_df = make_purchases(
        spark, (0, 1, 10), (1, 2, 11), (1, 3, 12), (2, 4, 13), (2, 4, 14)
    )
    scores_df = revenue.buyer_scores(events_df, props, bins=4)
    assert_rows_equal(
        scores_df.select("visitorid", *revenue.SCORED_MEASURES),
        [(1, 1, 1, 1), (2, 2, 1, 2), (3, 2, 1, 2), (4, 4, 4, 4)],
    )


@pytest.mark.parametrize("busy_lines", [0, 5])
def test_attribution_is_independent_of_skew_threshold(
    spark, odd_exports, monkeypatch, busy_lines
):
    monkeypatch.setattr(attribution, "BUSY_LINES", busy_lines)
    query = queries.order_attribution
    assert_matches_sql(query(spark, odd_exports), get_query_sql(query), odd_exports)
