"""Test edge cases of the visitor jobs against manually calculated results."""

from cartlake.visitors import fact, funnel, sessions
from tests.support import assert_rows_equal, timestamp_at, make_events_df, millis

EVENT_TYPES_BY_CODE = {"v": "view", "c": "addtocart", "p": "transaction"}


def test_visitor_fact_handles_nulls_duplicates_and_ties(spark):
    events = [
        (millis(), None, "view", 1, None),
        (None, 1, None, None, None),
        *[(millis(5), 2, "view", None, 7)] * 3,
        (millis(days=1), 2, "addtocart", 4, None),
        *[
            (millis(9), 3, "view", item, None)
            for item in (2**63 - 1, -5, -6, 2**63 - 1, -5)
        ],
        *[(None, 3, "transaction", -6, order) for order in (8, 8, 9, None)],
    ]
    assert_rows_equal(
        fact.visitor_fact(make_events_df(spark, events)),
        [
            (1, None, None, 0, 0, 0, 0, 0, 0, None),
            (2, timestamp_at(5), timestamp_at(days=1), 2, 1, 3, 1, 0, 0, None),
            (3, timestamp_at(9), timestamp_at(9), 1, 3, 5, 0, 4, 2, -5),
        ],
    )
    assert fact.visitor_fact(make_events_df(spark, [])).isEmpty()


def test_session_gap_is_inclusive_and_entry_item_is_first_non_null(spark):
    items_by_second = {0: None, 1800: 7, 3600: 5, 5401: None}
    events_df = make_events_df(
        spark,
        [
            (millis(second), 1, "view", item, None)
            for second, item in items_by_second.items()
        ],
    )
    assert_rows_equal(
        sessions.sessions(events_df).select(
            "session_no", "started_at", "ended_at", "entry_item"
        ),
        [
            (1, timestamp_at(0), timestamp_at(3600), 7),
            (2, timestamp_at(5401), timestamp_at(5401), None),
        ],
    )


def test_funnel_counts_only_in_order_steps(spark):
    expected_by_sequence = {
        "vcp": (1, 1),
        "vpc": (1, 0),
        "cvp": (0, 0),
        "cvpc": (1, 0),
        "cvcpc": (1, 1),
    }
    events = [
        (millis(second), 1, EVENT_TYPES_BY_CODE[step], item, None)
        for item, steps in enumerate([*expected_by_sequence, "cp"])
        for second, step in enumerate(steps)
    ]
    assert_rows_equal(
        funnel.item_funnel(make_events_df(spark, events)).select(
            "itemid", "carters", "buyers"
        ),
        [(item, *counts) for item, counts in enumerate(expected_by_sequence.values())],
    )


def test_cart_is_abandoned_without_purchase_within_24_hours(spark):
    steps = [(0, "c"), (1, "c"), (86401, "p"), (86401, "c"), (86402, "c"), (86402, "c")]
    events_df = make_events_df(
        spark,
        [
            (millis(second), 1, EVENT_TYPES_BY_CODE[step], 1, None)
            for second, step in steps
        ],
    )
    assert_rows_equal(
        funnel.abandoned_carts(events_df),
        [
            (1, 1, timestamp_at(0), timestamp_at(86401)),
            (1, 1, timestamp_at(86402), None),
        ],
    )
