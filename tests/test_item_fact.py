"""Test the item fact table with a hand-computed golden dataset and property-based checks."""

from collections import Counter
from itertools import product

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cartlake.items import fact
from tests.golden import GOLDEN_CATS, GOLDEN_EVENTS, GOLDEN_ITEMS, GOLDEN_PROPS
from tests.support import (
    assert_rows_equal,
    make_cats_df,
    day,
    make_events_df,
    millis,
    make_props_df,
    table,
)


@pytest.fixture
def golden(spark):
    events = make_events_df(spark, GOLDEN_EVENTS)
    props = make_props_df(spark, GOLDEN_PROPS)
    return make_cats_df(spark, GOLDEN_CATS), events, props


def test_golden_case(golden):
    items = fact.item_fact(*golden)
    assert items.schema.simpleString() == (
        "struct<itemid:bigint,categoryid:bigint,parentid:bigint,"
        "views:int,added_to_cart:int,purchased:int,available:int>"
    )
    assert_rows_equal(items, GOLDEN_ITEMS)


def test_one_row_breaks_ties_by_max_string_value_and_min_parent_id(golden):
    untied_rows = [row for row in GOLDEN_ITEMS if row[0] in (1, 2, 6, 7)]
    resolved_ties = [
        (3, 11, 10, 1, 0, 0, 1),
        (9, 12, 1, 0, 0, 0, 1),
        (10, 10, 1, 0, 0, 0, 1),
    ]
    assert_rows_equal(fact.item_fact_one_row(*golden), untied_rows + resolved_ties)


def test_ties_are_broken_lexicographically_before_parsing(spark):
    rows = [(millis(), 1, "categoryid", value) for value in ("9", "10", None)]
    props = make_props_df(spark, [*rows, (millis(), 1, "available", "1")])
    items = fact.item_fact_one_row(
        make_cats_df(spark, []), make_events_df(spark, []), props
    )
    assert_rows_equal(items, [(1, 9, None, 0, 0, 0, 1)])


def test_snapshots_exclude_rows_with_future_or_null_dates(golden):
    snapshots = fact.item_fact_snapshots(*golden, [day(1), day(0), day(-1)]).filter(
        "itemid = 1"
    )
    assert_rows_equal(
        snapshots, [(day(0), 1, 10, 1, 2, 1, 2, 1), (day(1), 1, 11, 10, 2, 1, 2, 1)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_count_overflow_raises_unless_widened_to_bigint(
    spark, settings, golden, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    cats, _, props = golden
    schema = "itemid bigint, views bigint, added_to_cart bigint, purchased bigint"
    activity = table(spark, schema, [(1, 2**31, 0, 0)])
    assembled_df = fact.assemble_fact(
        cats, activity, fact.get_state_records(props)
    ).filter("itemid = 1")
    assert_rows_equal(
        fact.expand_fact(assembled_df, "bigint"), [(1, 11, 10, 2**31, 0, 0, 1)]
    )
    with pytest.raises(SparkRuntimeException, match="overflows int"):
        fact.expand_fact(assembled_df).collect()


ids = st.sampled_from([1, 2, None])
property_history_strategy = st.tuples(
    st.sampled_from([0, 1, None]),
    ids,
    st.sampled_from(["categoryid", "available", "colour"]),
    st.sampled_from(["1", "2", "junk", None]),
)
event_strategy = st.tuples(
    st.sampled_from(["view", "addtocart", "transaction", "View", None]), ids
)


def compute_expected_fact(cats, events, history):
    counts = Counter(events)

    def get_latest_values(item, name):
        rows = [
            (d, value)
            for d, i, p, value in history
            if (i, p) == (item, name) and d is not None
        ]
        latest_day = max((d for d, _ in rows), default=None)
        return [
            int(value) if value in ("1", "2") else None
            for d, value in rows
            if d == latest_day
        ]

    for item in (1, 2):
        totals = [counts[event, item] for event in ("view", "addtocart", "transaction")]
        for category, available in product(
            get_latest_values(item, "categoryid"), get_latest_values(item, "available")
        ):
            parents = [
                parent for child, parent in cats if category and child == category
            ]
            for parent in parents or [None]:
                yield item, category, parent, *totals, available


@hypothesis.settings(max_examples=15, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(st.tuples(ids, ids)),
    st.lists(event_strategy),
    st.lists(property_history_strategy, min_size=25),
)
def test_matches_brute_force_on_generated_input(spark, cats, events, history):
    props = [(None if d is None else millis(days=d), *rest) for d, *rest in history]
    items = fact.item_fact(
        make_cats_df(spark, cats),
        make_events_df(spark, [(None, 1, event, item, None) for event, item in events]),
        make_props_df(spark, props).repartition(3),
    )
    assert_rows_equal(items, compute_expected_fact(cats, events, history))
