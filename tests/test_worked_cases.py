"""Test edge cases of named queries on small exports against manually calculated results.

Day 0 is Monday, 1 January 2024.
"""

from dataclasses import dataclass, field

import pytest

from cartlake.catalog import get_named_queries
from tests.support import timestamp_at, day, millis, collect_rows

LAST_SECOND_OF_DAY = 86_399
SECONDS_PER_WEEK = 604_800


@dataclass
class Case:
    expected: list
    events: list = field(default_factory=list)
    props: list = field(default_factory=list)
    cats: list = field(default_factory=list)
    where: str = "true"


def event(name, item, days=0, seconds=0, visitor=1, order=None, delivered=1) -> tuple:
    timestamp_ms = None if days is None else millis(seconds, days)
    return timestamp_ms, visitor, name, item, order, day(delivered)


def view(*args, **kwargs) -> tuple:
    return event("view", *args, **kwargs)


def purchase_event(*args, **kwargs) -> tuple:
    return event("transaction", *args, **kwargs)


def property_row(item, name, value, days=0, seconds=0, delivered=1) -> tuple:
    return (
        None if days is None else millis(seconds, days),
        item,
        name,
        value,
        day(delivered),
    )


def category_property_row(item, category, days=0, **kwargs) -> tuple:
    return property_row(item, "categoryid", category, days, **kwargs)


def availability_property_row(item, value, days=0, **kwargs) -> tuple:
    return property_row(item, "available", value, days, **kwargs)


@pytest.mark.parametrize("name", ["sort_by_item", "count_by_item_event"])
def test_rows_are_sorted_by_item_with_nulls_first(spark, shop_exports, name):
    items = [
        row[0] for row in collect_rows(get_named_queries()[name](spark, shop_exports))
    ]
    assert len(set(items)) > 100
    assert items == sorted(items, key=lambda item: (item is not None, item))
