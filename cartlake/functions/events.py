"""Event type constants, predicates and count aggregations."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, raise_error

VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"

# Count column for each event type. Matching is exact and case-sensitive: "View" is not counted.
COUNT_COLUMNS = {VIEW: "views", CART: "added_to_cart", PURCHASE: "purchased"}
COUNTS = list(COUNT_COLUMNS.values())


def is_event(*event_types: str) -> Column:
    """Check whether the row's event is one of the given types."""
    return col("event").isin(*event_types)


def is_counted_event() -> Column:
    """Check whether the row is a view, add-to-cart or purchase event."""
    return is_event(*COUNT_COLUMNS)


def count_events() -> list[Column]:
    """Return aggregations that count view, add-to-cart and purchase events in a single pass."""
    return [
        count_if(is_event(event)).alias(column)
        for event, column in COUNT_COLUMNS.items()
    ]


def sum_counts(columns: Iterable[str] = COUNTS) -> list[Column]:
    """Return aggregations that sum each count column, keeping its name and defaulting to 0."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]


def checked_cast_count(column: str, count_type: str = "int") -> Column:
    """Cast a count column, raising on overflow. A plain cast would wrap around outside ANSI mode."""
    overflow_error = raise_error(
        f"an event count overflows {count_type}; use the count type bigint"
    )
    return coalesce(col(column).try_cast(count_type), overflow_error)
