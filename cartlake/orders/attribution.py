"""Attribute orders to the items that their buyers viewed beforehand.

Most buyers have few enough orders to join them directly to their views. That join would be
quadratic for high-volume buyers, whose credits are instead computed from running totals at the
start and end of each time window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from cartlake.functions.events import PURCHASE, VIEW, is_event, sum_counts
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import DAY, period_number
from cartlake.operators.copies import union_all
from cartlake.operators.joins import skew_join
from cartlake.operators.timelines import in_slices, with_value_so_far
from cartlake.sources.scratch import materialize
from cartlake.visitors.funnel import VISITOR_ITEM_KEYS

_VISITOR_KEYS = ["visitorid"]
_VISITOR_TIME_KEYS = ["visitorid", "timestamp"]
_ORDER_KEYS = ["visitorid", "transactionid"]

# Sum fractional credits as decimals so that differences between large totals stay exact.
_FRACTION_TYPE = "decimal(28,18)"

# Buyers with more order lines than this are high-volume. The threshold does not affect results.
BUSY_LINES = 200


def attribute_orders(events: DataFrame, lookback_seconds: int = 7 * DAY) -> DataFrame:
    """Compute attribution credit for each item viewed in the lookback window before an order.

    An order's timestamp is that of its earliest purchase row. Its *touches* are the buyer's
    distinct views in the window, ordered by time and item. ``first_touch`` and ``last_touch`` count
    orders, and ``shared_credit`` sums the item's share of each order's touches. ``assists`` counts
    the orders for which the item was viewed but not bought. Orders without touches are attributed
    to a null ``itemid``.
    """
    valid_events = events.filter(all_not_null(*_VISITOR_TIME_KEYS))
    lines = valid_events.filter(
        is_event(PURCHASE) & all_not_null("transactionid")
    ).groupBy(*_ORDER_KEYS, "itemid")
    lines = materialize(lines.agg(F.min("timestamp").alias("timestamp")), "order-lines")
    views = valid_events.filter(is_event(VIEW) & all_not_null("itemid")).select(
        *_VISITOR_TIME_KEYS, "itemid"
    )
    hot_keys = lines.groupBy(_VISITOR_KEYS).count().filter(col("count") > BUSY_LINES)
    hot_keys = materialize(hot_keys.select(_VISITOR_KEYS), "busy-buyers")
    credits = [
        _credits_by_join(
            skew_join(lines, hot_keys, _VISITOR_KEYS, "anti"), views, lookback_seconds
        )
    ]
    if not hot_keys.isEmpty():
        lines, views = (
            skew_join(df, hot_keys, _VISITOR_KEYS, "semi") for df in (lines, views)
        )
        credits += _credits_by_running_totals(lines, views, lookback_seconds)
    first_touch, last_touch, assists = sum_counts(
        ["first_touch", "last_touch", "assists"]
    )
    shared_credit = F.sum("shared_credit").cast("double").alias("shared_credit")
    by_item = union_all(credits).groupBy("itemid")
    totals = by_item.agg(first_touch, last_touch, shared_credit, assists)
    return totals.filter(col("shared_credit") > 0)


def _credits_by_join(
    lines: DataFrame, views: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Compute credit per order and item with a direct join, for buyers with few order lines."""
    orders = lines.groupBy(_ORDER_KEYS).agg(
        F.min("timestamp").alias("ordered"), collect_list("itemid").alias("bought")
    )
    is_bought = array_contains("bought", col("itemid"))
    touches = (
        skew_join(views, orders, _VISITOR_KEYS, "inner")
        .filter(
            col("timestamp").between(
                _shift_timestamp(-lookback_seconds, "ordered"), col("ordered")
            )
        )
        .select(
            *_ORDER_KEYS,
            "itemid",
            "timestamp",
            (~is_bought).cast("long").alias("assists")
        )
        .distinct()
    )
    item_stats = touches.groupBy(*_ORDER_KEYS, "itemid", "assists").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        count("*").alias("n"),
    )
    item_stats = materialize(item_stats, "touched-items")
    order_stats = item_stats.groupBy(_ORDER_KEYS).agg(
        F.min(struct("first", "itemid"))["itemid"].alias("first_item"),
        F.max(struct("last", "itemid"))["itemid"].alias("last_item"),
        F.sum("n").alias("touches"),
    )
    attributed = skew_join(item_stats, order_stats, _ORDER_KEYS).select(
        "itemid",
        (col("itemid") == col("first_item")).cast("long").alias("first_touch"),
        (col("itemid") == col("last_item")).cast("long").alias("last_touch"),
        (col("n") / col("touches")).cast(_FRACTION_TYPE).alias("shared_credit"),
        "assists",
    )
    full_credit = [
        lit(1).alias(name) for name in ("first_touch", "last_touch", "shared_credit")
    ]
    return union_all(
        [attributed, orders.join(order_stats, _ORDER_KEYS, "anti").select(full_credit)]
    )


def _credits_by_running_totals(
    lines: DataFrame, views: DataFrame, lookback_seconds: int
) -> list[DataFrame]:
    """Return partial credits to be summed per item, without enumerating order-view pairs."""
    orders = lines.groupBy(_ORDER_KEYS).agg(F.min("timestamp").alias("timestamp"))
    order_times = materialize(
        orders.groupBy(_VISITOR_TIME_KEYS).agg(count("*").alias("orders")), "orders"
    )
    touches = materialize(
        _views_near_orders(views, order_times, lookback_seconds), "touches"
    )

    increments = touches.withColumn("touches", lit(1))
    touch_counts = _with_range_sum(
        order_times,
        increments,
        "touches",
        _shift_timestamp(-lookback_seconds),
        _shift_timestamp(0),
    )
    touch_counts = materialize(touch_counts, "touch-counts")
    attributed_orders = touch_counts.filter(col("touches") > 0)
    full_credit = [
        col("orders").alias(name)
        for name in ("first_touch", "last_touch", "shared_credit")
    ]
    purchases = skew_join(
        lines.drop("timestamp").filter(all_not_null("itemid")), orders, _ORDER_KEYS
    )
    return [
        _single_touch_credits(
            attributed_orders,
            touches,
            "first_touch",
            _shift_timestamp(-lookback_seconds),
            F.min,
            desc,
        ),
        _single_touch_credits(
            attributed_orders, touches, "last_touch", _shift_timestamp(0), F.max, asc
        ),
        _linear_credits(attributed_orders, touches, lookback_seconds),
        _assist_credits(attributed_orders, touches, purchases, lookback_seconds),
        touch_counts.filter(col("touches") == 0).select(full_credit),
    ]


def _shift_timestamp(seconds: int, timestamp: Column | str = "timestamp") -> Column:
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def _views_near_orders(
    views: DataFrame, order_times: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Return distinct views in the same period as one of the visitor's orders, or the previous one."""
    period = period_number("timestamp", max(lookback_seconds, 1))
    periods = order_times.select(
        "visitorid", explode(array(period - 1, period)).alias("period")
    )
    candidates = skew_join(
        views.withColumn("period", period), periods.distinct(), periods.columns, "semi"
    )
    return candidates.drop("period").distinct()


def _with_range_sum(
    df: DataFrame, values: DataFrame, name: str, start: Column, end: Column
) -> DataFrame:
    """Add the visitor's sum of ``name`` in ``values`` over [start, end]. ``df`` must be distinct."""
    bounds = array(
        struct(_shift_timestamp(-1, start), lit(-1)),
        struct(_shift_timestamp(0, end), lit(1)),
    )
    probes = df.select("visitorid", struct("*").alias("row"), inline(bounds))
    probes = probes.toDF("visitorid", "row", "timestamp", "sign")
    probes = with_value_so_far(probes, values, _VISITOR_KEYS, name)
    signed_total = when(col("sign") > 0, col(name)).otherwise(-col(name))
    return (
        probes.groupBy("row")
        .agg(zeroifnull(F.sum(signed_total)).alias(name))
        .select("row.*", name)
    )


def _single_touch_credits(
    attributed_orders: DataFrame,
    touches: DataFrame,
    name: str,
    boundary: Column,
    agg_func,
    sort_direction,
) -> DataFrame:
    """Credit each order to the touch nearest the given boundary of its lookback window."""
    touch_values = touches.withColumn("touch", struct("timestamp", "itemid"))
    probes = attributed_orders.withColumn("timestamp", boundary)
    matches = with_value_so_far(
        probes, touch_values, _VISITOR_KEYS, "touch", agg_func, sort_direction
    )
    return matches.select("touch.itemid", col("orders").alias(name))


def _linear_credits(
    attributed_orders: DataFrame, touches: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Credit each touch with an equal share of every order whose lookback window contains it."""
    credit_per_touch = (col("orders") / col("touches")).cast(_FRACTION_TYPE)
    shares = attributed_orders.withColumn("shared_credit", credit_per_touch)
    credited = _with_range_sum(
        touches,
        shares,
        "shared_credit",
        _shift_timestamp(0),
        _shift_timestamp(lookback_seconds),
    )
    return credited.select("itemid", "shared_credit")


def _assist_credits(
    attributed_orders: DataFrame,
    touches: DataFrame,
    purchases: DataFrame,
    lookback_seconds: int,
) -> DataFrame:
    """Count each order at an item's latest preceding view, then subtract orders containing the item."""
    window = Window.partitionBy(*VISITOR_ITEM_KEYS, "slice").orderBy("timestamp")
    next_view = coalesce(lead("timestamp").over(window), "next_cut.timestamp")
    intervals = in_slices(touches, VISITOR_ITEM_KEYS, ["timestamp"]).select(
        *touches.columns,
        least(
            _shift_timestamp(-1, next_view), _shift_timestamp(lookback_seconds)
        ).alias("until")
    )
    orders = attributed_orders.withColumnRenamed("orders", "assists")
    gross_assists = _with_range_sum(
        intervals, orders, "assists", _shift_timestamp(0), col("until")
    )
    views = touches.withColumn("viewed", col("timestamp"))
    conversions = with_value_so_far(
        purchases, views, VISITOR_ITEM_KEYS, "viewed", F.max
    )
    conversions = conversions.filter(
        col("viewed") >= _shift_timestamp(-lookback_seconds)
    )
    return gross_assists.select("itemid", "assists").union(
        conversions.select("itemid", lit(-1))
    )
