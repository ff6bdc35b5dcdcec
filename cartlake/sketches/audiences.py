"""Approximate distinct visitor counts using HyperLogLog and theta sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import utc_date
from cartlake.items.properties import CATEGORY, get_current_categories

# A sketch holds up to 2 ** 14 entries, for a standard error of 0.8%. Low-cardinality sketches are
# much smaller and nearly exact.
SKETCH_BITS = 14


def item_visitors(events: DataFrame) -> DataFrame:
    """Return the exact ``event_rows`` and approximate distinct ``visitors`` for each item."""
    visitors = hll_sketch_estimate(hll_sketch_agg("visitorid", SKETCH_BITS))
    return (
        events.filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(count("*").alias("event_rows"), visitors.alias("visitors"))
    )


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of visitors (at most 16 KiB) for each ``event_date``.

    Sketches ignore duplicates, so sketches of late-arriving or reloaded events can be appended as
    additional rows for the same date.
    """
    return (
        events.filter(all_not_null("visitorid", "timestamp"))
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(hll_sketch_agg("visitorid", SKETCH_BITS).alias("sketch"))
    )


def active_visitors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over rolling windows ending on each date that has a sketch."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"visitors_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )


def audience_overlap(events: DataFrame, props: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate pairwise visitor intersections and unions for the top categories by event count.

    Events are pre-aggregated into per-item sketches before the catalog join, so no event rows are
    joined. Pairs are then generated from only the ``top_n`` category sketches.
    """
    visitor_sketch = theta_sketch_agg("visitorid", SKETCH_BITS)
    item_sketches = (
        events.filter(all_not_null("visitorid", "itemid"))
        .groupBy("itemid")
        .agg(count("*").alias("rows"), visitor_sketch.alias("sketch"))
    )
    top_categories = (
        item_sketches.join(
            get_current_categories(props).filter(all_not_null(CATEGORY)), "itemid"
        )
        .groupBy(CATEGORY)
        .agg(
            F.sum("rows").alias("rows"),
            theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
        )
        .orderBy(desc("rows"), CATEGORY)
        .limit(top_n)
        .agg(collect_list(struct(CATEGORY, "sketch")).alias("audiences"))
    )
    pairs = (
        top_categories.withColumn("a", explode("audiences"))
        .withColumn("b", explode("audiences"))
        .filter(col("a")[CATEGORY] < col("b")[CATEGORY])
    )
    intersection_sketch = theta_intersection("a.sketch", "b.sketch")
    union_sketch = theta_union("a.sketch", "b.sketch", SKETCH_BITS)
    return pairs.select(
        col("a")[CATEGORY].alias("category_a"),
        col("b")[CATEGORY].alias("category_b"),
        theta_sketch_estimate(intersection_sketch).alias("shared_visitors"),
        theta_sketch_estimate(union_sketch).alias("either_visitors"),
    )
