"""Audit the item fact for dropped items, duplicated items and conflicting property values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cartlake.functions.events import (
    COUNT_COLUMNS,
    COUNTS,
    count_events,
    is_counted_event,
    sum_counts,
)
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import epoch_date
from cartlake.items.fact import get_latest_state, get_state_records
from cartlake.items.properties import (
    AVAILABLE,
    CATEGORY,
    PROPERTY_KEY,
    filter_valid_properties,
)
from cartlake.operators.copies import union_all
from cartlake.operators.joins import skew_join


def audit_items(cats: DataFrame, events: DataFrame, props: DataFrame) -> DataFrame:
    """Return the fact row count and audit status of each item in the events or property history.

    ``status`` is ``no_properties``, ``no_category`` or ``no_availability`` for an item that the
    fact drops, ``multiplied`` for one with several rows, and otherwise ``ok``.
    """
    state_records = get_state_records(props)
    category_counts = cats.groupBy(CATEGORY).agg(count("*").alias("listings"))
    audit_inputs = [
        events.select("itemid"),
        props.select("itemid", lit(1).alias("property_rows")),
        get_latest_state(state_records, AVAILABLE).select(
            "itemid", col("copies").alias("availability_rows")
        ),
        skew_join(
            get_latest_state(state_records, CATEGORY), category_counts, [CATEGORY]
        ).select(
            "itemid",
            col("copies").alias("category_rows"),
            (col("copies") * coalesce("listings", lit(1))).alias("placements"),
        ),
    ]
    item_counts = (
        union_all(audit_inputs)
        .filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(
            *sum_counts(
                ["property_rows", "category_rows", "availability_rows", "placements"]
            )
        )
        .withColumn("fact_rows", col("placements") * col("availability_rows"))
    )
    status = (
        when(col("property_rows") == 0, "no_properties")
        .when(col("category_rows") == 0, "no_category")
        .when(col("availability_rows") == 0, "no_availability")
        .when(col("fact_rows") > 1, "multiplied")
        .otherwise("ok")
    )
    return item_counts.select(
        "itemid",
        "category_rows",
        "availability_rows",
        "fact_rows",
        status.alias("status"),
    )


def reconcile_totals(events: DataFrame, counted_fact: DataFrame) -> DataFrame:
    """Reconcile the item fact's totals with the event log for each counted event type.

    Events with a null or dropped item are missing from the fact, while items with several fact
    rows are overcounted. A negative ``overcount`` means that the fact is stale.
    ``counted_fact`` needs a ``copies`` column; apply ``count_duplicates`` to a stored fact first.
    """
    log_counts = (
        events.filter(is_counted_event()).groupBy("itemid").agg(*count_events())
    )
    weighted_sums = (F.sum(col(name) * col("copies")).alias(name) for name in COUNTS)
    fact_counts = counted_fact.groupBy("itemid").agg(
        struct(*weighted_sums).alias("fact")
    )
    is_dropped = all_not_null("itemid") & isnull("fact")
    totals = [
        struct(
            lit(event).alias("event"),
            F.sum(name).alias("log_rows"),
            F.sum(when(isnull("itemid"), col(name))).alias("null_item_rows"),
            F.sum(when(is_dropped, col(name))).alias("dropped_rows"),
            F.sum(f"fact.{name}").alias("fact_total"),
        )
        for event, name in COUNT_COLUMNS.items()
    ]
    adjusted_total = col("fact_total") + col("null_item_rows") + col("dropped_rows")
    return (
        log_counts.join(fact_counts, "itemid", "full")
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .fillna(0)
        .withColumn("overcount", adjusted_total - col("log_rows"))
        .select(
            "event",
            "log_rows",
            "null_item_rows",
            "dropped_rows",
            "overcount",
            "fact_total",
        )
    )


def property_conflicts(raw_props: DataFrame) -> DataFrame:
    """Find item properties with multiple values on the same date, which the lake cannot order.

    Raw rows still have millisecond timestamps, so ``final_value`` is the true latest value.
    Conflicts flagged ``is_current`` can cause join fan-out in the current item fact.
    """
    group_cols = [*PROPERTY_KEY, "date"]
    value_counts = (
        filter_valid_properties(raw_props.withColumn("date", epoch_date("timestamp")))
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("copies"), F.max("timestamp").alias("timestamp"))
    )
    daily_stats = value_counts.groupBy(group_cols).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("value_count"),
        F.max(struct("timestamp", "value"))["value"].alias("final_value"),
    )
    last_date = F.max("date").over(Window.partitionBy(PROPERTY_KEY))
    return daily_stats.withColumn("is_current", col("date") == last_date).filter(
        col("value_count") > 1
    )
