"""Item fact table: current category, parent category, availability and lifetime event counts.

An item is included if it has a dated category row and a dated availability row, regardless of their
values. The lake stores dates without a time, so several rows can tie on a property's latest date.
:func:`item_fact` keeps every combination of tied rows; :func:`item_fact_one_row` selects one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, rank, when

from cartlake.categories.tree import deduplicate_categories
from cartlake.functions.events import COUNTS, checked_cast_count, sum_counts
from cartlake.functions.time import utc_date
from cartlake.items.activity import aggregate_item_activity
from cartlake.items.properties import (
    AVAILABLE,
    CATEGORY,
    PROPERTY_KEY,
    STATE_TYPES,
    get_current_records,
    is_property,
    parse_state_value,
    filter_valid_properties,
)
from cartlake.operators.copies import count_duplicates, explode_duplicates
from cartlake.operators.joins import skew_join

ITEM_COLUMNS = ["itemid", CATEGORY, "parentid", *COUNTS, AVAILABLE]


def item_fact(
    categories: DataFrame, events: DataFrame, props: DataFrame, count_type: str = "int"
) -> DataFrame:
    """Return one row per combination of an item's latest category, parent and availability rows.

    Ties and duplicates fan out, so ``itemid`` is not unique and sums over the table can overcount.
    Pass ``count_type="bigint"`` if an item can have more than 2,147,483,647 events of one type.
    """
    return expand_fact(build_counted_item_fact(categories, events, props), count_type)


def build_counted_item_fact(
    categories: DataFrame, events: DataFrame, props: DataFrame
) -> DataFrame:
    """Build :func:`item_fact` with 64-bit counts and a ``copies`` count instead of duplicates."""
    return assemble_fact(
        categories, aggregate_item_activity(events), get_state_records(props)
    )


def item_fact_one_row(
    categories: DataFrame, events: DataFrame, props: DataFrame, count_type: str = "int"
) -> DataFrame:
    """Build the fact table with exactly one row per item, so it is safe to aggregate and join.

    Ties resolve to the greatest string value. A category with several parents uses the smallest.
    """
    states = (
        get_current_records(props, *STATE_TYPES)
        .dropna()
        .select(
            "itemid",
            *(parse_state_value(name, f"{name}.value") for name in STATE_TYPES),
        )
    )
    items = states.join(aggregate_item_activity(events), "itemid", "left").fillna(
        0, COUNTS
    )
    return with_count_type(
        with_parent(items, deduplicate_categories(categories)), count_type
    ).select(ITEM_COLUMNS)


def item_fact_snapshots(
    categories: DataFrame,
    events: DataFrame,
    props: DataFrame,
    snapshot_dates: Sequence[date],
    count_type: str = "int",
) -> DataFrame:
    """Build the fact table as of each ``snapshot_date``, using rows dated on or before it."""
    dated_events = events.withColumn("date", utc_date("timestamp"))
    counted_fact = _build_counted_facts_as_of(
        categories, dated_events, props, "date", snapshot_dates
    )
    return expand_fact(counted_fact, count_type).withColumnRenamed(
        "cutoff", "snapshot_date"
    )


def item_fact_changes(
    categories: DataFrame,
    events: DataFrame,
    props: DataFrame,
    since: date,
    count_type: str = "int",
) -> DataFrame:
    """Return the fact table changes caused by rows ``delivered`` after the date ``since``.

    Each distinct fact row whose number of copies changed is returned with the difference,
    ``delta``. Applying all deltas to a copy of the old fact table brings it up to date.
    """
    counted_fact = _build_counted_facts_as_of(
        categories, events, props, "delivered", [since, date.max]
    )
    signed_copies = when(col("cutoff") == since, -col("copies")).otherwise(
        col("copies")
    )
    changes = counted_fact.groupBy(ITEM_COLUMNS).agg(
        F.sum(signed_copies).alias("delta")
    )
    return with_count_type(changes.filter(col("delta") != 0), count_type)


def get_latest_property(props: DataFrame, name: str) -> DataFrame:
    """Return each item's latest category or availability, keeping all tied rows."""
    return explode_duplicates(
        get_latest_state(get_state_records(props.filter(is_property(name))), name)
    )


def with_parent(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join ``categories`` to add ``parentid``: one row per match, or null if unmatched."""
    return skew_join(items, categories, [CATEGORY]).select(
        *items.columns, *categories.drop(CATEGORY).columns
    )


def get_state_records(props: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the distinct category and availability history rows with their ``copies`` counts."""
    return count_duplicates(
        filter_valid_properties(props, *STATE_TYPES).select(
            *group_cols, *PROPERTY_KEY, "date", "value"
        )
    )


def get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the records on each key's latest date. Spark drops older ones before the shuffle."""
    date_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("date")))
    return (
        records.withColumn("recency", date_rank)
        .filter(col("recency") == 1)
        .drop("recency")
    )


def get_latest_state(
    records: DataFrame, name: str, keys: Sequence[str] = ("itemid",)
) -> DataFrame:
    """Return a property's latest :func:`get_state_records` values as integers, with ``copies``."""
    # A filter on the name alone would be pushed down to the scan, so the history, including long
    # descriptions, would be read once per property. Referencing the count prevents pushdown.
    property_copies = col("copies") * is_property(name).cast("int")
    latest = get_latest_records(records.filter(property_copies > 0), keys)
    return latest.select(*keys, parse_state_value(name), "copies")


def assemble_fact(
    categories: DataFrame,
    activity: DataFrame,
    records: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join activity, :func:`get_state_records` and categories into fact rows with ``copies``.

    Item categories, availability and activity are already partitioned by item, so joining them
    needs no additional shuffle.
    """
    keys = [*group_cols, "itemid"]
    item_categories = get_latest_state(records, CATEGORY, keys).withColumnRenamed(
        "copies", "in_category"
    )
    availability = get_latest_state(records, AVAILABLE, keys).withColumnRenamed(
        "copies", "in_stock"
    )
    items = (
        item_categories.join(availability, keys)
        .join(activity, keys, "left")
        .fillna(0, COUNTS)
    )
    parent_edges = count_duplicates(categories.select(CATEGORY, "parentid"))
    copies = col("in_category") * col("in_stock") * coalesce("copies", lit(1))
    return with_parent(items, parent_edges).select(
        *group_cols, *ITEM_COLUMNS, copies.alias("copies")
    )


def expand_fact(counted_fact: DataFrame, count_type: str = "int") -> DataFrame:
    """Explode the output of :func:`assemble_fact` into the rows of the published table."""
    return explode_duplicates(with_count_type(counted_fact, count_type))


def with_count_type(df: DataFrame, count_type: str) -> DataFrame:
    """Cast the three event count columns to their published type."""
    return df.withColumns(
        {name: checked_cast_count(name, count_type) for name in COUNTS}
    )


def _build_counted_facts_as_of(
    categories: DataFrame,
    events: DataFrame,
    props: DataFrame,
    date_col: str,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build the counted fact for each ``cutoff`` from rows with ``date_col`` on or before it.

    The inputs are scanned once. Rows are aggregated under the earliest cutoff that includes them,
    and only those aggregates are replicated to later cutoffs.
    """
    sorted_cutoffs = [lit(cutoff) for cutoff in sorted(set(cutoffs))]
    first_cutoff = coalesce(
        *(when(col(date_col) <= cutoff, cutoff) for cutoff in sorted_cutoffs)
    )

    def assign_first_cutoff(df: DataFrame) -> DataFrame:
        return df.filter(col(date_col) <= sorted_cutoffs[-1]).withColumn(
            "first_cutoff", first_cutoff
        )

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("cutoff", explode(array(*sorted_cutoffs)))
        return exploded.filter(col("cutoff") >= col("first_cutoff"))

    activity = explode_cutoffs(
        aggregate_item_activity(assign_first_cutoff(events), ["first_cutoff"])
    )
    records = explode_cutoffs(
        get_state_records(assign_first_cutoff(props), ["first_cutoff"])
    )
    return assemble_fact(
        categories,
        activity.groupBy("cutoff", "itemid").agg(*sum_counts()),
        records,
        ["cutoff"],
    )
