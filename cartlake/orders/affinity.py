"""Item affinity based on shared orders or shoppers.

All results are exact over all orders and visitors. Bulk orders and crawlers are not filtered out;
:mod:`cartlake.operators.overlap` and :mod:`cartlake.operators.neighbours` avoid expanding them
into all their item pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, desc, inline, size, struct

from cartlake.functions.events import CART, PURCHASE, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import skew_join
from cartlake.operators.neighbours import connecting_pairs, nearest_pairs
from cartlake.operators.overlap import (
    overlapping_pairs,
    overlapping_sets,
    with_group_counts,
)
from cartlake.operators.ranking import top_n_per_group
from cartlake.sources.scratch import materialize


def bought_together(events: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return item pairs that share at least ``min_orders`` orders, in both directions.

    ``confidence`` is the fraction of the item's orders that also contain the other item. ``lift``
    divides that by the fraction of all orders that contain the other item.
    """
    orders = _order_items(events)
    confidence = col("shared") / col("member_groups")
    return _symmetrize_pairs(overlapping_pairs(orders, min_orders), orders).select(
        col("member").alias("itemid"),
        col("other").alias("other_item"),
        col("shared").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence / (col("other_groups") / _group_count(orders))).alias("lift"),
    )


def frequent_item_sets(events: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return sets of two or more items found in at least ``min_orders`` orders, with ``support``."""
    orders = _order_items(events)
    return overlapping_sets(orders, min_orders).select(
        col("members").alias("item_set"),
        size("members").alias("set_size"),
        col("shared").alias("order_count"),
        (col("shared") / _group_count(orders)).alias("support"),
    )


def copurchase_groups(events: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return connected components of repeatedly co-purchased items, labelled by smallest item ID."""
    edges = connecting_pairs(_order_items(events), min_orders).toDF("source", "target")
    components = connected_components(edges).toDF("itemid", "group_id")
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return skew_join(components, sizes, ["group_id"]).select(
        "itemid", "group_id", "group_size"
    )


def similar_items(
    events: DataFrame, count: int = 10, min_shoppers: int = 2
) -> DataFrame:
    """Return each item's top matches by Jaccard similarity of the visitors who carted or bought them."""
    shoppers = _memberships(events.filter(is_event(CART, PURCHASE)), "visitorid")
    union_size = col("member_groups") + col("other_groups") - col("shared")
    scored = _symmetrize_pairs(
        nearest_pairs(shoppers, min_shoppers, count), shoppers
    ).select(
        col("member").alias("itemid"),
        col("other").alias("other_item"),
        col("shared").alias("shared_shoppers"),
        (col("shared") / union_size).alias("similarity"),
    )
    order_by = [desc("similarity"), "other_item"]
    return top_n_per_group(scored, ["itemid"], order_by, count, "item_rank").select(
        "itemid", "item_rank", "other_item", "shared_shoppers", "similarity"
    )


def _order_items(events: DataFrame) -> DataFrame:
    return _memberships(events.filter(is_event(PURCHASE)), "transactionid")


def _memberships(events: DataFrame, group_col: str) -> DataFrame:
    pairs = (
        events.filter(all_not_null(group_col, "itemid"))
        .select(group_col, "itemid")
        .distinct()
    )
    return materialize(pairs.toDF("group", "member"), "memberships")


def _group_count(memberships: DataFrame) -> Column:
    return memberships.agg(count_distinct("group")).scalar()


def _symmetrize_pairs(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return overlapping pairs in both directions, with the group count for each side."""
    pairs = with_group_counts(pairs, memberships)
    forward_cols = ["member", "member_groups", "other", "other_groups"]
    reverse_cols = ["other", "other_groups", "member", "member_groups"]
    swapped = struct(
        *(col(old).alias(new) for old, new in zip(reverse_cols, forward_cols))
    )
    return pairs.select(inline(array(struct(*forward_cols), swapped)), "shared")
