"""Data skew tests: a hot key with a third of the rows is split across tasks or pre-aggregated."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cartlake.functions.time import DAY
from cartlake.items.fact import item_fact
from cartlake.operators.history import get_latest_rows
from cartlake.operators.joins import skew_join
from cartlake.orders import affinity
from cartlake.orders.attribution import attribute_orders
from cartlake.quality import events as event_checks
from cartlake.sources.exports import Exports
from tests.support import (
    assert_rows_equal,
    make_cats_df,
    make_events_df,
    millis,
    make_props_df,
    collect_rows,
)

ROW_COUNT = 1_500_000
MAX_ROW_SHARE = 0.2


@pytest.fixture(autouse=True)
def like_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def events(spark) -> DataFrame:
    """Return one day of view events, a third of them by visitor 0 on item 0."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        f"timestamp_seconds({millis() // 1000} + id % {DAY}) AS timestamp",
        "if(id % 3 = 0, 0, id % 50000) AS visitorid",
        "'view' AS event",
        "if(id % 3 = 0, 0, id % 5000) AS itemid",
    )


def get_max_row_share(df: DataFrame, *keys) -> float:
    """Return the fraction of rows in the largest key group, or partition if no keys are given."""
    row_counts = df.groupBy(*keys or [spark_partition_id()]).count()
    return row_counts.agg(F.max("count") / F.sum("count")).first()[0]


def make_bulk_purchases(spark, num_buyers: int, num_items: int) -> DataFrame:
    """Build purchase events where each buyer places one order containing every item."""
    return spark.range(num_buyers * num_items).selectExpr(
        f"id div {num_items} AS visitorid",
        "'transaction' AS event",
        f"id % {num_items} AS itemid",
        f"id div {num_items} AS transactionid",
    )


def test_skew_join_lets_aqe_split_hot_key_joined_to_its_aggregate(settings, events):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    latest_by_item = events.groupBy("itemid").agg(F.max("timestamp").alias("latest"))

    def get_max_partition_share(joined_df: DataFrame) -> float:
        return get_max_row_share(joined_df.where("timestamp <= latest"))

    assert get_max_partition_share(events.join(latest_by_item, "itemid")) > 1 / 3
    assert (
        get_max_partition_share(skew_join(events, latest_by_item, ["itemid"]))
        < MAX_ROW_SHARE
    )


def test_get_latest_rows_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS itemid",
        "xxhash64(id) AS value",
        "current_date() AS date",
    )
    assert (
        get_max_row_share(
            get_latest_rows(skewed_df, ["itemid"]).where("value + rand() <> 0")
        )
        < MAX_ROW_SHARE
    )


def test_item_fact_distributes_tied_row_fanout_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    tied_rows = [
        (millis(), 1, "categoryid", "1"),
        (millis(), 1, "available", "1"),
    ] * 999
    fact = item_fact(
        make_cats_df(spark, []),
        make_events_df(spark, []),
        make_props_df(spark, tied_rows),
    )
    assert fact.count() == 999 * 999
    assert get_max_row_share(fact) < MAX_ROW_SHARE


def test_bought_together_avoids_pair_explosion_for_bulk_order(spark):
    small_order = make_events_df(
        spark, [(None, 9, "transaction", item, 9) for item in (3, 4)]
    )
    purchases = make_bulk_purchases(spark, 1, 100_000).unionByName(
        small_order.drop("timestamp")
    )
    assert_rows_equal(
        affinity.bought_together(purchases), [(3, 4, 2, 1.0, 1.0), (4, 3, 2, 1.0, 1.0)]
    )


def test_affinity_avoids_pair_explosion_for_identical_bulk_baskets(spark):
    purchases = make_bulk_purchases(spark, 3, 50_000)
    similar = affinity.similar_items(purchases, count=2)
    assert_rows_equal(
        similar.groupBy("other_item", "shared_shoppers", "similarity").count(),
        [(0, 3, 1.0, 49_999), (1, 3, 1.0, 49_999), (2, 3, 1.0, 2)],
    )
    groups = affinity.copurchase_groups(purchases)
    assert_rows_equal(
        groups.groupBy("group_id", "group_size").count(), [(0, 50_000, 50_000)]
    )


def test_affinity_avoids_pair_explosion_for_overlapping_bulk_baskets(spark, tmp_path):
    baskets = np.random.default_rng(0).random((50_000, 20)) < 0.9
    pq.write_table(
        pa.table(baskets.nonzero(), ["itemid", "visitorid"]), tmp_path / "bought"
    )
    purchases = spark.read.parquet(str(tmp_path)).selectExpr(
        "*", "'transaction' AS event", "visitorid AS transactionid"
    )
    similar = affinity.similar_items(purchases, count=2).toPandas().set_index("itemid")
    assert len(similar) == 100_000
    for item in range(0, 50_000, 250):
        scores = (baskets & baskets[item]).sum(axis=1) / (baskets | baskets[item]).sum(
            axis=1
        )
        scores[item] = 0
        nearest = similar.loc[item].sort_values("item_rank").other_item
        assert nearest.tolist() == np.argsort(-scores, kind="stable")[:2].tolist()
    groups = affinity.copurchase_groups(purchases)
    assert_rows_equal(
        groups.groupBy("group_id", "group_size").count(), [(0, 50_000, 50_000)]
    )


def test_attribution_avoids_order_view_join_explosion_for_hot_visitor(spark):
    events = spark.range(200_000).selectExpr(
        "timestamp_seconds(id) AS timestamp",
        "0 AS visitorid",
        "if(id < 100000, 'view', 'transaction') AS event",
        "if(id < 100000, id % 2, 0) AS itemid",
        "id AS transactionid",
    )
    assert_rows_equal(
        attribute_orders(events),
        [(0, 100_000, 0, 50_000.0, 0), (1, 0, 100_000, 50_000.0, 100_000)],
    )


def test_unknown_item_check_matches_with_and_without_broadcast(
    spark, odd_exports, monkeypatch
):
    exports = Exports(spark, odd_exports)
    broadcast_result = collect_rows(
        event_checks.check_events(exports.raw_events, exports.props)
    )
    monkeypatch.setattr(event_checks, "MAX_BROADCAST_ITEMS", 0)
    assert_rows_equal(
        event_checks.check_events(exports.raw_events, exports.props), broadcast_result
    )
