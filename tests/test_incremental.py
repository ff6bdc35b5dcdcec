"""Test incremental loads and merges with late-arriving data, reruns and interruptions."""

import pytest

from cartlake.plans import partitioned, queries
from cartlake.plans.landing import land_delivery
from cartlake.sources.datasets import EVENTS
from tests.golden import GOLDEN_CATS, GOLDEN_EVENTS, GOLDEN_PROPS
from tests.support import (
    assert_rows_equal,
    make_cats_df,
    list_parquet_files,
    day,
    make_events_df,
    millis,
    make_props_df,
    table,
)


def test_load_partitions_late_events_by_event_date_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path)

    def load_batch(load_id: str, *timestamps_ms) -> None:
        rows = [(timestamp_ms, 1, "view", 1, None) for timestamp_ms in timestamps_ms]
        partitioned.load_events(table(spark, EVENTS.schema, rows), path, load_id)

    load_batch("007", millis(), millis(), millis(days=1), None)
    initial_files = list_parquet_files(path)
    for _ in range(2):
        load_batch("7", millis(days=1), millis(days=2), 2**62)
    assert initial_files <= list_parquet_files(path)
    assert_rows_equal(
        partitioned.summarise_loads(partitioned.read_loaded_events(spark, path)),
        [(day(0), 2, 1, 1), (day(1), 2, 1, 2), (day(2), 1, 1, 1), (None, 2, 1, 2)],
    )


def test_snapshot_rebuild_overwrites_only_its_partition_even_when_empty(
    spark, tmp_path
):
    path = str(tmp_path)
    cats = make_cats_df(spark, GOLDEN_CATS)
    events = make_events_df(spark, GOLDEN_EVENTS)
    partitioned.write_snapshots(
        cats, events, make_props_df(spark, GOLDEN_PROPS), [day(0), day(1)], path
    )
    initial_files = list_parquet_files(f"{path}/snapshot_date={day(0)}")
    snapshots = partitioned.write_snapshots(
        cats, events, make_props_df(spark, []), [day(1)], path
    )
    assert list_parquet_files(f"{path}/snapshot_date={day(0)}") == initial_files
    assert_rows_equal(snapshots.select("snapshot_date").distinct(), [(day(0),)])
