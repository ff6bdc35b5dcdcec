"""Test the ingest, build and publish stages individually, end to end, on rerun and on failure."""

import uuid
from pathlib import Path

import pytest

from cartlake.plans import queries, stages
from cartlake.sources.datasets import CATS, EVENTS
from cartlake.sources.lake import read_lake
from tests.golden import GOLDEN_ITEMS, write_golden_source
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    list_parquet_files,
    day,
    millis,
    collect_rows,
    table,
    write_csv,
)

EXTRA_VIEW_EVENTS = [(millis(), 1, "view", 2, None)]
EXPECTED_ITEMS_WITH_EXTRA_VIEW = [
    (2, 1, None, 1, 0, 0, 0),
    *(r for r in GOLDEN_ITEMS if r[0] != 2),
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_golden_source(tmp_path / "source")


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")


def test_ingest_repartitions_to_default_or_requested_file_count(spark, tmp_path, lake):
    write_csv(tmp_path / "events/a.csv", EVENTS, EXTRA_VIEW_EVENTS * 2000)
    write_csv(tmp_path / "cats/a.csv", CATS, [(n, None) for n in range(100)])
    stages.ingest_events(spark, f"{tmp_path}/events/*", f"{lake}/events")
    stages.ingest_categories(spark, f"{tmp_path}/cats", f"{lake}/cats")
    stages.ingest_events(spark, f"{tmp_path}/events", f"{lake}/three", files=3)
    assert [
        len(list_parquet_files(f"{lake}/{name}"))
        for name in ("events", "cats", "three")
    ] == [24, 4, 3]


def test_ingest_writes_one_file_per_input_split_when_file_count_is_none(
    spark, settings, tmp_path, lake
):
    write_csv(tmp_path / "events/a.csv", EVENTS, EXTRA_VIEW_EVENTS * 2000)
    file_size = (tmp_path / "events/a.csv").stat().st_size
    settings({"spark.sql.files.maxPartitionBytes": str(file_size // 30 + 1)})
    ingested_df = stages.ingest_events(spark, f"{tmp_path}/events", lake, files=None)
    assert len(list_parquet_files(lake)) == 30
    assert_rows_equal(ingested_df, [(timestamp_at(0), 1, "view", 2, None)] * 2000)


def test_item_fact_is_written_with_default_file_count(spark, shop_exports, lake):
    queries.build_items(spark, shop_exports, lake)
    assert len(list_parquet_files(f"{lake}/items")) == 24


def test_rerun_with_smaller_input_fully_overwrites_previous_ingest(
    spark, source, lake, tmp_path
):
    stages.ingest_events(spark, f"{source}/events", lake)
    write_csv(tmp_path / "small.csv", EVENTS, [(millis(1.9), 1, "view", 2, None)])
    stages.ingest_events(spark, f"{tmp_path}/small.csv", lake)
    assert_rows_equal(read_lake(spark, lake), [(timestamp_at(1), 1, "view", 2, None)])


def test_ingest_does_not_overwrite_its_source(spark, source):
    with pytest.raises(ValueError, match="overlaps"):
        stages.ingest_properties(spark, f"{source}/props/*", source)
    assert Path(source, "props", "a.csv").exists()


def test_corrupt_input_leaves_existing_table_unchanged(spark, source, lake):
    input_path = f"{source}/events"
    output_path = f"{lake}/events"
    original_rows = collect_rows(
        stages.ingest_events(spark, input_path, output_path, files=2)
    )
    # Simulate a corrupt gzip file.
    Path(input_path, "broken.csv.gz").write_bytes(b"not an archive")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stages.ingest_events(spark, input_path, output_path, files=2)
    assert_rows_equal(read_lake(spark, output_path), original_rows)
