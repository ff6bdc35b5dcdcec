"""Test every CLI command through the argument parser."""

import uuid

import pytest

from cartlake.catalog import get_named_queries
from cartlake.cli import main
from cartlake.sources.datasets import DATASETS, EVENTS, PROPS
from cartlake.sources.exports import Exports
from cartlake.sources.lake import read_lake, write_lake
from tests.golden import (
    GOLDEN_CATS,
    GOLDEN_EVENTS,
    GOLDEN_ITEMS,
    GOLDEN_PROPS,
    write_golden_source,
)
from tests.support import (
    assert_rows_equal,
    make_cats_df,
    list_parquet_files,
    day,
    unregister_tables,
    millis,
    make_props_df,
    table,
    write_csv,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` in the command to the test's temporary directory."""
    write_golden_source(tmp_path / "source")
    return lambda command, *extra_args: main(
        [*(arg.replace("@", str(tmp_path)) for arg in command.split()), *extra_args]
    )


@pytest.fixture
def dataset() -> str:
    return f"shop_{uuid.uuid4().hex}"


def test_pipeline_stages_run_individually(spark, run, dataset, tmp_path):
    run("ingest-categories @/source/cats/* @/cats")
    run("ingest-events @/source/events/* @/events --files auto")
    run("ingest-properties @/source/props/* @/props --files 1")
    run("build-items @/cats/* @/events/* @/props/* @/items --count-type bigint")
    run(f"publish @/cats @/events @/props @/items --dataset {dataset} --tables c e p i")
    assert len(list_parquet_files(tmp_path / "props")) == 1
    assert dict(spark.table(f"{dataset}.i").dtypes)["views"] == "bigint"
    assert_rows_equal(spark.table(f"{dataset}.i"), GOLDEN_ITEMS)


def test_refresh_and_sql(spark, run, dataset, capsys):
    run(
        f"refresh @/source @/lake --dataset {dataset} --location @/warehouse --run-id 2024-01-02"
    )
    assert_rows_equal(spark.table(f"{dataset}.items"), GOLDEN_ITEMS)
    run(
        "sql --table fact=@/lake/items",
        "SELECT sum(purchased) * 1111 AS bought FROM fact",
    )
    assert "3333" in capsys.readouterr().out


def test_verify_reports_mismatched_tables(spark, run, dataset):
    warehouse_args = f"--dataset {dataset} --location @/warehouse"
    verify_command = (
        f"verify @/lake/cats @/lake/events @/lake/props @/lake/items {warehouse_args}"
    )
    run(f"refresh @/source @/lake {warehouse_args}")
    unregister_tables(spark, dataset)
    run(verify_command)
    run("ingest-events @/source/events/a.csv @/lake/events")
    with pytest.raises(SystemExit, match="lake in events$"):
        run(verify_command)


@pytest.mark.parametrize(
    ("into", "read", "rows"),
    [
        ("events", read_lake, len(GOLDEN_EVENTS)),
    ],
)
def test_merge(spark, run, tmp_path, into, read, rows):
    for _ in range(2):
        run(f"merge @/source @/table --into {into} --batch-id first")
    assert read(spark, str(tmp_path / "table")).count() == rows


def test_compact_and_erase(spark, run, dataset, tmp_path):
    for batch_id in "ab":
        run(f"merge @/source @/dated --into events --batch-id {batch_id}")
    run("compact @/dated")
    assert len(list_parquet_files(tmp_path / "dated")) == 2
    run(f"refresh @/source @/lake --dataset {dataset}")
    requests = table(spark, "visitorid bigint, requested date", [(100, day(1))])
    write_lake(requests, f"{tmp_path}/asked")
    run(f"erase @/lake @/asked --day {day(1)}")
    assert read_lake(spark, f"{tmp_path}/lake/events").count() == len(GOLDEN_EVENTS) - 5


def test_check_files_routes_each_line_to_exactly_one_table(spark, run, tmp_path):
    run("check-files @/source @/checked")
    assert_rows_equal(
        read_lake(spark, f"{tmp_path}/checked/quarantine"),
        [
            ("events", "a.csv", 3, "bad_time", ",101,view,1,"),
            ("props", "a.csv", 11, "bad_time", ",8,categoryid,10"),
        ],
    )
    valid_counts = [
        read_lake(spark, f"{tmp_path}/checked/{name}").count() for name in DATASETS
    ]
    assert valid_counts == [
        len(GOLDEN_CATS),
        len(GOLDEN_EVENTS) - 1,
        len(GOLDEN_PROPS) - 1,
    ]
    assert (
        read_lake(spark, f"{tmp_path}/checked/audit").filter("header_ok").count() == 6
    )


@pytest.mark.parametrize(
    "command",
    [
        "stream-ingest-events @/source/events",
        "stream-dedupe-events @/events",
        "stream-hourly-activity @/events @/aside",
        "stream-category-activity @/events @/lake/props",
        "stream-sessions @/events",
        "stream-cart-conversions @/events",
        "stream-item-fact @/lake/cats @/events @/props --count-type bigint",
        "stream-availability-changes @/props",
    ],
)
def test_streams(spark, settings, run, tmp_path, command):
    settings({"spark.sql.shuffle.partitions": "1"})
    write_lake(make_cats_df(spark, GOLDEN_CATS), f"{tmp_path}/lake/cats")
    write_lake(make_props_df(spark, GOLDEN_PROPS), f"{tmp_path}/lake/props")
    for source, rows in ((EVENTS, GOLDEN_EVENTS), (PROPS, GOLDEN_PROPS)):
        delivery_df = table(
            spark, source.delivery_schema, [(*row, day(2)) for row in rows]
        )
        write_lake(delivery_df, f"{tmp_path}/{source.name}")
    run(f"{command} @/output @/progress")
    assert list_parquet_files(tmp_path / "output")


def test_queries_and_streams_process_landed_deliveries_exactly_once(
    spark, run, tmp_path
):
    write_csv(tmp_path / "next/events/a.csv", EVENTS, [(millis(), 1, "view", 2, None)])
    table_paths = " ".join(f"@/exports/raw_{name}.parquet" for name in DATASETS)
    for source, days in [("source", 2), ("next", 3), ("next", 3)]:
        run(f"land @/{source} @/exports --delivered {day(days)}")
        run(f"stream-item-fact {table_paths} @/fact @/progress")
    run("query item_fact @/exports --save @/built")
    run("sql --table fact=@/fact/items --save @/streamed", "TABLE fact")
    expected = [(2, 1, None, 1, 0, 0, 0), *(row for row in GOLDEN_ITEMS if row[0] != 2)]
    assert_rows_equal(read_lake(spark, f"{tmp_path}/built"), expected)
    assert_rows_equal(read_lake(spark, f"{tmp_path}/streamed"), expected)
    delivery_counts = (
        Exports(spark, f"{tmp_path}/exports").raw_events.groupBy("delivered").count()
    )
    assert_rows_equal(delivery_counts, [(day(2), len(GOLDEN_EVENTS)), (day(3), 1)])


def test_query_accepts_dates_and_persists_output_tables(
    spark, run, odd_exports, tmp_path
):
    dates_arg = "snapshot_dates=2024-01-02,2024-01-09"
    run(
        f"query item_fact_snapshots {odd_exports} --set {dates_arg} --output @/kept --save @/result"
    )
    for name in ("kept", "result"):
        snapshot_dates = (
            read_lake(spark, f"{tmp_path}/{name}").select("snapshot_date").distinct()
        )
        assert_rows_equal(snapshot_dates, [(day(1),), (day(8),)])


@pytest.mark.parametrize(
    "name",
    ["item_fact", "item_fact_one_row", "item_fact_changes", "build_items"],
)
def test_item_fact_queries_accept_count_type(spark, run, odd_exports, tmp_path, name):
    run(f"query {name} {odd_exports} --set count_type=bigint --save @/result")
    assert dict(read_lake(spark, f"{tmp_path}/result").dtypes)["views"] == "bigint"


@pytest.mark.parametrize(
    "surplus", ["--set cutoff=2024-01-01", "--set folder=x", "--output @/x"]
)
def test_query_rejects_unsupported_options(run, odd_exports, surplus):
    with pytest.raises(SystemExit, match="distinct_items"):
        run(f"query distinct_items {odd_exports} {surplus}")


def test_query_does_not_overwrite_input(run, odd_exports):
    with pytest.raises(ValueError, match="overlaps"):
        run(f"query distinct_items {odd_exports} --save {odd_exports}")


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_named_queries()) <= set(capsys.readouterr().out.split())
