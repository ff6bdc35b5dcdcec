"""Tests for CSV files, lake storage, temporary views, scratch space and versioned tables."""

import gzip
from types import SimpleNamespace

import pytest

from cartlake.concurrency import run_concurrently
from cartlake.sources import files, scratch
from cartlake.sources.versioned import VersionedTables, read_table
from cartlake.sources.views import query_lake
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize(
    ("output", "overlaps"),
    [
        ("/shop/raw/events", True),
        ("/shop/raw/events/", True),
        ("file:///shop/lake/../raw", True),
        ("/shop/raw/events/typed.csv/part", True),
        ("/", True),
        ("/shop/raw/events/typed", False),
        ("/shop/raw/events2", False),
        ("/shop/lake/events", False),
    ],
)
def test_rejects_overlapping_input_and_output_paths(spark, output, overlaps):
    if overlaps:
        with pytest.raises(ValueError, match="overlaps"):
            files.require_disjoint_paths(spark, output, ["/shop/raw/events/*.csv"])
    else:
        files.require_disjoint_paths(spark, output, ["/shop/raw/events/*.csv"])


def test_query_lake_registers_and_drops_temp_views(spark):
    sql = (
        "SELECT id FROM clicks WHERE id > (SELECT avg(id) FROM (SELECT * FROM clicks))"
    )
    result_df = query_lake(spark, sql, {"clicks": spark.range(4)})
    assert not spark.catalog.tableExists("clicks")
    assert_rows_equal(result_df, [(2,), (3,)])


def test_query_lake_rejects_view_name_that_shadows_existing_table(spark):
    session = spark.newSession()
    session.range(1).createTempView("taken")
    with pytest.raises(ValueError, match="TAKEN"):
        query_lake(
            session, "SELECT 1", {"free": session.range(2), "TAKEN": session.range(3)}
        )
    assert session.table("taken").count() == 1
    assert not session.catalog.tableExists("free")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_iterative_materializer_retains_only_latest_iteration(spark):
    materializer = scratch.IterativeMaterializer("numbers")
    first_df = materializer.store(spark.range(3))
    first_files = first_df.inputFiles()
    assert_rows_equal(materializer.store(first_df.filter("id > 0")), [(1,), (2,)])
    assert first_files and not any(files.exists(spark, path) for path in first_files)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_batch_leaves_versioned_tables_unchanged(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))

    def write_batch(batch_id: str, value: int, fail: bool = False) -> None:
        batch_df = table(spark, "value int", [(value,)])
        with tables.commit(batch_id) as (_, new_version):
            new_version.replace(latest=batch_df)
            new_version.append("log", batch_df)
            if fail:
                raise OSError("stopped")

    with pytest.raises(FileNotFoundError):
        tables.current().read("latest")
    write_batch("first", 1)
    with pytest.raises(OSError, match="stopped"):
        write_batch("second", 2, fail=True)
    assert (
        tables.applied("first")
        and not tables.applied("second")
        and not tables.applied("irst")
    )
    assert_rows_equal(tables.current().read("latest"), [(1,)])
    assert_rows_equal(tables.current().read_appended("log"), [(1,)])
    for name in ("latest", "log/"):
        assert_rows_equal(read_table(spark, f"{tmp_path}/{name}"), [(1,)])
    write_batch("third", 3)
    write_batch("fourth", 4)
    assert_rows_equal(tables.current().read("latest"), [(4,)])
    assert_rows_equal(tables.current().read_appended("log"), [(1,), (3,), (4,)])


@pytest.mark.parametrize("label", ["", "../up", "a/b", "any*", "a=b"])
def test_rejects_batch_ids_unsafe_in_paths_or_globs(spark, tmp_path, label):
    with pytest.raises(ValueError):
        VersionedTables(spark, str(tmp_path)).applied(label)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
