"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from cartlake.catalog import AREAS, get_area_queries, get_named_queries
from cartlake.concurrency import run_concurrently
from cartlake.items import queries as items
from cartlake.operators.joins import MAX_HOT_KEYS
from cartlake.plans import erasure, refresh
from cartlake.plans.stages import write_dataset
from cartlake.sources.datasets import EVENTS
from cartlake.sources.exports import Exports
from cartlake.sources.lake import read_lake, write_lake
from cartlake.streaming.events import dedupe_events
from cartlake.visitors import queries as visitors
from tests.support import assert_rows_equal, day, collect_rows, table


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    return plan_of(rows).partition("== Initial Plan ==")[0]


def get_executed_plan_lines(rows: DataFrame) -> list[str]:
    """Run the query and return its plan lines, omitting initial AQE plans, even in subqueries."""
    rows.collect()
    plan_lines, initial_plan_depth = [], None
    for line in plan_of(rows).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return plan_lines


def shuffles_scan_before_join(plan: str, table_dir: str) -> bool:
    """Return whether any scan of the directory is shuffled before a join filters its rows."""
    ancestors, is_shuffled = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        ancestors = [
            ancestor for ancestor in ancestors if ancestor[0] < len(line) - len(node)
        ]
        if node.startswith("FileScan") and table_dir in node:
            consumers = [
                ancestor
                for _, ancestor in ancestors
                if re.match(r"Exchange|\w+Join", ancestor)
            ]
            is_shuffled.append(consumers[-1].startswith("Exchange"))
        ancestors.append((len(line) - len(node), node))
    assert is_shuffled, plan
    return any(is_shuffled)


@pytest.fixture(autouse=True)
def nothing_is_small(settings, monkeypatch):
    monkeypatch.setattr("cartlake.quality.events.MAX_BROADCAST_ITEMS", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test."""
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget

    def record_write(rows: DataFrame):
        written_dfs.append(rows)
        return get_writer(rows)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return written_dfs


@pytest.mark.parametrize("area", AREAS)
def test_plans_avoid_cross_joins_single_partition_bottlenecks_and_python_udfs(
    spark, odd_exports, written, area
):
    queries = get_area_queries(area).values()
    result_dfs = run_concurrently(
        spark, [partial(query, spark, odd_exports) for query in queries]
    )
    for plan in map(plan_of, result_dfs + written):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        )
        nodes = [
            node
            for node in plan.splitlines()
            if not re.search(r"- (Filter|Project) ", node)
        ]
        for node, child in pairwise(nodes):
            if "Exchange SinglePartition" in node:
                assert "Aggregate" in child, plan
            if "BroadcastExchange" in node:
                assert f"TakeOrderedAndProject(limit={MAX_HOT_KEYS}," in child, plan


def test_item_fact_scans_each_table_once_with_column_pruning_and_filter_pushdown(
    spark, odd_exports
):
    plan = get_final_plan(items.item_fact(spark, odd_exports))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (events_scan,), (props_scan,) = (
        [s for s in scans if f"raw_{name}" in s] for name in ("events", "props")
    )
    assert "ReadSchema: struct<event:string,itemid:bigint>" in events_scan
    assert "In(event, [addtocart,transaction,view])" in events_scan
    assert "In(property, [available,categoryid])" in props_scan
    assert plan.count("SortMergeJoin") == 3
    assert len(re.findall("WindowGroupLimit .*Partial", plan)) == 2


def test_visitor_fact_avoids_expand_and_sort(spark, odd_exports):
    plan = plan_of(visitors.visitor_fact(spark, odd_exports))
    assert not re.search("Expand|Sort", plan)
    # Partial aggregation precedes every shuffle, so no task gets all events for a hot visitor key.
    assert len(re.findall(r"Exchange .*\n.*HashAggregate", plan)) == plan.count(
        "Exchange "
    )


def test_bulk_visitor_erasure_uses_hash_join_without_sorting(
    spark, odd_exports, tmp_path, monkeypatch
):
    paths = refresh.rebuild_lake(spark, Exports(spark, odd_exports).raw, str(tmp_path))
    events = collect_rows(read_lake(spark, paths["events"]))
    plans = []
    erased_visitor = next(row[1] for row in events if row[1] is not None)
    request_rows = [(erased_visitor, day(1)), (erased_visitor, day(1)), (None, day(1))]
    requests_df = table(spark, "visitorid bigint, requested date", request_rows)

    def capture_plan_and_write(rows: DataFrame, path: str) -> DataFrame:
        rows.toArrow()
        plans.append(plan_of(rows).partition("== Initial Plan ==")[0])
        return write_lake(rows, path)

    monkeypatch.setattr(erasure, "write_lake", capture_plan_and_write)
    remaining_df = erasure.erase_visitors(requests_df, str(tmp_path), day(1))
    assert_rows_equal(remaining_df, [row for row in events if row[1] != erased_visitor])
    assert "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0]
    assert spark.conf.get(erasure.HASH_JOIN_SETTING) == "0b"


def test_top_items_applies_group_limit_before_shuffle(spark, odd_exports):
    plan = plan_of(items.top_items_per_category(spark, odd_exports))
    assert re.search(
        r"Exchange hashpartitioning\(categoryid.*\n.*WindowGroupLimit", plan
    )


def test_writing_typed_deliveries_avoids_shuffle(spark, odd_exports, written, tmp_path):
    write_dataset(Exports(spark, odd_exports).raw_events, EVENTS, str(tmp_path))
    assert "Exchange" not in plan_of(*written)


@pytest.mark.parametrize(
    ("name", "source", "scans"),
    [
        ("latest_property_rows", "raw_props", 1),
        ("self_join_group_max", "raw_props", 1),
        ("validate_events", "raw_events", 2),
    ],
)
def test_queries_avoid_redundant_scans_of_large_tables(
    spark, odd_exports, written, name, source, scans
):
    result_df = get_named_queries()[name](spark, odd_exports)
    plan_lines = [
        line for df in [*written, result_df] for line in get_executed_plan_lines(df)
    ]
    assert sum("FileScan" in line and source in line for line in plan_lines) == scans
