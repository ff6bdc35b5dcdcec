"""Tests for delivery expiry: retention boundaries, reruns, failures and subsequent loads."""

import pytest

from cartlake.cli import main
from cartlake.plans import retention
from cartlake.sources.datasets import EVENTS
from cartlake.sources.versioned import read_table
from tests.support import (
    assert_rows_equal,
    list_parquet_files,
    day,
    inject_commit_failure,
    millis,
    table,
)

DELIVERED_EVENTS = [
    (millis(days=500), 1, "view", 1, None, day(9)),
    (None, 1, "transaction", 1, 7, day(10)),
    (None, 1, "transaction", 1, 7, day(10)),
    (millis(), 1, "View", None, None, day(10)),
    (0, 1, "addtocart", 1, None, day(11)),
]
EXPECTED_ON_DAY_100 = [(1, 1, 3, 1, 1, 2), (None, 0, 1, 0, 0, 0)]


def load(spark, root: str, rows) -> None:
    retention.load_deliveries(
        EVENTS.to_lake(table(spark, EVENTS.delivery_schema, rows)), root
    )


def test_deliveries_expire_at_ninety_days_and_lifetime_counts_are_preserved(
    spark, tmp_path
):
    root = str(tmp_path)
    load(spark, root, DELIVERED_EVENTS)
    original_files = list_parquet_files(tmp_path / "events")
    for run_day in (99, 100, 100):
        retention.expire_events(spark, root, day(run_day))
    assert_rows_equal(retention.lifetime_counts(spark, root), EXPECTED_ON_DAY_100)
    retained_df = read_table(spark, f"{root}/events")
    assert_rows_equal(retained_df.select("delivered"), [(day(11),)])
    assert list_parquet_files(tmp_path / "events") == original_files

    expired_dirs = retention.expired_folders(spark, root)
    input_paths = " ".join(retention.lifetime_counts(spark, root).inputFiles())
    assert len(expired_dirs) == 2 and not any(
        directory in input_paths for directory in expired_dirs
    )


@pytest.mark.parametrize("committed", [False, True])
def test_expiry_retry_after_commit_failure_counts_events_exactly_once(
    spark, tmp_path, committed
):
    root = str(tmp_path)
    load(spark, root, DELIVERED_EVENTS[:-1])
    with inject_commit_failure(committed), pytest.raises(OSError):
        retention.expire_events(spark, root, day(100))
    load(spark, root, DELIVERED_EVENTS)
    retention.expire_events(spark, root, day(100))
    assert_rows_equal(retention.lifetime_counts(spark, root), EXPECTED_ON_DAY_100)


def test_cli_loads_and_expires_events_and_prints_expired_directories(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "lake")
    exports_dir = str(tmp_path / "exports")
    table(spark, EVENTS.delivery_schema, DELIVERED_EVENTS).write.parquet(
        f"{exports_dir}/raw_events.parquet"
    )
    main(
        [
            "expire",
            root,
            "--day",
            str(day(12)),
            "--age-days",
            "1",
            "--load-from",
            exports_dir,
        ]
    )
    assert_rows_equal(
        retention.lifetime_counts(spark, root),
        [(1, 0, 4, 1, 1, 2), EXPECTED_ON_DAY_100[1]],
    )
    assert capsys.readouterr().out.split() == retention.expired_folders(spark, root)
