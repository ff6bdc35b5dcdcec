"""Tests for event validation, event repair and warehouse-to-lake reconciliation."""

import uuid

import pytest

from cartlake.quality import queries
from cartlake.sources.exports import Exports
from cartlake.sources.lake import read_lake
from tests.support import assert_rows_equal, day, collect_rows, table


def test_every_event_is_stored_as_either_valid_or_quarantined(
    spark, odd_exports, tmp_path
):
    quarantined_df = queries.validate_events(spark, odd_exports, str(tmp_path))
    stored_df = (
        read_lake(spark, f"{tmp_path}/verdict=valid")
        .union(quarantined_df)
        .drop("failed_rules")
    )
    assert_rows_equal(stored_df, collect_rows(Exports(spark, odd_exports).raw_events))
