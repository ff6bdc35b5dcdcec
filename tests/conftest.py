"""Shared fixtures for the Spark session and export folders."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cartlake.crosscheck import get_query_sql
from cartlake.session import build_session
from tests.odd_exports import write_empty_exports, write_dirty_exports
from tests.support import NON_DEFAULT_SESSION_SETTINGS, assert_matches_sql

# The tests run thousands of tiny jobs, too short-lived to benefit from the optimising JIT compiler.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cartlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def shop_exports() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop_exports() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory) -> str:
    return write_dirty_exports(tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    return write_empty_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sql_comparisons(request, spark):
    """Yield SQL comparison futures, keyed by each selected test's ``exports`` and ``query``.

    They run concurrently, since a single comparison leaves most cores idle. The shop exports are
    read in a session with a non-default time zone and ANSI mode disabled.
    """

    def compare_with_sql(query, folder: str, settings: dict[str, str]) -> None:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        assert_matches_sql(query(session, folder), get_query_sql(query), folder)

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            exports, query = (
                test.callspec.params["exports"],
                test.callspec.params["query"],
            )
            settings = NON_DEFAULT_SESSION_SETTINGS if exports == "shop_exports" else {}
            folder = request.getfixturevalue(exports)
            futures[exports, query] = pool.submit(
                compare_with_sql, query, folder, settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)
