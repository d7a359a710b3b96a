import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from newstide.operators.lookups import ROWS_PER_SLICE_SETTING
from newstide.session import build_session
from newstide.storage.workspace import BROADCAST_LIMIT_SETTING, temporary_workspace


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("newstide tests", settings) as session, temporary_workspace(
        session
    ):
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session in a non-UTC time zone that plans small data as if it were large.

    Broadcast joins and shuffle partition coalescing are disabled, and hot keys are salted at a
    low threshold.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set(ROWS_PER_SLICE_SETTING, "50")
    return session


@pytest.fixture(scope="session")
def archive() -> str:
    """Return the path to the sample archive directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(request, outcomes) -> Callable[[Callable], None]:
    """Run all selected cases of a parametrized test concurrently, reporting each separately.

    Queries on small data spend most of their time in single-threaded query planning.
    """

    def run_concurrently(check: Callable) -> None:
        if request.node.nodeid not in outcomes:
            with ThreadPoolExecutor(4) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        run_in_context, params = (
                            copy_context().run,
                            item.callspec.params,
                        )
                        outcomes[item.nodeid] = pool.submit(
                            run_in_context, check, **params
                        )
        outcomes[request.node.nodeid].result()

    return run_concurrently
