import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import generate_edge_case_tables, write_shop
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a small local session with a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def background():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, background) -> Callable[[Callable], None]:
    """Return a function that runs a check with the current test case's parameters.

    The first case submits all parametrized cases to the thread pool, because small Spark jobs leave cores idle.
    """
    pool, futures = background

    def run_check(check: Callable) -> None:
        if request.node not in futures:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            futures.update(
                {case: pool.submit(check, **case.callspec.params) for case in cases}
            )
        futures[request.node].result()

    return run_check
