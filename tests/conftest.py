"""Shared test fixtures. Set TEST_DATA_DIR to the directory containing the stored feeds."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import eventlens
from tests.feeds import generate_feeds
from tests.support import StreamingJobHarness, force_key_splitting, write_feeds


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(eventlens.__file__).parent.parent)
        )
        # Use an unusual time zone to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case feeds whose timestamps cross the Unix epoch."""
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_feeds(start_s=-400))


@pytest.fixture(scope="session")
def side_by_side(request: pytest.FixtureRequest) -> Callable:
    """Return a function that runs a job for the ``name`` of each selected test using a fixture.

    These small jobs spend most of their time waiting on Spark, so they run concurrently. A job's
    exception is raised in the test that requests its result.
    """

    def run_concurrently(
        fixture_name: str, job: Callable[[str], object]
    ) -> dict[str, Future]:
        tests = (
            test for test in request.session.items if fixture_name in test.fixturenames
        )
        names = [test.callspec.params["name"] for test in tests]
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {name: pool.submit(job, name) for name in names}

    return run_concurrently


@pytest.fixture
def split_keys() -> Iterator[None]:
    with force_key_splitting():
        yield


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def deliveries(spark: SparkSession, tmp_path: Path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)
