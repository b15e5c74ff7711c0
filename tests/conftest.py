"""Shared Spark session and snapshot fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from seatmeter.session import build_session
from seatmeter.storage.warehouse import Warehouse
from tests.samples import generate_edge_case_tables, write_snapshot

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark", max_examples=10, deadline=None, database=None, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default_database")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    with ExitStack() as stack:

        def override_conf(key: str, value: str) -> None:
            original = spark.conf.get(key, None)
            stack.callback(
                lambda: (
                    spark.conf.unset(key)
                    if original is None
                    else spark.conf.set(key, original)
                )
            )
            spark.conf.set(key, value)

        yield override_conf


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.fresh(spark, "test")


def get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    return get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_snapshot() -> str:
    return get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
