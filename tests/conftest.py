"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dispatchlens.operators.skew import HOT_KEY_ROWS_SETTING
from dispatchlens.session import build_session
from dispatchlens.sources.tables import Tables
from tests.made_up import HOT_KEY_ROWS, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone whose DST gap falls within the test data."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Tests run many short queries, which do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def split_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so the synthetic data's hot device is split into many slices."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS)
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
