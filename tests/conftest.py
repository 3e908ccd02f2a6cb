"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyflow.schemas import TABLES
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

# The tests run thousands of tiny jobs, so startup overhead dominates their runtime.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local session. Its time zone has a half-hour offset and DST to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins and AQE, so the operators must handle skew themselves."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> Callable[[str], str]:
    """Map a dataset name (a scale factor such as ``sf0.001``, ``odd`` or ``empty``) to its directory."""
    generated_dirs = {
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
        ),
    }
    return lambda name: generated_dirs.get(name) or os.path.join(
        os.environ["TEST_DATA_DIR"], name
    )


@pytest.fixture(params=["sf0.001", "odd", "empty"])
def data_dir(request, tables) -> str:
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return tables(request.param)
