from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from stakebook import build_session
from tests.awkward import EDGE_CASE_ROWS
from tests.support import TABLES, read_table, require_sample_data, write_register


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so that groups span several tasks even in tiny shuffles."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def dirty_register(tmp_path_factory) -> str:
    """Write the smallest sample register plus handwritten edge-case rows and return its path."""
    sample_dir = require_sample_data("sf0.001")
    tables = {
        t: read_table(sample_dir, t) + EDGE_CASE_ROWS[t.removeprefix("later_")]
        for t in TABLES
    }
    return write_register(tmp_path_factory.mktemp("dirty"), **tables)
