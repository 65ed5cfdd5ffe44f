"""Shared fixtures for the Spark session, sample extracts and isolated per-test warehouses."""

import os
from pathlib import Path

import pytest

from larder.session import build_session
from larder.settings import HOT_KEY_ROWS, WAREHOUSE_NAME
from larder.storage.filesystem import unique_name
from larder.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_extract
from tests.support import write_extract


class _LazyExtracts(dict):
    """Extract paths by name. Paths under ``TEST_DATA_DIR`` are resolved only on access."""

    def __missing__(self, name):
        subdir = {"small": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}[name]
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds {subdir}", pytrace=False
            )
        return str(Path(os.environ["TEST_DATA_DIR"], subdir))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, so prefer fast JIT compilation to peak speed.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts(tmp_path_factory):
    """Return the paths of three realistic extracts, an edge-case extract and an empty one."""
    return _LazyExtracts(
        awkward=write_edge_case_extract(tmp_path_factory.mktemp("awkward"), seed=1),
        empty=write_extract(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-input code paths: disable auto-broadcast and lower the hot key threshold."""
    configure({HOT_KEY_ROWS.key: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def own_namespaces(configure):
    """Isolate the test's catalog namespaces by giving its warehouse a unique name."""
    configure({WAREHOUSE_NAME.key: f"test_{unique_name()}"})


@pytest.fixture
def target(tmp_path, own_namespaces):
    """Return a warehouse path to share across multiple runs within a test."""
    return str(tmp_path / "warehouse")
