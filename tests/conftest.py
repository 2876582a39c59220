import os
from pathlib import Path

import pytest

from footfall.operators.joins import BROADCAST_BYTES_SETTING
from footfall.runtime import build_session
from footfall.sources.files import Folder
from footfall.sources.workspace import Workspace
from tests import shop

# Thousands of tiny jobs gain nothing from large memory pages or the optimizing JIT compiler.
FAST_STARTUP_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_addoption(parser):
    parser.addoption(
        "--full-models", action="store_true", help="train with all rounds as well"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            **FAST_STARTUP_SETTINGS,
            # Use a half-hour offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return shop.write_tables(
        tmp_path_factory.mktemp("odd"), shop.generate_edge_case_sessions()
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark config values and restore the originals after the test."""
    originals = []

    def set_conf(name: str, value: object) -> None:
        originals.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, original in reversed(originals):
        if original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)


@pytest.fixture
def tiny_broadcasts(settings):
    """Lower the broadcast thresholds so small tables exercise the large-table code paths."""
    settings(BROADCAST_BYTES_SETTING, 600)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
