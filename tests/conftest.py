"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from reelmart.session import start_session
from reelmart.storage.warehouse import Warehouse
from tests import shop
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def clean_shop(tmp_path_factory) -> str:
    return shop.write(tmp_path_factory.mktemp("clean"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return shop.write(tmp_path_factory.mktemp("odd"), **shop.DIRTY_DATASET)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the chain's warehouse"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
