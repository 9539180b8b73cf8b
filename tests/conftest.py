"""Shared fixtures: a Spark session, the sample data, and a small bank dataset of edge cases."""

from __future__ import annotations

import os

import pytest

from tellerhouse.operators.sequences import HOT_KEY_ROWS_SETTING
from tellerhouse.plans.daily import backfill
from tellerhouse.session import build_session
from tellerhouse.sources.landed import DAILY_INPUTS, read_inputs
from tellerhouse.storage.warehouse import Warehouse
from tests.support.awkward_bank import write_edge_case_bank
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
            # Query planning dominates on data this small, so expensive JIT optimisation never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A folder of landed edge-case inputs; see :mod:`tests.support.awkward_bank`."""
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_warehouse(spark, awkward, tmp_path_factory):
    """A warehouse built by one uninterrupted backfill of the edge-case inputs. Treat it as read-only."""
    backfilled = Warehouse(spark, str(tmp_path_factory.mktemp("awkward-warehouse")))
    backfill(read_inputs(spark, awkward, DAILY_INPUTS), backfilled)
    return backfilled


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_small_tasks(spark):
    """Disable AQE partition coalescing so that split scans actually cross partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def every_key_is_hot(spark, many_small_tasks):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "0"}):
        yield
