"""Shared fixtures: one local Spark session in UTC and the input table folders."""

from __future__ import annotations

import os
import time

import pytest

from privlytics.session import build_session

# Collected timestamps become naive datetimes in the process zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[8]", "privlytics-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g", "spark.sql.warehouse.dir": warehouse,
           "spark.ui.showConsoleProgress": "false"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
