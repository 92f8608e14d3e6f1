"""Shared fixtures: one local Spark session per test run and the test data folders."""

from __future__ import annotations

import tempfile

import pytest

from datafolders import data_dir
from vitalstream.session import build_session




@pytest.fixture(scope="session")
def spark():
    session = build_session("vitalstream-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitalstream-tests-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture()
def scratch(spark) -> str:
    from vitalstream.session import work_dir
    return work_dir(spark, "test")
