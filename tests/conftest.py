"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfcast-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shelfcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
