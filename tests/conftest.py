"""Shared fixtures: one local Spark session and the test panels.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` panels comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cartwise.session import RECOMMENDED_CONF


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def panel(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwise-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("cartwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.cartwise.outputDir", os.path.join(scratch, "output"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_panel() -> str:
    return panel("sf0.001")


@pytest.fixture(scope="session")
def medium_panel() -> str:
    return panel("sf0.01")


@pytest.fixture(scope="session")
def odd_panel() -> str:
    return os.path.join(data_dir(), "odd")
