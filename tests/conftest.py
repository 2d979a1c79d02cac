"""Shared Spark session and test-data locations for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="engagekit-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("engagekit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", shared)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
