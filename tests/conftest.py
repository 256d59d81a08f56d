"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from row_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="blendwise-tests-")
    session = (SparkSession.builder.master("local[8]").appName("blendwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
