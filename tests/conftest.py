"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from restframe import prepare
from tests.bruteforce.basics import Dataset
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Use a half-hour UTC offset with DST to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parent.parent))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield prepare(session)
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    return Dataset(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return Dataset(data_dir)
