"""Shared fixtures for the Spark session and the extract directories."""

import contextlib
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from varve.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir}",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a zone far from UTC with daylight saving time to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Mimic a cluster: failed tasks are retried, and Python workers start outside the directory containing the package.
    with contextlib.chdir(work_dir):
        session = (
            SparkSession.builder.master("local[*, 2]")
            .appName("varve-tests")
            .config(map=settings)
            .getOrCreate()
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def database(spark):
    """Create a fresh in-memory Derby database in the Spark JVM."""
    return Database(
        spark,
        {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"},
        connections=4,
    )


@pytest.fixture(scope="session")
def small_extracts() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_extracts() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_extracts() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_extracts(small_extracts, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_extracts(Path(small_extracts), output_dir)
    return str(output_dir)


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
