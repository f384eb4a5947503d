"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import LARGE_SCALE_CONF, write_tables
from tickloom import schemas
from tickloom.session import allow_repeated_json_keys
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import TickTable
from tickloom.workspace import CHECKPOINT_DIR_CONF

settings.register_profile(
    "spark", deadline=None, max_examples=12, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    allow_repeated_json_keys(session)
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options for the duration of one test."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force small inputs through the large-scale code paths."""
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.01"
        pytest.exit(message, pytest.ExitCode.USAGE_ERROR)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLE_SCHEMAS, [])
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Return the sample directory, or the edge-case directory with large-scale settings on."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path):
    return TickTable(spark, str(tmp_path / "ticks"))


@pytest.fixture
def reports(spark, tmp_path):
    return ReportLogs(spark, str(tmp_path / "reports"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")
