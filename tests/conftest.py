"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests import awkward
from tests.building import write_table
from wardline.jobs.training import train
from wardline.session import (
    BROADCAST_THRESHOLD_BYTES,
    MAX_CACHED_FOREST_ROWS,
    HOT_KEY_THRESHOLD,
    build_session,
)
from wardline.sources.scratch import CHECKPOINT_DIR
from wardline.sources.tables import HISTORY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch unintended conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths on small inputs: multiple partitions, hot keys and no broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
            BROADCAST_THRESHOLD_BYTES: "0",
            HOT_KEY_THRESHOLD: "3",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run the test once with the default config and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def without_forest_cache(configure, monkeypatch):
    """Set the training row limit for Spark ML's random forest to zero, and fail if it is still fitted."""
    configure({MAX_CACHED_FOREST_ROWS: "0"})
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Spark ML would cache every row"),
    )


def get_test_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Create a data directory of handwritten edge-case rows."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in awkward.TABLES:
        write_table(table.path(data_dir), rows, table.schema)
    return data_dir


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Create a data directory of empty tables."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table, _ in awkward.TABLES:
        write_table(table.path(data_dir), [], table.schema)
    return data_dir
