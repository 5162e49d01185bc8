"""Shared fixtures: the Spark session, test datasets and an empty store."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linemetrics.jobs.bootstrap import bootstrap
from linemetrics.operators import keys
from linemetrics.operators.sequences import MIN_SLICE_ROWS_SETTING
from linemetrics.session import CHECKPOINT_DIR_KEY, build_session, setting
from linemetrics.sources.store import Store
from tests.builders import write_tables
from tests.odd_plant import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session with a half-hour UTC offset and DST, neither of which should affect results."""
    session = build_session(
        "linemetrics-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to ten days of sample data for a plant with about sixty machines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with many nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that keys with only a few dozen rows are split."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, 1):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, monkeypatch) -> str:
    """Path to each dataset. Edge-case data uses the large-input code paths: sliced, not broadcast."""
    if request.param == "odd":
        request.getfixturevalue("small_slices")
        monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """A store with the standard statuses and no events."""
    empty_store = Store(spark, str(tmp_path / "store"))
    bootstrap(empty_store)
    return empty_store
