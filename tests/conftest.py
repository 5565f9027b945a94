import os
from pathlib import Path

import pytest

from dimloom import build_session
from dimloom.config import MAX_BROADCAST_BYTES, MAX_PINNED_ROWS, MIN_SLICE_ROWS
from dimloom.session import overridden
from dimloom.sinks import tables
from tests.rough_data import write_dirty_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Use a fractional-hour UTC offset to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("dimloom-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 retail datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_dataset(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small data: split hot keys and disable size-based broadcasts."""
    with overridden(
        spark,
        {
            MIN_SLICE_ROWS.key: 5,
            MAX_BROADCAST_BYTES.key: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture
def nothing_pinned(spark):
    """Treat even the rule tables as too large to broadcast."""
    with overridden(
        spark, {MAX_PINNED_ROWS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def next_run(monkeypatch):
    """Return a callable that simulates a new run by treating existing tables as written by an earlier process."""
    return lambda: monkeypatch.setattr(tables, "_MADE_HERE", set())
