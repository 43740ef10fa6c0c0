"""Shared fixtures: the Spark session, the supplied datasets and small generated extracts."""

import os
from functools import partial
from pathlib import Path

import pytest

from marketloom.runtime import run_concurrently
from marketloom.session import build_session
from tests.building import generate_edge_case_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has DST transitions at midnight; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a scale factor such as ``sf0.01`` to its dataset directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write an extract with nulls, duplicates, ties and edge-case strings."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write an extract with no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied", "awkward", "empty"])
def any_extract(request, supplied):
    """Parametrize a test over the supplied, edge-case and empty extracts."""
    if request.param == "supplied":
        return supplied("sf0.01")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def on_every_extract(spark, supplied, awkward, empty):
    """Return a function that runs ``check(session, directory)`` on all three extracts.

    The checks run concurrently to save time, each in its own session to isolate temporary views.
    """
    sessions = {
        directory: spark.newSession()
        for directory in (supplied("sf0.01"), awkward, empty)
    }

    def run_check(check, directory):
        try:
            check(sessions[directory], directory)
        except Exception as error:
            error.add_note(f"The input was {directory}")
            raise

    return lambda check: run_concurrently(
        spark, [partial(run_check, check, directory) for directory in sessions]
    )


@pytest.fixture
def extract(tmp_path_factory):
    """Return a factory that writes the given tables as an extract, leaving other datasets empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings, monkeypatch):
    """Simulate large inputs: disable auto-broadcast and partition coalescing, and split all groups."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("marketloom.operators.ordered.LARGE_GROUP_ROWS", 1)
