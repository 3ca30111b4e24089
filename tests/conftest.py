from __future__ import annotations

import os

import pytest

from tests.markets import make_edge_case_market, write_market
from valuesieve.session import create_session


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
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
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to keep small data distributed."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_market():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_market():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    return write_market(
        tmp_path_factory.mktemp("odd market"), **make_edge_case_market(seed=1)
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty-market"))


@pytest.fixture
def market(tmp_path_factory):
    """Return a factory that writes a dataset from per-table rows; omitted tables are empty."""
    return lambda **tables: write_market(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes ``{relative path: text}`` as files under ``tmp_path``."""

    def write_files(files):
        for relative_path, text in files.items():
            (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / relative_path).write_bytes(text.encode())

    return write_files
