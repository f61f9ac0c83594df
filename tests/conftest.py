"""Fixtures shared by all tests."""

import os

import pytest

from gavel.session import build_session
from gavel.sources.store import MarketStore
from gavel.sources.table import Table
from tests import awkward_market
from tests.builders import InjectedFailure, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_market.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, str(tmp_path / "the store")).create()


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the next call to a table's method fail before it runs."""

    def inject_failure(table_name, method="insert_absent"):
        original_method = getattr(Table, method)
        should_fail = [True]

        def fail_once(table, *args, **kwargs):
            if table.spec.name == table_name and should_fail:
                should_fail.clear()
                raise InjectedFailure(table_name)
            return original_method(table, *args, **kwargs)

        monkeypatch.setattr(Table, method, fail_once)

    return inject_failure
