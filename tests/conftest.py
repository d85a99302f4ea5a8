"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import pytest

from cartloom.session import build_session
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace
from tests import odd_shop
from tests.support import get_data_folder, write_source


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset with DST exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark SQL configs for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing to mimic shuffles on large datasets."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **odd_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd(spark, odd_dir) -> SourceTables:
    return SourceTables(spark, odd_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace.under(spark, str(tmp_path / "workspace"))
