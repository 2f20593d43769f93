"""Shared test fixtures, including the Spark session and a factory for small DataFrames."""

import pytest

from tablewright.runtime.session import build_session
from tablewright.sources.tables import create_literal_table
from tests.support import InMemoryReporter


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", conf)


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows. Single-column rows may be given as scalars."""

    def create_df(schema, rows):
        return create_literal_table(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def reports():
    return InMemoryReporter()
