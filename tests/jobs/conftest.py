"""Data directory fixtures for end-to-end job tests."""

from pathlib import Path

import pytest

from tests.rough_tables import write_empty_tables, write_dirty_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def data():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Return the directory of the optional dataset with nulls, duplicate rows and duplicate keys."""
    if not Path(data_dir("odd")).is_dir():
        pytest.skip("the test data have no folder 'odd'")
    return data_dir("odd")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    return write_dirty_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_empty_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))
