import os
from pathlib import Path

import pytest

from quayside.session import get_session
from tests.support import awkward
from tests.support.rows import LOOKUPS, write_tables


@pytest.fixture(scope="session")
def spark():
    # Codegen compile errors should fail the test, not silently fall back to interpreted mode.
    session = get_session("local[*]", {"spark.sql.codegen.fallback": "false"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder with one set of sample tables per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def lookups(tmp_path_factory) -> str:
    """Write a set of tables in which only the manually maintained lookup tables have rows."""
    return write_tables(tmp_path_factory.mktemp("lookups"), **LOOKUPS)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
