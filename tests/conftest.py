import os
from pathlib import Path

import pytest

from tests import made_up
from tests.support import write_folder
from wavemart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a non-UTC zone: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(tables):
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Create a small data directory with every data quality issue the jobs must handle."""
    return write_folder(
        tmp_path_factory.mktemp("messy"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a data directory with labels and population, but no survey rows or delivered file."""
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that builds a data directory from rows keyed by table name."""
    return lambda **rows_by_table: write_folder(tmp_path / "data", **rows_by_table)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
