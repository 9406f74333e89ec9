import os

import pytest

from lendspark.session import build_session
from tests.awkward_book import generate_edge_case_tables
from tests.support import write_landing_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        # Use a large, fractional-hour UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Many tests share generated code, so a large codegen cache avoids recompilation.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """A landing folder with a realistic book of about 3,000 applications."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample():
    """Return a landing folder with a realistic dataset of about 30,000 loan applications."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A landing folder with a small book full of nulls, copies, hot keys and boundary values."""
    return write_landing_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A landing folder whose tables have no rows."""
    return write_landing_files(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), []),
    )


@pytest.fixture
def store(tmp_path):
    """Return the root path for a new store."""
    return str(tmp_path / "store")
