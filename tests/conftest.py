import os

import pytest

from firstspin.runtime.staging import Staged
from firstspin.session import build_session
from firstspin.sources.tables import read_tables
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow two attempts per task so that tests can inject a failure into the first.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("firstspin tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_with(spark):
    """Return a factory for sessions with SQL config overrides, leaving the shared one unchanged."""

    def create_session(settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_folder(tmp_path_factory):
    """Return a factory that writes the given rows to a new folder. Omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def make_tables(spark, make_folder):
    return lambda **rows: read_tables(spark, make_folder(**rows))


@pytest.fixture
def staged_frames(monkeypatch):
    """Capture every DataFrame that a job stages, before it is materialized."""
    captured, original_init = [], Staged.__init__

    def spy_init(staged, df, *args, **metrics):
        captured.append(df)
        original_init(staged, df, *args, **metrics)

    monkeypatch.setattr(Staged, "__init__", spy_init)
    return captured
