"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from pagepulse import build_session
from pagepulse.sources.file_store import FileStore
from pagepulse.streaming.runner import StreamConfig
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    SETTINGS_BY_DATASET,
    session_settings,
    write_export,
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("pagepulse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables()},
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=SETTINGS_BY_DATASET)
def any_dir(request, spark):
    """Yield each dataset's directory, with that dataset's session settings applied."""
    with session_settings(spark, SETTINGS_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> FileStore:
    return FileStore(spark, str(tmp_path / "store"))


@pytest.fixture
def progress(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "progress"))
