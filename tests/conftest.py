"""Shared fixtures: one Spark session, the sample datasets, and settings that simulate a large run."""

import os
from pathlib import Path

import pytest

from airtally.session import RECOMMENDED_SETTINGS, build_session, session_settings
from tests.awkward_dataset import LARGE_SCALE_CONF, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "airtally tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def plain_spark(spark):
    """Return a session with the runtime-modifiable recommended settings reset to Spark's defaults."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, RECOMMENDED_SETTINGS):
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets sf0.01 and sf0.1",
            2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the query plans for small inputs and with those for large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
