from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.archives import awkward_tables, eventful_tables, write_archive
from tests.support import NO_BROADCAST_CONF
from tonewire.session import build_session
from tonewire.settings import session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession in a non-UTC time zone, as results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive with nulls, ties, duplicates, malformed records and skewed keys."""
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def eventful(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an archive with the ``awkward`` data plus injected events."""
    return write_archive(tmp_path_factory.mktemp("eventful"), **eventful_tables())


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test on both the broadcast path (small data) and the shuffle path (data above every size threshold)."""
    with session_settings(
        spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}
    ):
        yield
