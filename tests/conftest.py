"""Shared fixtures for the Spark session and the market datasets."""

import os
from pathlib import Path

import pytest

from equipoise.session import local_session
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Generated code runs too briefly in tests to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
        ),
    }
    return local_session(cores=8, settings=settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_market(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_market(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_market(spark, tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_market", "awkward_market"])
def either_market(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))
