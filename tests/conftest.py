"""Shared Spark session and fixtures for all tests."""

import pytest

from shelfwise.sources.store import Store
from tests.support import build_test_session


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="folder under TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(
                f"spark.sql.{key}", spark.conf.get(f"spark.sql.{key}")
            )
            spark.conf.set(f"spark.sql.{key}", value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
