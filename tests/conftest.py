import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from termlink import Store
from termlink.execution.session import build_session
from termlink.queries.inputs import Inputs
from tests.brute_force.results import ExpectedResults
from tests.sample_tables import write_sample


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task so that tests can inject a task failure.
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            # Days and months are defined in UTC and must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory):
    return write_sample(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    """Return the sample tables and a matcher whose indexes are shared across tests."""
    return Inputs(spark, sample_dir)


@pytest.fixture(scope="session")
def expected(sample_dir):
    return ExpectedResults(sample_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Return a context manager that sets Spark session configs and unsets them on exit."""

    @contextmanager
    def override_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)

    return override_conf
