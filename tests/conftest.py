import os
from pathlib import Path

import pytest

from docketry.session import get_local_session


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(settings={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(tmp_path) -> str:
    """Return a temporary path for an empty store."""
    return str(tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, restoring the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate query plans for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
