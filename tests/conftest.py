import os

import pytest

from buyerlens.support import bounded
from buyerlens.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry failed tasks once to mimic cluster behaviour.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    session = start_session("buyerlens-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the sample dataset with about 400 clients."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to the sample dataset with about 4,000 clients."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["within the size limit", "beyond the size limit"])
def small_limit(request, monkeypatch):
    """Run a test twice: with the default row limit, and with every table too large to collect or broadcast."""
    if request.param == "beyond the size limit":
        monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", 0)


@pytest.fixture
def spark_setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
