import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from airside.session import build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once, to mimic cluster behaviour."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path to a dataset of about 2,000 flights."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of about 20,000 flights."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset of about 200,000 flights."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def data_folder(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that builds a data directory from lists of rows keyed by table name.

    Unspecified columns are null and unspecified tables are empty.
    """
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
