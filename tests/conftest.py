import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_tables
from tillroll.operators.skew import MIN_SHARE_SETTING
from tillroll.session import settings
from tillroll.workspace import scratch_scope

# Force the large-data code paths on small tables: split hot keys and disable broadcast joins.
LARGE_DATA_CONF = {MIN_SHARE_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a daylight saving time zone. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()


@pytest.fixture(autouse=True)
def own_scratch_space() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir)
    return str(data_dir)
