import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import TableStore, build_session
from tests.rows import LandingZone
from tests.support import disable_broadcast_joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog"),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(tmp_path: Path) -> LandingZone:
    """Create a landing zone with small, valid dimensions and empty fact tables to populate."""
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_dimensions(spark: SparkSession) -> Iterator[None]:
    """Treat every unbounded table as too large to broadcast."""
    with disable_broadcast_joins(spark):
        yield
