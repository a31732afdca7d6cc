import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("country_lines", "state_lines", "station_lines", "inventory_lines", "daily", "map_regions")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[*]")
               .appName("stationkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", shared)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-")
