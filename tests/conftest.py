import os
import sys
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

# Python-side datetimes of collected rows are shown in UTC, like the session.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stationflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stationflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    found = os.environ.get("TEST_DATA_DIR")
    if not found:
        pytest.skip("TEST_DATA_DIR is not set")
    return found


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return path


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
