import os

import pytest
from pyspark.sql import SparkSession

from clickweir.runtime import SESSION_SETTINGS
from clickweir.streaming.job import StreamJob
from tests.awkward import write_edge_case_tables
from tests.support import FileStreamSource, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a large UTC offset to verify that results do not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the saved data sets")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for jobs that process all available input. Jobs share a checkpoint to simulate restarts."""
    return lambda checkpoint="checkpoint": StreamJob(
        spark, str(tmp_path / checkpoint), drain=True
    )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")
