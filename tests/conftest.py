"""Shared fixtures: a local Spark session, sample tables and edge-case tables."""

import contextlib
import os

import pytest
from pyspark.sql import SparkSession

from signalframe.runtime import CHECKPOINT_DIR_KEY
from tests.awkward_tables import write_edge_case_tables

JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        # Tuned for thousands of tiny jobs: fast JIT compilation and no per-column call-site tracking.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
    )
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to a dataset of about 1,200 beats, large enough for training."""
    return os.path.join(os.path.abspath(os.environ["TEST_DATA_DIR"]), "sf0.01")


@pytest.fixture(scope="session")
def tiny_data():
    """Return the path to a dataset of about 120 beats."""
    return os.path.join(os.path.abspath(os.environ["TEST_DATA_DIR"]), "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tiny_data, tmp_path_factory):
    """Return the path to a copy of the tiny dataset with rows for every edge case the jobs must handle."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tiny_data, data_dir)
    return data_dir


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
