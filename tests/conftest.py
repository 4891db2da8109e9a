import os

import pyarrow.parquet as pq
import pytest

from fragledger.session import build_session
from tests import awkward_feed
from tests.support import TABLES

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
SHORT_JOB_FLAGS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with a non-UTC time zone that uses multiple partitions even for tiny inputs."""
    session = build_session(
        "fragledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_FLAGS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """A session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def jdbc_url(spark, tmp_path):
    """The URL of an empty in-memory Derby database, embedded in Spark's JVM with no open port."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_feed.write_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory):
    """A data directory in which every table except ``feed_sessions`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        pq.write_table(
            table if name == "feed_sessions" else table[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
