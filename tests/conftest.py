import os

import pytest

from tests import oddities
from tests.builders import write_tables
from tests.support import parse_utc
from touchline import clock
from touchline.session import build_session

# Test inputs are tiny, so tune for startup time rather than throughput.
TEST_SPARK_CONF = {
    # Retry failed tasks once, to mimic task retries on a cluster.
    "spark.master": "local[*,2]",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session", autouse=True)
def load_time():
    """Freeze the clock at the time the sample tables were loaded."""
    clock.freeze_time(parse_utc("2026-04-15T18:00"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A large, half-hour UTC offset exposes any result that depends on the session time zone.
    session = build_session(
        {
            **TEST_SPARK_CONF,
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **oddities.generate_tables())


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes rows as input tables and returns their directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
