import os
from functools import partial

import pytest

from metricframe.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from metricframe.session import build_session, session_settings
from tests.fleet import to_arrow_table, generate_dirty_tables, write_tables
from tests.recording import RecordingTransportFactory
from tests.streams import Inbox

pytest.register_assert_rewrite("tests.compare")

# Test tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of input tables covering every expected data quality issue."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_dirty_tables())


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows as input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "input", **rows_by_table)


@pytest.fixture
def frame(spark):
    """Return a factory for DataFrames with an input table's schema."""
    return lambda table_name, rows: spark.createDataFrame(
        to_arrow_table(table_name, rows)
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def tiny_groups(spark):
    """Treat any group of more than 12 rows as skewed."""
    with session_settings(spark, {MAX_GROUP_ROWS[0]: "12"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast."""
    with session_settings(
        spark,
        {MAX_BROADCAST_BYTES[0]: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def recorder(tmp_path):
    return RecordingTransportFactory(tmp_path / "requests")


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory for the streaming source directory of an input table."""
    return partial(Inbox, spark, tmp_path)


@pytest.fixture
def stored(spark, output_dir):
    """Return a function that reads sorted rows from a table in the output directory."""
    return lambda table_name, *columns: sorted(
        spark.read.parquet(f"{output_dir}/{table_name}").selectExpr(*columns).collect()
    )


@pytest.fixture
def small_tasks(spark):
    """Target about 10 rows per task."""
    with session_settings(spark, {"spark.metricframe.rowsPerTask": "10"}):
        yield


@pytest.fixture
def small_scans(spark):
    """Lower the scan size threshold so that a log of a few kilobytes counts as large."""
    with session_settings(spark, {"spark.metricframe.scanBytes": "8192"}):
        yield
