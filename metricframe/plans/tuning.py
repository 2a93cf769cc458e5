"""Session tuning for report jobs that scan a large observation log."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import SparkSession

from metricframe.operators.skew import SORT_BEFORE_SHUFFLE
from metricframe.session import session_settings, get_int_setting
from metricframe.sources.files import HadoopPath
from metricframe.sources.tables import table_path

# Config key and default for the maximum Parquet bytes each task reads from a large log.
SCAN_BYTES = ("spark.metricframe.scanBytes", 16 << 20)


def tune_log_scan(spark: SparkSession, input_dir: str) -> AbstractContextManager[None]:
    """Return a context manager that tunes the scan of a log larger than `scanBytes`.

    The log is read in partitions of that size, each sorted before the shuffle. In arrival order, a series' rows
    are spread further apart as cardinality grows, until shuffle compression no longer removes the repeated
    source and name. Settings the user has already set are not overridden.
    """
    scan_bytes = get_int_setting(spark, SCAN_BYTES)
    if HadoopPath(spark, table_path(input_dir, "observations")).n_bytes() <= scan_bytes:
        return nullcontext()
    settings = {
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        SORT_BEFORE_SHUFFLE[0]: "1",
        # Above 128 groups, ObjectHashAggregate falls back to sorting, so collecting lists costs two sorts, not one.
        "spark.sql.execution.useObjectHashAggregateExec": "false",
    }
    return session_settings(spark, settings)
