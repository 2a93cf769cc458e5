"""Intermediate data, kept in the shared folder `spark.checkpoint.dir` so that it outlives executors."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from metricframe.session import session_settings
from metricframe.sources.files import HadoopPath

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_BYTES_PER_TASK = 16 << 20

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to one in the warehouse if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.split("[")[0] != "local"
    ):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        _create_temp_dir(spark, warehouse_dir, "_scratch")
    )
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    return _create_temp_dir(spark, get_shared_dir(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint.

    As in a file scan, small files are coalesced into fewer partitions, but never below the default parallelism.
    """
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    df = df.checkpoint()
    checkpoint_rdd = df._jdf.queryExecution().logical().rdd()
    if checkpoint_rdd.getNumPartitions() <= sc.defaultParallelism:
        return df
    n_bytes = HadoopPath(
        df.sparkSession, checkpoint_rdd.getCheckpointFile().get()
    ).n_bytes()
    return df.coalesce(max(sc.defaultParallelism, n_bytes // _BYTES_PER_TASK))


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, which suits large rows or reads that benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _create_temp_dir(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    temp_dir = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
    HadoopPath(spark, temp_dir).make_temporary_folder()
    return temp_dir
