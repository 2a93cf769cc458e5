"""Plain Parquet output tables, with create, overwrite, append, per-partition write and merge operations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricframe.functions.clock import utc_date
from metricframe.operators.rows import latest_per_key
from metricframe.session import session_settings
from metricframe.sources.files import HadoopPath
from metricframe.sources.scratch import materialize

# A `MergeOnReadTable` is not compacted while its appended changes stay within both of these thresholds.
UNCOMPACTED_BYTES = 64 << 20
UNCOMPACTED_FILES = 2000

# Parquet options for tables of request bodies. Their repetitive JSON compresses much better than with the default codec.
BODY_FORMAT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Parquet options for tables of points. Each page mixes many metrics, so min/max statistics on these string columns
# allow little data skipping but cost two comparisons per value. Value cardinality is too high for dictionary encoding.
POINT_FORMAT = {
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{column}": "false"
        for column in (
            "name",
            "endpoint",
            "metric",
            "counter_type",
            "tags",
            "value_json",
        )
    },
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in ("value", "value_json")
    },
}

# Concurrent file writers let a task avoid sorting all of its output by partition first.
_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "12"}


def write_table(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new table and read it back to avoid recomputation. Fails if `path` exists."""
    _write_parquet(rows, path, split_by, "errorifexists", **(options or {}))
    return read_or_empty(rows.sparkSession, path, rows.schema)


def replace_table(
    rows: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back. Use this for tables that a job rebuilds on every run."""
    _write_parquet(rows, path, split_by, "overwrite")
    return read_or_empty(rows.sparkSession, path, rows.schema)


def append_rows(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Append the rows to a table as new files. Not idempotent: a retry writes duplicates."""
    _write_parquet(rows, path, split_by, "append")


def write_partition(
    rows: DataFrame,
    path: str,
    column: str,
    value: object,
    split_by: Sequence[str] = (),
    keep_finished: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write the rows as the table partition `column=value`, with any Parquet `options`.

    A retry overwrites only that partition. With `keep_finished`, a complete partition is skipped
    without evaluating the rows, which matters when evaluating them sends requests.
    """
    if keep_finished and is_partition_complete(rows.sparkSession, path, column, value):
        return
    _write_parquet(
        rows, f"{path}/{column}={value}", split_by, "overwrite", **(options or {})
    )
    HadoopPath(rows.sparkSession, f"{path}/{column}={value}/_FINISHED").write_note("")


def is_partition_complete(
    spark: SparkSession, path: str, column: str, value: object
) -> bool:
    """Return whether `write_partition` finished writing the partition."""
    return HadoopPath(spark, f"{path}/{column}={value}/_FINISHED").exists()


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns of `schema` from a table, or return an empty DataFrame if it does not exist yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if HadoopPath(spark, path).exists():
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return _create_empty_df(spark, schema)


def with_date_column(
    rows: DataFrame, epoch_seconds: Column | str = "timestamp"
) -> DataFrame:
    """Add the UTC `date` column by which time-series tables are partitioned."""
    seconds = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return rows.withColumn("date", utc_date(seconds))


class MergeOnReadTable:
    """A table that appends changes on write and selects the latest row per `key`, by `order`, on read.

    Write cost is proportional to the size of the changes. Appends are idempotent, and a crash during
    compaction is safe. Once the changes outgrow the compacted data, compaction moves the current rows,
    sorted by key, to the other of the table's two `half` directories, so on average each appended row
    is rewritten only a few times. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._order = order
        self._schema = StructType.fromDDL(schema)

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return the current rows. A `condition` on the key enables file skipping, best on its first column."""
        df = read_or_empty(self._spark, self._path, self._schema)
        return self._latest(df if condition is None else df.filter(condition))

    def append(self, changes_df: DataFrame) -> None:
        """Append new and updated rows, compacting the table if needed."""
        standby_dir, active_dir = sorted(
            (f"{self._path}/half={n}" for n in (1, 0)), key=self._n_bytes
        )
        _write_parquet(
            self._latest(changes_df), f"{active_dir}/layer=changes", [], "append"
        )
        merged_dir, changes_dir = (
            HadoopPath(self._spark, f"{active_dir}/layer={name}")
            for name in ("merged", "changes")
        )
        exceeds_size_limit = changes_dir.n_bytes() > max(
            merged_dir.n_bytes(), UNCOMPACTED_BYTES
        )
        if exceeds_size_limit or changes_dir.n_files() > max(
            merged_dir.n_files(), UNCOMPACTED_FILES
        ):
            current_df = self._latest(
                read_or_empty(self._spark, active_dir, self._schema)
            )
            _write_parquet(
                current_df.orderBy(*self._key),
                f"{standby_dir}/layer=merged",
                [],
                "append",
            )
            for layer in ("merged", "changes"):
                replace_table(
                    _create_empty_df(self._spark, self._schema),
                    f"{active_dir}/layer={layer}",
                )

    def _latest(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self._schema.names)
        return (
            latest_per_key(rows, self._key, self._order)
            if self._order
            else rows.distinct()
        ).select(*rows.columns)

    def _n_bytes(self, path: str) -> int:
        return HadoopPath(self._spark, path).n_bytes()


class CopyOnWriteTable:
    """A table, partitioned by one column, that is updated in place by rewriting the affected partitions.

    Spark cannot overwrite files while reading them, so the new partition contents are written to
    `<path>.staged` first and copied from there. If a job crashes during the copy, the next use of
    the table completes it. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, split_by: str
    ):
        self._spark = spark
        self._path = path
        self._staged = f"{path}.staged"
        self._status = HadoopPath(spark, f"{self._staged}/_STATUS")
        self._schema = schema
        self._split_by = split_by

    def read(self) -> DataFrame:
        """Return the current rows, first completing any interrupted publish."""
        if self._status.exists() and self._status.read_note() == "staged":
            self._publish()
        return read_or_empty(self._spark, self._path, self._schema)

    def rewrite(
        self,
        partition_values: Sequence[object],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with `transform` applied to their rows. Other partitions are unchanged."""
        if not partition_values:
            return
        stored_df = self.read().filter(
            F.col(self._split_by).isin(list(partition_values))
        )
        partition_dirs = (f"{self._split_by}={value}" for value in partition_values)
        existing_dirs = [
            dir_name
            for dir_name in partition_dirs
            if HadoopPath(self._spark, f"{self._path}/{dir_name}").exists()
        ]
        if not existing_dirs:
            _write_parquet(
                transform(stored_df.limit(0)), self._path, [self._split_by], "append"
            )
            return

        _write_parquet(
            transform(stored_df), self._staged, [self._split_by], "overwrite"
        )
        for dir_name in existing_dirs:
            # Dynamic overwrite skips partitions that end up empty, so clear them explicitly.
            if not HadoopPath(self._spark, f"{self._staged}/{dir_name}").exists():
                replace_table(
                    stored_df.drop(self._split_by).limit(0), f"{self._path}/{dir_name}"
                )
        self._status.write_note("staged")
        self._publish()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by `changes_df` as `merge_fn(stored_df, changes_df)`."""
        changes_df = materialize(changes_df)
        partition_values = [
            row[0] for row in changes_df.select(self._split_by).distinct().collect()
        ]
        self.rewrite(
            partition_values, lambda stored_df: merge_fn(stored_df, changes_df)
        )

    def upsert(self, changes_df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows, replacing stored ones that have the same key."""
        self.merge(
            changes_df,
            lambda stored_df, new_df: stored_df.join(
                new_df, list(key), "left_anti"
            ).unionByName(new_df),
        )

    def _publish(self) -> None:
        staged_df = read_or_empty(self._spark, self._staged, self._schema)
        _write_parquet(
            staged_df, self._path, [self._split_by], "overwrite", partitions="dynamic"
        )
        self._status.write_note("published")


def _write_parquet(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str],
    mode: str,
    partitions: str = "static",
    **options: str,
) -> None:
    with session_settings(rows.sparkSession, _WITHOUT_SORTING):
        rows.write.mode(mode).options(
            partitionOverwriteMode=partitions, **options
        ).partitionBy(*split_by).parquet(path)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
