"""Parquet tables bucketed by a key, so that grouping by that key needs no shuffle.

Spark reads bucketing metadata only from its catalog. The bucket count is therefore stored in the table directory,
which is registered as an external table in the session catalog on every read.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricframe.sources.files import HadoopPath


class BucketedTable:
    """A table partitioned by `partition_col`, bucketed by `key`, and sorted by `key` and `order`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        key: Sequence[str],
        order: Sequence[str],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._split_by = partition_col
        self._key = list(key)
        self._sorted_by = [*key, *order]
        self._n_buckets = HadoopPath(spark, f"{path}/_BUCKETS")
        self._location = HadoopPath(spark, path).qualified()
        self._name = (
            f"metricframe_{hashlib.sha256(self._location.encode()).hexdigest()[:24]}"
        )

    def replace(self, rows: DataFrame, n_buckets: int) -> None:
        """Overwrite the table. Input repartitioned by key into `n_buckets` yields one file per partition and bucket."""
        rows = rows.to(StructType.fromDDL(self._schema))
        writer = (
            rows.write.partitionBy(self._split_by)
            .bucketBy(n_buckets, *self._key)
            .sortBy(*self._sorted_by)
        )
        writer.saveAsTable(
            self._name,
            "parquet",
            "overwrite",
            path=self._location,
            partitionOverwriteMode="static",
        )
        self._n_buckets.write_note(str(n_buckets))

    def append(self, rows: DataFrame) -> None:
        """Append the rows as one new file per affected partition and bucket. Existing files are not modified."""
        bucketed_df = rows.repartition(int(self._n_buckets.read_note()), *self._key)
        bucketed_df.select(*self.read().columns).write.insertInto(self._name)

    def read(self) -> DataFrame:
        """Register and read the table. Spark scans one partition per bucket when the query plan benefits from it."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        escaped_location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE {self._name} ({self._schema}) USING parquet PARTITIONED BY ({self._split_by})
            CLUSTERED BY ({", ".join(self._key)}) SORTED BY ({", ".join(self._sorted_by)})
            INTO {int(self._n_buckets.read_note())} BUCKETS LOCATION '{escaped_location}'"""
        )
        self._spark.catalog.recoverPartitions(self._name)
        return self._spark.table(self._name)
