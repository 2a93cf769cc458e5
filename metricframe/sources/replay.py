"""Replay stored tables in batches, to backfill history through a job or to test restart recovery."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.session import get_int_setting
from metricframe.sources.files import HadoopPath
from metricframe.sources.outputs import write_table
from metricframe.sources.tables import MAX_BATCH_BYTES, SCHEMAS, read_table, table_path

DEFAULT_BATCHES = 3


def arrival_order() -> Column:
    """Return each row's arrival time in epoch microseconds, for use as a sort key."""
    return F.unix_micros("received_at")


def bounded_arrival_order(delay_s: int) -> Column:
    """Return the arrival time in epoch microseconds, clamped to the range [`ts`, `ts` + `delay_s`)."""
    event_time_us = F.unix_micros("ts")
    return F.least(
        F.greatest(arrival_order(), event_time_us),
        event_time_us + (delay_s * MICROS_PER_SECOND - 1),
    )


class Replay:
    """Feeds input tables, batch by batch, into the file stream source directories under `<output_dir>/inbox`.

    `sort_keys` maps each table to an ordering expression on a common scale. The first table determines the
    batch boundaries (`cuts`): there are `n_batches` batches, or more if one would exceed `maxBatchBytes`.
    Batches are sort key ranges, so regardless of their number, no row arrives later than its sort key implies.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        sort_keys: Mapping[str, Column],
        n_batches: int = DEFAULT_BATCHES,
    ):
        self.spark = spark
        self._names = list(sort_keys)
        self._inbox = f"{output_dir}/inbox"
        self._waiting = f"{output_dir}/inbox/waiting"
        if HadoopPath(spark, self._inbox).exists():
            raise ValueError(f"{output_dir} already holds a replay")
        primary_table = self._names[0]
        n_bytes = HadoopPath(spark, table_path(input_dir, primary_table)).n_bytes()
        n_batches = max(
            n_batches, -(-n_bytes // get_int_setting(spark, MAX_BATCH_BYTES))
        )
        self.cuts = _cuts(
            read_table(spark, input_dir, primary_table),
            sort_keys[primary_table],
            n_batches,
        )
        for name, sort_key in sort_keys.items():
            batched_df = read_table(spark, input_dir, name).withColumn(
                "batch", _batch_number(sort_key, self.cuts)
            )
            write_table(batched_df, f"{self._waiting}/{name}", ["batch"])
            HadoopPath(spark, f"{self._inbox}/{name}").make_folder()

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over one table's batches."""
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self._inbox}/{name}", recursiveFileLookup=True
        )

    def batch(self, name: str, batch_id: int) -> DataFrame:
        """Read one table's rows from a batch that has already been published."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._inbox}/{name}/{batch_id}"
        )

    def __iter__(self) -> Iterator[int]:
        """Publish each table's next batch with a single directory rename, then yield the batch ID."""
        for batch_id in range(len(self.cuts) + 1):
            for name in reversed(self._names):
                pending_dir = HadoopPath(
                    self.spark, f"{self._waiting}/{name}/batch={batch_id}"
                )
                pending_dir.make_folder()
                pending_dir.move_to(f"{self._inbox}/{name}/{batch_id}")
            yield batch_id


def _cuts(df: DataFrame, sort_key: Column, n_batches: int) -> list[int]:
    """Return boundaries that split the rows into roughly equal batches; fewer if many rows share a sort key."""
    if n_batches < 2:
        return []
    quantiles = [i / n_batches for i in range(1, n_batches)]
    return sorted(
        set(
            df.select(
                F.percentile_approx(sort_key, quantiles, 32 * n_batches)
            ).collect()[0][0]
            or []
        )
    )


def _batch_number(
    sort_key: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the boundaries at or before the sort key."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    left = _batch_number(sort_key, boundaries[:middle], offset)
    right = _batch_number(sort_key, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(sort_key < boundaries[middle], left).otherwise(right)
