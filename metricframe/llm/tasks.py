"""Helpers for running vectorized Arrow functions on executors over size-bounded chunks of input."""

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricframe.llm.arrays import get_arrow_offsets
from metricframe.sources.shipping import ship_package

CHUNK_BYTES = 1 << 20

# Spark's default batch size is 64 MB, and a task and its Python worker hold several times that off-heap.
_ARROW_BATCH_BYTES_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(4 * CHUNK_BYTES),
)

Batches = Iterator[pa.RecordBatch]


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a string or list array, each with at most `chunk_size` bytes or elements, or one oversized row."""
    offsets = get_arrow_offsets(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def apply_chunked(
    func: Callable[[pa.Array], pa.Array],
    input_col: Column,
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
    is_costly: bool = True,
) -> Column:
    """Apply `func` as an Arrow UDF to each chunk from `iter_chunk_slices`. It must return one result per row.

    `is_costly` marks the UDF as nondeterministic. This stops the optimizer from duplicating the call in filters,
    but also prevents filter pushdown past it.
    """
    _prepare_session(SparkSession.active())

    def apply_to_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in iter_chunk_slices(array, chunk_size):
                yield func(array[chunk])
        _release_memory()

    udf = F.arrow_udf(apply_to_chunks, return_type)
    return (udf.asNondeterministic() if is_costly else udf)(input_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run a function from this package with `mapInArrow`."""
    _prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Run any callable from this package with `applyInArrow`. The groups must be of bounded size."""
    _prepare_session(grouped.session)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return grouped.applyInArrow(apply, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and reduce the Arrow batch size unless the user has configured it."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
