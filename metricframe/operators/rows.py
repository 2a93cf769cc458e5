"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BLOCK_SIZE = 4096


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def explode_range(
    df: DataFrame, output_col: str, start: str, end: str, step: int = 1
) -> DataFrame:
    """Repeat each row for every `output_col` value from `start` to `end` inclusive, both SQL expressions.

    An empty range produces no rows. The range is exploded in two stages to avoid building large arrays.
    """
    block_span = RANGE_BLOCK_SIZE * step
    blocks_sql = f"if({start} <= {end}, sequence(bigint({start}), bigint({end}), {block_span}L), NULL)"
    values_sql = (
        f"sequence(_block, least(_block + {block_span - step}L, {end}), {step}L)"
    )
    return df.selectExpr("*", f"explode({blocks_sql}) AS _block").selectExpr(
        "* EXCEPT (_block)", f"explode({values_sql}) AS {output_col}"
    )


def compute_running_totals(
    deltas_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    until_s: int,
    period_s: int,
) -> DataFrame:
    """Compute running totals of `columns` per key and forward-fill missing ticks.

    The input has at most one row per key and `tick`. The result has one row per key and `timestamp`
    up to `until_s`, with `tick` holding the time of the last change.
    """
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY tick)"
    totals_df = deltas_df.filter(f"tick <= {until_s}").selectExpr(
        *(column for column in deltas_df.columns if column not in columns),
        *(f"sum({column}) OVER {window} AS {column}" for column in columns),
        f"lead(tick) OVER {window} AS _next",
    )
    return explode_range(
        totals_df, "timestamp", "tick", f"coalesce(_next - 1, {until_s})", period_s
    ).drop("_next")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
