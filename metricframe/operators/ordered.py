"""Skew-tolerant window functions over ordered groups of any size.

A regular window sorts an entire group in one task. This module splits heavy (skewed) groups into
slices of consecutive rows, evaluates the window per slice, and merges the result with a one-row
aggregate of the preceding slices. Light (non-skewed) groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricframe.operators.skew import (
    SkewSplitGroups,
    broadcast_if_small,
    fits_broadcast,
    get_shuffle_partitions,
    split_by_size,
)
from metricframe.sources.scratch import materialize

SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate whose partial results for consecutive slices can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ordered: bool = False
    whole_group: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def of_slice(self, sort_key: Column) -> Column:
        if self.ordered:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.aggregate(self.value)


def sum_before(value: Column) -> PrefixAggregate:
    """Return an aggregate for the sum over the preceding rows, or 0 if there are none."""
    return PrefixAggregate(
        value,
        F.sum,
        lambda local, prefix: F.coalesce(local + prefix, local, prefix, F.lit(0)),
    )


def count_before() -> PrefixAggregate:
    """Return an aggregate for the number of preceding rows, i.e. a zero-based rank."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> PrefixAggregate:
    """Return an aggregate for the maximum value over the preceding rows."""
    return PrefixAggregate(value, F.max, F.greatest)


def last_before(value: Column) -> PrefixAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return PrefixAggregate(
        value, lambda column: F.last(column, ignorenulls=True), F.coalesce, ordered=True
    )


def group_size() -> PrefixAggregate:
    """Return an aggregate for the row count of the entire group."""
    return PrefixAggregate(
        F.lit(1), F.sum, lambda local, total: F.coalesce(total, local), whole_group=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Distinct rows grouped by `keys` and sorted by `order`, ascending with nulls first.

    The order columns must uniquely identify each row within a group. Only the first `fold` call
    repartitions the slices; after that they are already distributed across tasks.
    """

    light: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    is_spread: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        return cls.of_sized(split_by_size(df, keys), keys, order_by)

    @classmethod
    def of_sized(
        cls, groups: SkewSplitGroups, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        sliced_df = (
            None
            if groups.heavy is None
            else _slice(groups.heavy, keys, order_by, groups.slice_rows)
        )
        return cls(groups.light, sliced_df, keys, order_by)

    @classmethod
    def of_ranges(
        cls, df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
    ) -> OrderedGroups:
        """Range-partition groups that are known to be few and large, without counting them first.

        Without `keys`, all rows form one group and get a constant column `_all`. Duplicate rows are kept.
        """
        df = df if keys else df.withColumn("_all", F.lit(0))
        return cls(
            df.limit(0),
            _slice_by_range(df, [*keys, *order_by]),
            keys or ["_all"],
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.light
            if self.sliced is None
            else self.light.unionByName(self.sliced.drop("_slice"))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a function that filters rows or adds columns, preserving the grouping for later `fold` calls."""
        return replace(
            self,
            light=func(self.light),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def fold(self, **aggregates: PrefixAggregate) -> OrderedGroups:
        """Add one column per aggregate, named after its keyword."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        light_df = self.light.withColumns(
            {
                name: agg.merge(agg.over(agg.value, window), F.lit(None))
                for name, agg in aggregates.items()
            }
        )
        sliced_df = None if self.sliced is None else self._fold_slices(aggregates)
        return replace(self, light=light_df, sliced=sliced_df, is_spread=True)

    def _fold_slices(self, aggregates: dict[str, PrefixAggregate]) -> DataFrame:
        df = self.sliced.withColumn("_group", F.struct(*self.keys))
        sort_key = F.struct(*self.order)
        group_window = Window.partitionBy("_group").orderBy("_slice")
        # One row per slice of each split group, so at most twice the number of split points.
        prefix_df = (
            df.filter("_slice IS NOT NULL")
            .groupBy("_group", "_slice")
            .agg(
                *(
                    agg.of_slice(sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                "_group",
                "_slice",
                *(
                    agg.over(F.col(name), group_window).alias(f"_carried_{name}")
                    for name, agg in aggregates.items()
                ),
            )
        )
        if not self.is_spread:
            # Rows with the same key compress so well that AQE would otherwise coalesce the slices again.
            df = df.repartition(
                get_shuffle_partitions(df.sparkSession), *self.keys, "_slice"
            )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        return (
            df.withColumns(
                {
                    name: agg.over(agg.value, slice_window)
                    for name, agg in aggregates.items()
                }
            )
            .join(broadcast_if_small(prefix_df), ["_group", "_slice"], "left")
            .select(
                *self.sliced.columns,
                *(
                    agg.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
                    for name, agg in aggregates.items()
                ),
            )
        )


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Add a `_slice` index that increases about every `rows_per_slice` rows of a group; null for unsplit groups.

    Sampling only determines the split points and does not affect the results. `rows_per_slice` scales
    with the data, so there are at most about `MAX_SLICES` split points. Falls back to range
    partitioning if they are too large to broadcast.
    """
    stride = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    keyed_df = df.withColumns(
        {"_key_hash": F.xxhash64(*keys), "_position": F.struct(*order_by)}
    )
    splits_df = materialize(
        keyed_df.filter(f"pmod(xxhash64(_key_hash, _position), {stride}) = 0")
        .selectExpr(
            "_key_hash",
            "_position",
            "row_number() OVER (PARTITION BY _key_hash ORDER BY _position) AS n",
        )
        .filter(f"n % {rows_per_slice // stride} = 0")
        .groupBy("_key_hash")
        .agg(F.expr("sort_array(collect_list(_position)) AS _cuts"))
    )
    if not fits_broadcast(splits_df):
        return _slice_by_range(df, [*keys, *order_by])
    max_splits = splits_df.selectExpr("max(size(_cuts))").collect()[0][0] or 0
    keyed_df = keyed_df.join(F.broadcast(splits_df), "_key_hash", "left").selectExpr(
        "*", "if(_cuts IS NULL, NULL, 0) AS _slice"
    )
    # Binary search for the number of split points at or before the row, one bit per iteration.
    for bit in reversed(range(max_splits.bit_length())):
        step = 1 << bit
        keyed_df = keyed_df.withColumn(
            "_slice",
            F.expr(
                f"if(get(_cuts, _slice + {step - 1}) <= _position, _slice + {step}, _slice)"
            ),
        )
    # The generator blocks predicate pushdown on `_slice`. Pushing a filter through the projections
    # above would inline each of them several times.
    return keyed_df.selectExpr(*df.columns, "explode(array(_slice)) AS _slice")


def _slice_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition ID as `_slice`, materialized because the range bounds are nondeterministic."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
