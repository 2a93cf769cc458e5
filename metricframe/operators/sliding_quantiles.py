"""Exact sliding-window statistics, at a cost independent of how many snapshots contain each sample.

With a one-second period, each sample belongs to 300 snapshots. Instead of replicating it into each one, time is
partitioned into blocks several snapshots long. A sample is assigned to its own block, and to the next if it overlaps it.

A light (non-skewed) block is collected into one row, from which the quantiles of all its snapshots are computed at
once. A heavy (skewed) block is range-partitioned by amount into slices. Per-tick slice counts identify the slice
containing each target rank, and only that slice is searched. Moments are merged from exact partial sums over panes,
the groups of samples that enter and leave the window together.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND, floor_div
from metricframe.operators import range_selection
from metricframe.operators.distributions import (
    MOMENTS,
    QUANTILES,
    describe_groups,
    interpolate_quantile_sql,
    merged_moment_aggregates,
    partial_moment_aggregates,
    quantile_ranks_sql,
)
from metricframe.operators.observations import SERIES_KEYS
from metricframe.operators.ordered import OrderedGroups
from metricframe.operators.rows import explode_range
from metricframe.operators.schedules import snapshot_lookback_s
from metricframe.operators.skew import (
    MAX_GROUP_ROWS,
    get_shuffle_partitions,
    split_by_size,
)
from metricframe.session import get_int_setting

# Serialize the module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(range_selection)

# Block length in snapshot windows. With a length of N, one in N samples is shuffled twice.
SNAPSHOTS_PER_BLOCK = 4
# If no sample belongs to more snapshots than this, samples are replicated into each one, which takes fewer stages.
MAX_COPIES = 5

_BLOCK = [*SERIES_KEYS, "block"]
_SAMPLES = "collect_list(struct(enters, leaves, amount)) AS samples"


def compute_snapshot_changes(
    samples: DataFrame, period_s: int, until_s: int
) -> DataFrame:
    """Compute `n_samples` and the `QUANTILES` for each series and `timestamp` at which its snapshot changes.

    `samples` has the series keys, `ts`, `seq` and `amount`; duplicates count once. Timestamps are multiples of the
    period up to `until_s`. Each row is valid until the next row of its series. An empty snapshot's quantiles are 0.
    """
    if period_s < 1:
        raise ValueError("the period must be at least one second")
    block_ticks = SNAPSHOTS_PER_BLOCK * snapshot_lookback_s(period_s) // period_s
    changes = _compute_block_changes(
        assign_sample_blocks(samples, period_s), block_ticks
    )
    timestamped = changes.withColumn(
        "timestamp", (F.col("block") * block_ticks + F.col("tick")) * period_s
    )
    return timestamped.filter(F.col("timestamp") <= until_s).select(
        *SERIES_KEYS, "timestamp", "n_samples", *QUANTILES
    )


def describe_snapshots(samples: DataFrame) -> DataFrame:
    """Compute `n_samples` and all `SNAPSHOT_STATISTICS` for each series and `report_no` with a non-empty snapshot.

    `samples` has distinct rows of series keys, `seq`, `amount`, and the `first_no` and `last_no` of the reports that
    include the sample. Any schedule is supported, including per-series ones, as long as samples expire in FIFO order.
    The input is read several times, so it should be materialized.
    """
    window_ticks = samples.selectExpr("max(last_no - first_no) + 1").first()[0] or 0
    if window_ticks <= MAX_COPIES:
        exploded = explode_range(samples, "report_no", "first_no", "last_no")
        return describe_groups(
            exploded.select(*SERIES_KEYS, "report_no", "seq", "amount"),
            [*SERIES_KEYS, "report_no"],
            "amount",
        )

    block_ticks = SNAPSHOTS_PER_BLOCK * window_ticks
    # Carried-over samples enter at the block's first tick, so no block depends on the previous block's quantiles.
    blocks = _explode_to_blocks(
        samples, F.col("first_no"), F.col("last_no") + 1, block_ticks
    ).filter("leaves > 0")
    blocks = blocks.withColumn("enters", F.greatest("enters", F.lit(0)))
    panes = blocks.groupBy(*_BLOCK, "enters", "leaves").agg(
        *map(F.expr, partial_moment_aggregates("amount"))
    )
    panes = panes.repartition(get_shuffle_partitions(samples.sparkSession), *_BLOCK)
    panes_by_tick = explode_range(panes, "tick", "enters", "leaves - 1").groupBy(
        *_BLOCK, "tick"
    )
    changes = _compute_block_changes(blocks, block_ticks).drop("n_samples")
    statistics = panes_by_tick.agg(*map(F.expr, merged_moment_aggregates())).join(
        changes.hint("merge"), [*_BLOCK, "tick"], "left"
    )
    forward_fill_exprs = (
        f"last({name}, true) OVER (PARTITION BY {', '.join(_BLOCK)} ORDER BY tick) AS {name}"
        for name in QUANTILES
    )
    return statistics.selectExpr(
        *SERIES_KEYS,
        f"block * {block_ticks} + tick AS report_no",
        "n_samples",
        *MOMENTS,
        *forward_fill_exprs,
    )


def assign_sample_blocks(samples: DataFrame, period_s: int) -> DataFrame:
    """Assign each sample to every `block` in which it `enters` or `leaves`, both tick offsets from the block start."""
    window_ticks = snapshot_lookback_s(period_s) // period_s
    entry_tick = floor_div(F.unix_micros("ts"), period_s * MICROS_PER_SECOND) + 1
    return _explode_to_blocks(
        samples,
        entry_tick,
        entry_tick + window_ticks,
        SNAPSHOTS_PER_BLOCK * window_ticks,
    )


def _explode_to_blocks(
    samples: DataFrame, entry_tick: Column, exit_tick: Column, block_ticks: int
) -> DataFrame:
    """Emit one row per sample and block, clamping ticks before the block to -1 and after it to `block_ticks`."""
    exploded = samples.withColumn(
        "block",
        F.explode(
            F.sequence(
                floor_div(entry_tick, block_ticks), floor_div(exit_tick, block_ticks)
            )
        ),
    )
    block_start = F.col("block") * block_ticks
    return exploded.select(
        *_BLOCK,
        F.greatest(entry_tick - block_start, F.lit(-1)).alias("enters"),
        F.least(exit_tick - block_start, F.lit(block_ticks)).alias("leaves"),
        "seq",
        "amount",
    )


def _compute_block_changes(blocks: DataFrame, block_ticks: int) -> DataFrame:
    """Compute `n_samples` and the `QUANTILES` for each block and `tick` at which a sample enters or leaves."""
    groups = split_by_size(blocks, _BLOCK)
    compute_quantiles = partial(
        range_selection.window_quantiles, list(QUANTILES.values()), block_ticks
    )
    changes_col = _apply_arrow_udf(
        compute_quantiles,
        F.col("samples"),
        "array<struct<tick: bigint, n_samples: bigint, quantiles: array<double>>>",
    )
    changes = (
        groups.light.groupBy(*_BLOCK)
        .agg(F.expr(_SAMPLES))
        .select(*_BLOCK, changes_col.alias("changes"))
        .select(*_BLOCK, F.inline("changes"))
        .select(
            *_BLOCK,
            "tick",
            "n_samples",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
    if groups.heavy is None:
        return changes
    slice_rows = min(
        max(groups.slice_rows, 8 * block_ticks),
        get_int_setting(blocks.sparkSession, MAX_GROUP_ROWS),
    )
    slices = OrderedGroups.of_sized(
        replace(groups, slice_rows=slice_rows), _BLOCK, ["amount", "seq"]
    ).sliced
    return changes.unionByName(
        _compute_heavy_changes(slices.fillna({"_slice": 0}), block_ticks)
    )


def _compute_heavy_changes(slices: DataFrame, block_ticks: int) -> DataFrame:
    slice_keys = [*_BLOCK, "_slice"]
    ranks = [rank for name in QUANTILES for rank in quantile_ranks_sql(name)]
    counts = _count_slice_samples(slices, block_ticks)
    rank_queries = (
        counts.selectExpr(
            "*", f"posexplode(array({', '.join(ranks)})) AS (place, rank)"
        )
        .filter("n_before < rank AND rank <= n_before + n_here")
        .groupBy(*slice_keys)
        .agg(
            F.expr(
                "collect_list(struct(tick, rank - n_before AS rank, n_samples, place)) AS questions"
            )
        )
    )
    # Repartition explicitly: a single series' rows compress so well that AQE would coalesce the slices again.
    slice_samples = (
        slices.repartition(get_shuffle_partitions(slices.sparkSession), *slice_keys)
        .groupBy(*slice_keys)
        .agg(F.expr(_SAMPLES))
    )
    lookup_amounts = partial(range_selection.ranked_amounts, block_ticks)
    amounts_col = _apply_arrow_udf(
        lookup_amounts, F.struct("samples", "questions"), "array<bigint>"
    )
    non_empty_snapshots = (
        slice_samples.join(rank_queries.hint("merge"), slice_keys)
        .select(*_BLOCK, "questions", amounts_col.alias("amount"))
        .selectExpr(*_BLOCK, "inline(arrays_zip(questions, amount))")
        .groupBy(*_BLOCK, "questions.tick", "questions.n_samples")
        .agg(
            *(
                F.expr(
                    f"max(if(questions.place = {position}, amount, NULL)) AS _at_{position}"
                )
                for position in range(len(ranks))
            )
        )
        .selectExpr(
            *_BLOCK,
            "tick",
            "n_samples",
            *(
                interpolate_quantile_sql(name, f"_at_{2 * i}", f"_at_{2 * i + 1}")
                for i, name in enumerate(QUANTILES)
            ),
        )
    )
    empty_snapshots = (
        counts.filter("n_samples = 0").select(*_BLOCK, "tick", "n_samples").distinct()
    )
    return non_empty_snapshots.unionByName(
        empty_snapshots.withColumns({name: F.lit(0.0) for name in QUANTILES})
    )


def _count_slice_samples(slices: DataFrame, block_ticks: int) -> DataFrame:
    """Count samples per slice at each change tick: in the slice (`n_here`), in lower slices (`n_before`) and in total."""
    block_keys_sql = ", ".join(_BLOCK)
    deltas = (
        slices.groupBy(*_BLOCK, "_slice", "enters", "leaves")
        .count()
        .selectExpr(
            *_BLOCK,
            "_slice",
            "stack(2, enters, count, leaves, -count) AS (step, change)",
        )
        .groupBy(*_BLOCK, "_slice", "step")
        .agg(F.sum("change").alias("change"))
    )
    slice_window = f"OVER (PARTITION BY {block_keys_sql}, _slice ORDER BY step)"
    running_counts = deltas.selectExpr(
        "*",
        f"sum(change) {slice_window} AS n_here",
        f"lead(step) {slice_window} AS next_step",
    )
    snapshot_partition = f"PARTITION BY {block_keys_sql}, tick"
    return (
        explode_range(
            running_counts,
            "tick",
            "greatest(step, 0)",
            f"least(coalesce(next_step - 1, step), {block_ticks - 1})",
        )
        .selectExpr(
            *_BLOCK,
            "_slice",
            "tick",
            "n_here",
            f"sum(n_here) OVER ({snapshot_partition} ORDER BY _slice) - n_here AS n_before",
            f"sum(n_here) OVER ({snapshot_partition}) AS n_samples",
            f"max(tick = step) OVER ({snapshot_partition}) AS is_change",
        )
        .filter("is_change")
    )


def _apply_arrow_udf(
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    values: Column,
    result_type: str,
) -> Column:
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return function(arrays)

    # Marked nondeterministic only to stop the optimizer from duplicating the expensive UDF call into filters.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)
