"""Fixed-size sampling per series. Random draws are hashes of `seq`, so sampling is deterministic."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND, next_tick
from metricframe.operators import reservoirs
from metricframe.operators.distributions import QUANTILES, SNAPSHOT_STATISTICS
from metricframe.operators.observations import SERIES_KEYS
from metricframe.operators.rows import compute_running_totals
from metricframe.operators.skew import get_shuffle_partitions, split_by_size

# Serialize the module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(reservoirs)

# Conventional defaults for the reservoir size and the per-second decay rate of a decaying reservoir.
RESERVOIR_SIZE = 1028
RESERVOIR_DECAY = 0.015


def bottom_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` distinct rows per group sorted by `order_by`, with the group size as `n_total`.

    Heavy groups are salted, so only the first `k` rows per salt are shuffled to a single task.
    """
    groups = split_by_size(df, keys)
    light_df = _take_first_k(groups.light, keys, order_by, k, "1")
    if groups.heavy is None:
        return light_df
    n_partitions = get_shuffle_partitions(df.sparkSession)
    salt = F.pmod(F.xxhash64(*order_by), F.lit(n_partitions))
    salted_df = groups.heavy.withColumn("_salt", salt).repartition(
        n_partitions, *keys, "_salt"
    )
    candidates_df = _take_first_k(
        salted_df, [*keys, "_salt"], order_by, k, "1"
    ).withColumnsRenamed({"n_total": "_salt_total", "place": "_salt_place"})
    heavy_df = _take_first_k(
        candidates_df, keys, order_by, k, "if(_salt_place = 1, _salt_total, 0)"
    )
    return light_df.unionByName(heavy_df.select(*light_df.columns))


def uniform_sample(samples: DataFrame, size: int = RESERVOIR_SIZE) -> DataFrame:
    """Sample up to `size` rows uniformly from each series, adding the series size as `n_total`."""
    sampled_df = bottom_k_per_group(
        samples.withColumn("_draw", F.xxhash64("seq")),
        SERIES_KEYS,
        ["_draw", "seq"],
        size,
    )
    return sampled_df.drop("_draw", "place")


def compute_decaying_snapshots(
    samples: DataFrame,
    until_s: int,
    period_s: int,
    size: int = RESERVOIR_SIZE,
    decay: float = RESERVOIR_DECAY,
) -> DataFrame:
    """Compute the cumulative `count` and a decaying reservoir's `n_samples` and statistics per series and tick.

    This is priority sampling with forward decay (Cormode et al., "Forward Decay: A Practical Time
    Decay Model for Streaming Systems", 2009): the reservoir holds the rows with the greatest
    exp(decay * t) / u. Unlike a sliding window, it never empties while the series is idle.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64(seq), 11) + 1) / {2**53}D"
    draws_df = samples.select(
        *SERIES_KEYS,
        "seq",
        "amount",
        next_tick("ts", period_s).alias("tick"),
        F.expr(
            f"ln({uniform_sql}) - {decay}D * (unix_micros(ts) - {until_s * MICROS_PER_SECOND}L) / {MICROS_PER_SECOND} AS draw"
        ),
    )
    preceding_window = "OVER (PARTITION BY source, name, kind ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    candidates_df = (
        bottom_k_per_group(draws_df, [*SERIES_KEYS, "tick"], ["draw", "seq"], size)
        .groupBy(*SERIES_KEYS, "tick")
        .agg(
            F.expr("max(n_total) AS count"),
            F.expr("sort_array(collect_list(struct(draw, amount))) AS entrants"),
        )
        .repartition(get_shuffle_partitions(samples.sparkSession), *SERIES_KEYS)
        # A tick with enough rows to fill the reservoir sets a threshold (`bar`) for pruning later candidates.
        .selectExpr(
            "*",
            f"min(get(entrants, {size - 1}).draw) {preceding_window} AS bar",
            f"count(*) {preceding_window} = 0 AS is_first",
        )
        .withColumn(
            "entrants",
            F.expr(
                "if(bar IS NULL, entrants, filter(entrants, entrant -> entrant.draw < bar))"
            ),
        )
        .selectExpr(
            *SERIES_KEYS,
            "tick",
            "count",
            "is_first",
            "entrants.draw AS draws",
            "entrants.amount AS amounts",
        )
        .sortWithinPartitions(*SERIES_KEYS, "tick")
    )
    passthrough_columns = [*SERIES_KEYS, "tick", "count"]
    schema = candidates_df.selectExpr(
        *passthrough_columns,
        "0L AS n_samples",
        *(f"0D AS {name}" for name in SNAPSHOT_STATISTICS),
    ).schema
    stats_df = candidates_df.mapInArrow(
        partial(reservoirs.describe_reservoirs, size, QUANTILES, passthrough_columns),
        schema.toNullable(),
    )
    snapshots_df = compute_running_totals(
        stats_df, SERIES_KEYS, ["count"], until_s, period_s
    )
    return snapshots_df.select(
        *SERIES_KEYS, "timestamp", "count", "n_samples", *SNAPSHOT_STATISTICS
    )


def _take_first_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int, weight_sql: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS place",
        f"sum({weight_sql}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_total",
    ).filter(f"place <= {k}")
