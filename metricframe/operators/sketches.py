"""Mergeable, bounded-size sketches for approximate quantiles and frequent keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.operators.distributions import QUANTILES

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SKETCH_MERGE_GROUPS = 256


def build_log_histograms(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a log-scale histogram of an integer column per group, as a `buckets` map of index to count.

    This follows Masson et al., "DDSketch" (2019). Bucket indices have the same sign as their values
    and increase with them. The 64-bit integer range needs fewer than 4,400 buckets.
    """
    magnitude_sql = (
        f"1 + ceil(ln(abs(double({value_col}))) / {math.log(_BUCKET_GROWTH_FACTOR)}D)"
    )
    counts_df = df.groupBy(
        *keys,
        F.expr(
            f"if({value_col} = 0, 0, int(sign({value_col}) * ({magnitude_sql}))) AS bucket"
        ),
    ).count()
    return counts_df.groupBy(*keys).agg(
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(bucket, count)))) AS buckets"
        )
    )


def compute_merged_quantiles(
    histograms: DataFrame, keys: Sequence[str], quantile_names: Sequence[str]
) -> DataFrame:
    """Merge log histograms per group and return `n_samples` and the named quantiles, within `RELATIVE_ERROR`."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative_df = (
        histograms.selectExpr(*keys, "explode(buckets) AS (bucket, count)")
        .groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            *keys,
            f"sign(bucket) * 2 * pow({_BUCKET_GROWTH_FACTOR}D, abs(bucket) - 1) / {_BUCKET_GROWTH_FACTOR + 1}D AS estimate",
            f"sum(count) OVER ({partition_by} ORDER BY bucket) AS reached",
            f"sum(count) OVER ({partition_by}) AS n_samples",
        )
    )
    quantile_exprs = (
        f"min(estimate) FILTER (WHERE 1000 * reached >= {QUANTILES[name]} * n_samples) AS {name}"
        for name in quantile_names
    )
    return cumulative_df.groupBy(*keys, "n_samples").agg(*map(F.expr, quantile_exprs))


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Find keys with at least `min_share` of all rows, and their `approx_rows`, in one pass with bounded memory.

    The count error is below a tenth of that share, and keys with as little as two thirds of it may
    also be returned. Only sketches are shuffled, and they are merged in two stages.
    """
    max_items_tracked = math.ceil(40 / min_share)
    key_schema = df.select(*keys).schema
    sketches_df = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        F.expr(
            f"approx_top_k_accumulate(to_json(struct({', '.join(keys)})), {max_items_tracked}) AS sketch"
        ),
        F.expr("count(*) AS n_rows"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_share)})"
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k_sql} AS top"), F.sum("n_rows").alias("n_rows"))
        .selectExpr("n_rows", "inline(top)")
        .filter(F.col("count") >= F.col("n_rows") * 0.75 * min_share)
        .select(
            F.from_json("item", key_schema).alias("key"),
            F.col("count").alias("approx_rows"),
        )
        .select("key.*", "approx_rows")
    )
