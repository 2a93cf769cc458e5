"""Exact quantiles and moments per group, for groups of any size.

A small (light) group is sorted as a single array. A large (heavy) group is ranked in slices, and the final
aggregation keeps only the rows at the requested ranks. Input rows need an id column, because identical
rows are treated as duplicates.

Quantiles are type 6 of Hyndman and Fan, "Sample Quantiles in Statistical Packages" (1996): linear
interpolation at position q * (n + 1), clamped to 1..n. Spark's own `percentile` is type 7.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.operators.ordered import OrderedGroups, group_size, count_before
from metricframe.operators.skew import split_by_size

# The reported quantiles, in thousandths so that positions are exact integers.
QUANTILES = {"median": 500, "p75": 750, "p95": 950, "p98": 980, "p99": 990, "p999": 999}
MOMENTS = ("min", "max", "mean", "stddev")
SNAPSHOT_STATISTICS = (*MOMENTS, *QUANTILES)

# Products of an integer's high (h) and low (l) halves. Their sums give the mean and standard deviation.
_FACTORS = ("h", "l", "hh", "hl", "ll")


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with `n_samples`, the values at the given ranks, and any extra SQL aggregates.

    `ranks` maps each output column to a SQL expression over `n_samples` that gives a 1-based rank. Values
    must not be null.
    """
    agg_exprs = [
        F.expr(aggregate) for aggregate in ("count(*) AS n_samples", *aggregates)
    ]
    groups = split_by_size(rows, keys)
    light_stats = (
        groups.light.groupBy(*keys)
        .agg(F.expr(f"sort_array(collect_list({value})) AS _sorted"), *agg_exprs)
        .selectExpr(
            "*",
            *(f"_sorted[int({rank}) - 1] AS {name}" for name, rank in ranks.items()),
        )
        .drop("_sorted")
    )
    if groups.heavy is None:
        return light_stats
    sort_columns = [
        value,
        *(column for column in rows.columns if column not in (*keys, value)),
    ]
    ranked = (
        OrderedGroups.of_sized(groups, keys, sort_columns)
        .fold(_before=count_before(), n_samples=group_size())
        .sliced
    )
    values_at_ranks = [
        F.expr(f"max(if(_before + 1 = {rank}, {value}, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    return light_stats.unionByName(
        ranked.groupBy(*keys).agg(*values_at_ranks, *agg_exprs)
    )


def quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    names: Sequence[str],
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with `n_samples`, the named `QUANTILES`, and any extra SQL aggregates."""
    ranks = {}
    for name in names:
        ranks[f"_below_{name}"], ranks[f"_above_{name}"] = quantile_ranks_sql(name)
    return (
        compute_order_statistics(rows, keys, value, ranks, aggregates)
        .selectExpr(
            "*",
            *(
                interpolate_quantile_sql(name, f"_below_{name}", f"_above_{name}")
                for name in names
            ),
        )
        .drop(*ranks)
    )


def moment_aggregates(value: str) -> list[str]:
    """Return SQL aggregates for the `MOMENTS` of 64-bit integers.

    `stddev` is the sample standard deviation, or 0 for a single sample.
    """
    return [
        f"double(min({value})) AS min",
        f"double(max({value})) AS max",
        f"avg({value}) AS mean",
        f"{_stddev_sql(f'count({value})', _power_sums_sql(value))} AS stddev",
    ]


def partial_moment_aggregates(value: str) -> list[str]:
    """Return exact partial SQL aggregates of 64-bit integers, to be combined by `merged_moment_aggregates`."""
    sums = (
        f"{sum_expr} AS _sum_{factors}"
        for factors, sum_expr in _power_sums_sql(value).items()
    )
    return [
        f"count({value}) AS _count",
        f"min({value}) AS _least",
        f"max({value}) AS _greatest",
        *sums,
    ]


def merged_moment_aggregates() -> list[str]:
    """Return SQL aggregates that merge `partial_moment_aggregates` rows into `n_samples` and the `MOMENTS`."""
    n = "sum(_count)"
    sums = {factors: f"sum(_sum_{factors})" for factors in _FACTORS}
    return [
        f"{n} AS n_samples",
        "double(min(_least)) AS min",
        "double(max(_greatest)) AS max",
        f"double({_total_sum_sql(n, sums)}) / {n} AS mean",
        f"{_stddev_sql(n, sums)} AS stddev",
    ]


def describe_groups(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group with `n_samples` and all `SNAPSHOT_STATISTICS`."""
    return quantiles(rows, keys, value, list(QUANTILES), moment_aggregates(value))


def describe_arrays(rows: DataFrame, array_column: str) -> DataFrame:
    """Replace an array column with `n_samples` and its `SNAPSHOT_STATISTICS`, which are null for an empty array."""
    min_value = "get(_sorted, 0)"
    max_value = "try_element_at(_sorted, -1)"
    # Subtract the median in integer arithmetic to preserve small differences between very large samples.
    pivot = f"if(try_subtract({max_value}, {min_value}) IS NULL, 0, get(_sorted, int(n_samples div 2)))"
    sum_of_squares = "aggregate(_sorted, 0D, (total, x) -> total + double(x - _pivot) * (x - _pivot))"
    variance = f"({sum_of_squares} - _excess * _excess / n_samples) / (n_samples - 1)"
    quantile_bounds = {
        name: [f"get(_sorted, int({rank}) - 1)" for rank in quantile_ranks_sql(name)]
        for name in QUANTILES
    }
    sorted_df = rows.selectExpr(
        f"* EXCEPT ({array_column})",
        f"sort_array({array_column}) AS _sorted",
        f"bigint(size({array_column})) AS n_samples",
    )
    centred_df = sorted_df.selectExpr("*", f"{pivot} AS _pivot").selectExpr(
        "*", "aggregate(_sorted, 0D, (total, x) -> total + (x - _pivot)) AS _excess"
    )
    return centred_df.selectExpr(
        "* EXCEPT (_sorted, _pivot, _excess)",
        "try_divide(double(_pivot) * n_samples + _excess, n_samples) AS mean",
        f"double({min_value}) AS min",
        f"double({max_value}) AS max",
        f"CASE WHEN {min_value} < {max_value} THEN sqrt({variance}) WHEN n_samples > 0 THEN 0 END AS stddev",
        *(
            interpolate_quantile_sql(name, lower, upper)
            for name, (lower, upper) in quantile_bounds.items()
        ),
    )


def nearest_rank_sql(percent: int) -> str:
    """Return SQL for ceil(percent * n_samples / 100), for use with `compute_order_statistics`."""
    return f"({percent} * n_samples + 99) div 100"


def _split_int64_sql(number: str) -> dict[str, str]:
    return {
        "h": f"shiftright({number}, 32)",
        "l": f"(({number} & {2**32 - 1}L) - {2**31}L)",
    }


def _power_sums_sql(value: str) -> dict[str, str]:
    products = {
        factors: " * ".join(_split_int64_sql(value)[half] for half in factors)
        for factors in _FACTORS
    }
    return {
        factors: f"sum(CAST({product} AS decimal(28, 0)))"
        for factors, product in products.items()
    }


def _total_sum_sql(n: str, sums: Mapping[str, str]) -> str:
    return (
        f"({sums['h']} * {2**32} + {sums['l']} + CAST({n} AS decimal(19, 0)) * {2**31})"
    )


def _stddev_sql(n: str, sums: Mapping[str, str]) -> str:
    """Return SQL for the sample standard deviation of `n` integers, given their `_power_sums_sql`.

    To avoid catastrophic cancellation, each integer is split into two signed 32-bit halves whose products
    are summed exactly. The sums are centred on the integer part of the mean, still exactly, before any rounding.
    """
    total = _total_sum_sql(n, sums)
    mean_halves = _split_int64_sql(f"({total} div {n})")

    def centred_product_sql(i: str, j: str) -> str:
        centred_sum = f"({sums[j]} - CAST({n} AS decimal(19, 0)) * {mean_halves[j]})"
        return f"({sums[i + j]} - {sums[i]} * {mean_halves[j]} - {centred_sum} * {mean_halves[i]})"

    high = centred_product_sql("h", "h")
    cross = centred_product_sql("h", "l")
    low = centred_product_sql("l", "l")
    exact = f"try_add(try_multiply(try_add(try_multiply({high}, {2**31}), {cross}), {2**33}), {low})"
    # Fall back to doubles beyond 38 digits, where the variance is so large that rounding error is negligible.
    approximate = (
        f"double({high}) * {2.0**64}D + double({cross}) * {2.0**33}D + double({low})"
    )
    sum_of_squares = (
        f"(coalesce(double({exact}), {approximate}) - pow({total} % {n}, 2) / {n})"
    )
    return f"sqrt({sum_of_squares} / greatest({n} - 1, 1))"


def _position(name: str) -> str:
    return (
        f"least(greatest({QUANTILES[name]} * (n_samples + 1), 1000), 1000 * n_samples)"
    )


def quantile_ranks_sql(name: str) -> tuple[str, str]:
    """Return SQL over `n_samples` for the lower and upper 1-based ranks that bound the named quantile."""
    return f"{_position(name)} div 1000", f"({_position(name)} + 999) div 1000"


def interpolate_quantile_sql(name: str, lower: str, upper: str) -> str:
    """Return SQL that interpolates the named quantile from `n_samples` and the values at its `quantile_ranks_sql`."""
    return f"{lower} + (double({upper}) - {lower}) * ({_position(name)} % 1000) / 1000 AS {name}"
