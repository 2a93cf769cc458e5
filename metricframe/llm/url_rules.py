"""Match URLs against nested host and path rules using a sort-merge range join in plain Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form
an interval. Rules and URLs are range-sorted together and swept twice: first over hosts, giving each URL
the stack of matching rule hosts, and then over the paths under those hosts. Neither side is broadcast
or grouped by host, so both can be very large, and a hot host is partitioned like any other range.

Other input columns are ignored, regardless of their names.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.operators.ordered import OrderedGroups, last_before, sum_before
from metricframe.sources.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of `host`, `path` and `verdict` from pairs such as `("block", "example.com/de/")`."""
    entries = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        entries.append(F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict)))
    rule_array = F.array(*entries).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the `host`, `path`, winning `rule` (if any) and `verdict` for each `page_id` and `url`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased, and the path from
    there to `?` or `#`. Both are empty for a null URL or one without `://`. Duplicate rows are dropped.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the
    URL's path. An empty or null host or path is a wildcard, and rules with a null verdict are ignored. The longest
    rule wins, with ties broken by the longer host and then in favour of `block`. Unmatched URLs get `default`.
    """
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    urls = pages.select(
        "page_id",
        _lowercase_host(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host = _lowercase_host(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    precedence = [
        F.length(F.concat(host, path)),
        F.length(host),
        F.col("verdict") == BLOCK,
    ]
    ranked_rule = F.struct(
        F.struct(*precedence).alias("precedence"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    rules = materialize_to_parquet(
        rules.filter("verdict IS NOT NULL")
        .groupBy(
            F.when(host == "", "").otherwise(_reverse_host(host)).alias("site"),
            path.alias("prefix"),
        )
        .agg(F.max(ranked_rule).alias("value"))
    )

    rule_hosts = rules.selectExpr("site AS key", "site AS value").distinct()
    host_matches = materialize_to_parquet(
        _with_matching_prefixes(
            urls.withColumn("key", _reverse_host(F.col("host"))), rule_hosts
        )
    )
    candidates = host_matches.select("*", F.explode("stack").alias("site")).selectExpr(
        *urls.columns, "concat(site, '/', path) AS key"
    )
    rule_matches = _with_matching_prefixes(
        candidates, rules.selectExpr("concat(site, '/', prefix) AS key", "value")
    )
    return (
        rule_matches.select(
            *urls.columns, F.try_element_at("stack", F.lit(-1)).alias("ruling")
        )
        .unionByName(
            host_matches.filter("size(stack) = 0").select(*urls.columns),
            allowMissingColumns=True,
        )
        .groupBy(*urls.columns)
        .agg(F.max("ruling").alias("ruling"))
        .select(
            *urls.columns,
            "ruling.rule",
            F.coalesce("ruling.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's `key` with `stack`, the `value`s of the distinct prefixes it matches, shortest first.

    Each prefix defines an interval covering all keys that start with it. Intervals nest, so a running
    count of open intervals gives each one's depth in the stack. The sweep tracks the most recently
    opened interval at each depth; those still open form the stack.
    """
    key = F.col("key").cast("binary")
    # The byte 0xFF never occurs in UTF-8, so it is a safe upper bound.
    interval = F.struct(F.concat(key, F.lit(b"\xff")).alias("end"), "value")
    endpoints = prefixes.select(
        key.alias("key"), interval.alias("interval")
    ).selectExpr("stack(2, key, 1, interval.end, -1) AS (key, step)", "interval")
    endpoint_depths = (
        OrderedGroups.of_ranges(endpoints, ["key"])
        .fold(depth=sum_before(F.col("step")))
        .rows
    )
    interval_starts = materialize_to_parquet(
        endpoint_depths.filter("step = 1").select("key", "interval", "depth")
    )
    max_depth = interval_starts.select(F.max("depth")).collect()[0][0] or 0

    passthrough_cols = [name for name in points.columns if name != "key"]
    events = interval_starts.withColumn("is_point", F.lit(False)).unionByName(
        points.select(
            *passthrough_cols, key.alias("key"), F.lit(True).alias("is_point")
        ),
        allowMissingColumns=True,
    )
    levels = {
        f"level_{n}": last_before(F.when(F.col("depth") == n, F.col("interval")))
        for n in range(max_depth + 1)
    }
    points_with_levels = (
        OrderedGroups.of_ranges(events, ["key", "is_point", *passthrough_cols])
        .fold(**levels)
        .rows.filter("is_point")
    )
    open_intervals = F.filter(
        F.array(*levels), lambda level: F.col("key") < level["end"]
    )
    return points_with_levels.select(
        *passthrough_cols,
        F.transform(open_intervals, lambda level: level["value"]).alias("stack"),
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reverse_host(host: Column) -> Column:
    """`www.example.net` as `net.example.www.`; the last dot keeps `net.` from being a prefix of `network.`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
