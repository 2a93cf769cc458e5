"""Brute-force DuckDB SQL equivalents of the periodic reports: each report scans all earlier rows.

Computed statistics have no canonical JSON representation, so only gauges and counters include `value_json`.
"""

from metricframe.plans import shared_sql as sql
from metricframe.plans.delivery_sql import AGENT_RESPONSES_CTE
from metricframe.plans.names_sql import FILTER_DECISIONS_CTE

RATES = ("mean_rate", "m1", "m5", "m15")
SNAPSHOT_EXPRESSIONS = sql.snapshot_statistics("samples")

_BUCKET_END = f"({sql.floor_to('us', 5_000_000)} + 5000000)"
_MOVING_RATES_SQL = ", ".join(
    f"""sum(marks / 5 * CASE WHEN bucket_end = first_bucket_end THEN 1 ELSE 1 - exp(-5 / {tau}) END
            * exp((bucket_end - {sql.floor_to("at_us", 5_000_000)}) / {tau}e6)) FILTER (bucket_end <= at_us)
                AS {name}"""
    for name, tau in {"m1": 60, "m5": 300, "m15": 900}.items()
)

# Requires the `usable` and `instants(source, report_id, at_us, reach_s)` CTEs.
STATISTICS_CTES = f"""
seen AS (
    SELECT source, name, kind, report_id, at_us, {sql.bucket("at_us", 1)} AS timestamp,
           arg_max_null(reading, (us, seq)) AS reading, sum(marks) AS total,
           sum(marks) / ((at_us - min(us)) / 1e6) AS mean_rate, {_MOVING_RATES_SQL},
           list_sort(list(amount) FILTER ((at_us - us) / 1e6 <= reach_s)) AS samples
    FROM (SELECT *, {_BUCKET_END} AS bucket_end,
                 min({_BUCKET_END}) OVER (PARTITION BY source, name, kind) AS first_bucket_end FROM usable)
    JOIN instants USING (source) WHERE us < at_us GROUP BY source, name, kind, report_id, at_us),
wide AS (
    SELECT source, name, kind, report_id, at_us, timestamp, total, total::DOUBLE AS "count", mean_rate,
           {", ".join(f"CASE WHEN abs({name}) >= 1e-9 THEN {name} ELSE 0 END AS {name}" for name in RATES[1:])},
           {", ".join(f'coalesce({expr}, 0) AS "{name}"' for name, expr in SNAPSHOT_EXPRESSIONS.items())}
    FROM seen WHERE kind != 'gauge'),
statistics AS (
    SELECT source, name, kind, report_id, at_us, timestamp, statistic,
           CASE WHEN statistic IN {tuple(SNAPSHOT_EXPRESSIONS)} THEN value / {sql.NANOS_PER_UNIT} ELSE value END AS value,
           CASE WHEN statistic = 'count' THEN total::VARCHAR END AS value_json
    FROM wide UNPIVOT (value FOR statistic IN ("count", {", ".join(f'"{name}"' for name in (*RATES, *SNAPSHOT_EXPRESSIONS))}))
    WHERE statistic = 'count' OR kind = 'timer'
       OR kind = CASE WHEN statistic IN {RATES} THEN 'meter' ELSE 'histogram' END
    UNION ALL
    SELECT source, name, kind, report_id, at_us, timestamp, 'value', {sql.number("reading")},
           {sql.json_or_null("reading")}
    FROM seen WHERE kind = 'gauge' AND NOT {sql.is_empty_array("reading")})"""

MINUTELY_REPORT_CTES = f"""{sql.USABLE_CTE}, {sql.TICKS_CTE},
instants AS (
    SELECT source, tick AS report_id, tick * 1000000 AS at_us, 300 AS reach_s
    FROM (SELECT source, min(us) AS first_us FROM usable GROUP BY source) JOIN ticks ON first_us < tick * 1000000),
{STATISTICS_CTES}"""

_DEFAULT_POINT_FIELDS = f"""kind, split_part({sql.join_with_dots("name", "'value'")}, '.', 1) AS endpoint,
    {sql.join_with_dots("name", "statistic")} AS metric, timestamp, 60 AS step, value, 'GAUGE' AS counter_type, '' AS tags"""


def build_default_points_query(condition: str, extra_columns: str = "") -> str:
    """Build a query for the points matching `condition`, using the default report options."""
    return sql.build_query(
        MINUTELY_REPORT_CTES,
        f"SELECT source, {_DEFAULT_POINT_FIELDS}{extra_columns} FROM statistics WHERE {condition}",
    )


GAUGE_REPORT = build_default_points_query("kind = 'gauge'", ", value_json")
COUNTER_REPORT = build_default_points_query("kind = 'counter'", ", value_json")
HISTOGRAM_REPORT = build_default_points_query("kind = 'histogram'")
METER_REPORT = build_default_points_query("kind = 'meter'")
TIMER_REPORT = build_default_points_query("kind = 'timer'")
FULL_REPORT = build_default_points_query("true")

CUSTOM_REPORT = sql.build_query(
    MINUTELY_REPORT_CTES,
    FILTER_DECISIONS_CTE,
    f"""
    SELECT source, name, kind, 'batch' AS endpoint,
           {sql.join_with_dots("'batch.night'", "replace(name, 'application-', '')", "statistic")} AS metric,
           timestamp, 60 AS step,
           value * CASE WHEN statistic IN {RATES} THEN 60 WHEN kind = 'timer' AND statistic != 'count' THEN 1000
                        ELSE 1 END AS value,
           'GAUGE' AS counter_type,
           CASE WHEN kind IN ('gauge', 'counter') THEN 'team=metrics,lane=night' ELSE '' END AS tags
    FROM statistics JOIN verdicts USING (source, name, kind) WHERE kept""",
)

CUSTOM_EXPORT = sql.build_query(
    AGENT_RESPONSES_CTE,
    f"""
    SELECT source, timestamp, 'http://127.0.0.1:1988/v1/push' AS url, count(*) AS n_points, status,
           status IS DISTINCT FROM 200 AS failed
    FROM ({CUSTOM_REPORT}) LEFT JOIN answers ON host = '127.0.0.1' GROUP BY ALL""",
)

REPORT_AT = sql.build_query(
    sql.USABLE_CTE,
    """instants AS (
        SELECT DISTINCT source, 0 AS report_id, (SELECT epoch_us(max(ts)) + 1 FROM observations) AS at_us,
               300 AS reach_s
        FROM usable)""",
    STATISTICS_CTES,
    f"SELECT source, name, {_DEFAULT_POINT_FIELDS} FROM statistics",
)
