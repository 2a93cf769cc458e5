"""DuckDB SQL equivalents of the report statistics jobs."""

from collections.abc import Iterable

from metricframe.plans import shared_sql as sql
from metricframe.plans.reports_sql import (
    MINUTELY_REPORT_CTES,
    RATES,
    SNAPSHOT_EXPRESSIONS,
)


def _per_minute_query(
    kinds: str, stat_names: Iterable[str], conversion: str = ""
) -> str:
    columns = ", ".join(f'"{name}"{conversion} AS "{name}"' for name in stat_names)
    return sql.build_query(
        MINUTELY_REPORT_CTES,
        f"SELECT source, name, kind, timestamp, {columns} FROM wide WHERE kind IN ({kinds})",
    )


SNAPSHOT_STATS = _per_minute_query(
    "'histogram', 'timer'", ["min", "max", "mean", "stddev"]
)
SNAPSHOT_QUANTILES = _per_minute_query("'histogram', 'timer'", sql.QUANTILE_LEVELS)
MEAN_RATE = _per_minute_query("'meter', 'timer'", RATES[:1])
EWMA_RATES = _per_minute_query("'meter', 'timer'", RATES[1:])
CONVERT_RATE = _per_minute_query("'meter', 'timer'", RATES, " * 60")
CONVERT_DURATION = _per_minute_query("'timer'", SNAPSHOT_EXPRESSIONS, " / 1e6")

UNPIVOT_STATS = sql.build_query(
    MINUTELY_REPORT_CTES,
    "SELECT source, name, kind, timestamp, statistic, value FROM statistics WHERE kind != 'gauge'",
)

DROP_EMPTY_GAUGES = sql.build_query(
    sql.USABLE_CTE,
    f"""
    SELECT source, name, ts, seq, {sql.number("reading")} AS value, {sql.json_or_null("reading")} AS value_json
    FROM (SELECT * FROM usable WHERE kind = 'gauge'
          QUALIFY row_number() OVER (PARTITION BY source, name, {sql.bucket("us", 60)} ORDER BY us DESC, seq DESC) = 1)
    WHERE NOT {sql.is_empty_array("reading")}""",
)
SERIES_TIMELINE_RATES = sql.build_query(
    MINUTELY_REPORT_CTES,
    f"""
    SELECT source, name, kind, timestamp, total::BIGINT AS count, {", ".join(RATES)}
    FROM wide WHERE kind IN ('meter', 'timer')""",
)

_QUANTILE_EXPRS = ", ".join(
    f'coalesce({sql.quantile("ordered", name)}, 0) / {sql.NANOS_PER_UNIT} AS "{name}"'
    for name in sql.QUANTILE_LEVELS
)
PER_SECOND_QUANTILES = sql.build_query(
    sql.USABLE_CTE,
    f"samples AS (SELECT *, {sql.bucket('us', 1)} AS pane FROM usable WHERE kind IN ('histogram', 'timer'))",
    "changes AS (SELECT DISTINCT source, name, kind, unnest([pane + 1, pane + 301]) AS tick FROM samples)",
    f"""snapshots AS (
        SELECT c.source, c.name, c.kind, tick, count(amount) AS n_samples, list_sort(list(amount)) AS ordered
        FROM changes c LEFT JOIN samples s
            ON s.source = c.source AND s.name = c.name AND s.kind = c.kind AND pane BETWEEN tick - 300 AND tick - 1
        WHERE tick <= (SELECT {sql.bucket("epoch_us(max(ts))", 1)} + 1 FROM observations) GROUP BY ALL)""",
    f"SELECT source, name, kind, tick AS timestamp, n_samples, {_QUANTILE_EXPRS} FROM snapshots",
)

# A 12-hour lookback is enough: by then, a bucket's contribution to the 15-minute rate has decayed by a factor of 10^20.
_EWMA_RATE_EXPRS = ", ".join(
    f"""sum(n / 5 * CASE WHEN b.ended = first_ended THEN 1 ELSE 1 - exp(-5 / {tau}) END * exp((b.ended - tick) / {tau}))
        AS {name}"""
    for name, tau in {"m1": 60, "m5": 300, "m15": 900}.items()
)
LONG_TIMELINE_RATES = sql.build_query(
    f"""buckets AS (
        SELECT event_type, {sql.bucket("epoch_us(ts)", 5)} + 5 AS ended, count(*) AS n, min(epoch_us(ts)) AS us
        FROM (SELECT DISTINCT * FROM events) WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL)""",
    f"""ticks AS (
        SELECT event_type, min(us) AS born_us, min(ended) AS first_ended, unnest(generate_series(
                   {sql.bucket("min(us)", 60)} + 60, (SELECT {sql.bucket("epoch_us(max(ts))", 60)} + 60 FROM events), 60
               )) AS tick
        FROM buckets GROUP BY event_type)""",
    "totals AS (SELECT event_type, ended, sum(n) OVER (PARTITION BY event_type ORDER BY ended) AS total FROM buckets)",
    f"""moving AS (
        SELECT t.event_type, tick, born_us, {_EWMA_RATE_EXPRS}
        FROM ticks t LEFT JOIN (SELECT *, ended // 43200 + unnest([-1, 0, 1]) AS half_day FROM buckets) b
            ON b.event_type = t.event_type AND half_day = tick // 43200 AND b.ended BETWEEN tick - 43200 AND tick
        GROUP BY ALL)""",
    f"""
    SELECT m.event_type, tick AS timestamp, total::BIGINT AS count,
           total / ((tick * 1000000 - born_us) / 1e6) AS mean_rate,
           {", ".join(f"CASE WHEN {name} >= 1e-9 THEN {name} ELSE 0 END AS {name}" for name in RATES[1:])}
    FROM moving m ASOF JOIN totals t ON m.event_type = t.event_type AND tick >= ended""",
)
