"""DuckDB SQL reference implementations of the cross-process application aggregations."""

from metricframe.plans import shared_sql as sql

_APPLICATION_UPDATES_CTES = f"""{sql.USABLE_CTE}, {sql.NAMES_CTES}, {sql.TICKS_CTE},
members AS (SELECT * FROM usable JOIN names USING (source, name) WHERE application IS NOT NULL)"""

APPLICATION_COUNTER_TOTALS = sql.build_query(
    _APPLICATION_UPDATES_CTES,
    """
    SELECT application, short_name, tick AS timestamp, sum(amount)::DECIMAL(38, 0) AS total,
           coalesce(sum(amount) FILTER (us >= (tick - 60) * 1000000), 0)::DECIMAL(38, 0) AS delta,
           count(DISTINCT source) AS n_sources
    FROM members JOIN ticks ON us < tick * 1000000 WHERE kind = 'counter' GROUP BY 1, 2, 3""",
)

APPLICATION_GAUGE_ROLLUP = sql.build_query(
    _APPLICATION_UPDATES_CTES,
    f"""offers AS (
        SELECT application, short_name, tick, arg_max_null({sql.number("reading")}, (us, seq)) AS value
        FROM members JOIN ticks ON us >= (tick - 300) * 1000000 AND us < tick * 1000000
        WHERE kind = 'gauge' GROUP BY application, short_name, tick, source, name)""",
    """
    SELECT application, short_name, tick AS timestamp, count(*) AS n_series, sum(value) AS sum_value,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM offers WHERE value IS NOT NULL GROUP BY ALL""",
)

APPLICATION_TIMER_QUANTILES = sql.build_query(
    _APPLICATION_UPDATES_CTES,
    f"""pooled AS (
        SELECT application, short_name, {sql.bucket("us", 300)} AS window_start, count(*) AS n_samples,
               count(DISTINCT source) AS n_sources, list_sort(list(amount)) AS samples
        FROM members WHERE kind = 'timer' GROUP BY ALL)""",
    f"""
    SELECT * EXCLUDE (samples),
           {", ".join(f"{sql.quantile('samples', name)} / 1e9 AS {name}" for name in ("median", "p95", "p99"))},
           samples[-1] / 1e9 AS "max"
    FROM pooled""",
)

STRAGGLER_EXECUTORS = sql.build_query(
    _APPLICATION_UPDATES_CTES,
    """means AS (
        SELECT application, short_name, source, executor, count(*) AS n_samples, avg(amount) / 1e9 AS mean_s
        FROM members WHERE kind = 'timer' AND executor != 'driver' GROUP BY ALL)""",
    """
    SELECT *, CASE WHEN peer_median_s > 0 THEN mean_s / peer_median_s END AS slowdown,
           coalesce(slowdown > 2, false) AS straggler
    FROM (SELECT *, median(mean_s) OVER peers AS peer_median_s FROM means
          WINDOW peers AS (PARTITION BY application, short_name) QUALIFY count(*) OVER peers >= 3)""",
)
