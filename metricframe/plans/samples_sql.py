"""DuckDB SQL equivalents of the exact distribution jobs, plus sorted samples for validating the approximate ones."""

from metricframe.plans import shared_sql as sql

LIFETIME_QUANTILES = sql.build_query(
    sql.USABLE_CTE,
    f"""
    SELECT source, name, kind, len(samples) AS n_samples,
           {", ".join(f'{expr} / {sql.NANOS_PER_UNIT} AS "{name}"' for name, expr in sql.snapshot_statistics("samples").items())}
    FROM (SELECT source, name, kind, list_sort(list(amount)) AS samples FROM usable
          WHERE kind IN ('histogram', 'timer') GROUP BY ALL)""",
)

SLOWEST_TIMERS = sql.build_query(
    sql.USABLE_CTE,
    f"""hours AS (
        SELECT {sql.bucket("us", 3600)} AS hour_start, source, name, list_sort(list(amount)) AS samples
        FROM usable WHERE kind = 'timer' GROUP BY ALL)""",
    f"""
    SELECT hour_start,
           (row_number() OVER (PARTITION BY hour_start ORDER BY nanos DESC, source, name))::INTEGER AS place,
           source, name, len(samples) AS n_samples, nanos / 1e9 AS p99
    FROM (SELECT *, {sql.quantile("samples", "p99")} AS nanos FROM hours) QUALIFY place <= 10""",
)

TIMER_ANOMALIES = sql.build_query(
    sql.USABLE_CTE,
    f"""per_minute AS (
        SELECT source, name, {sql.bucket("us", 60)} AS minute_start, count(*) AS n_samples, avg(amount) / 1e9 AS mean_s
        FROM usable WHERE kind = 'timer' GROUP BY ALL)""",
    """baselines AS (
        SELECT source, name, median(mean_s) AS baseline_s FROM per_minute GROUP BY ALL HAVING count(*) >= 10)""",
    """spreads AS (
        SELECT source, name, baseline_s, median(abs(mean_s - baseline_s)) AS spread_s
        FROM per_minute JOIN baselines USING (source, name) GROUP BY ALL)""",
    """
    SELECT *, (mean_s - baseline_s) / spread_s AS score
    FROM per_minute JOIN spreads USING (source, name) WHERE spread_s > 0 AND score > 6""",
)

SORTED_SNAPSHOTS = sql.build_query(
    sql.USABLE_CTE,
    sql.TICKS_CTE,
    """
    SELECT source, name, kind, tick AS timestamp, list_sort(list(amount)) AS samples
    FROM usable JOIN ticks ON us >= (tick - 300) * 1000000 AND us < tick * 1000000
    WHERE kind IN ('histogram', 'timer') GROUP BY ALL""",
)

SORTED_DAILY_DURATIONS = sql.build_query(
    sql.USABLE_CTE,
    sql.NAMES_CTES,
    """
    SELECT short_name, make_timestamp(us)::DATE AS day, count(DISTINCT (source, name)) AS n_series,
           list_sort(list(amount)) AS samples
    FROM usable JOIN names USING (source, name) WHERE kind = 'timer' GROUP BY ALL""",
)
