"""DuckDB reference queries for the closed sliding and session windows."""

from metricframe.plans import shared_sql as sql

STREAM_SNAPSHOT_STATS = sql.build_query(
    sql.USABLE_CTE,
    sql.TICKS_CTE,
    "samples AS (SELECT * FROM usable WHERE kind IN ('histogram', 'timer'))",
    f"""
    SELECT source, name, kind, tick AS timestamp, count(*) AS n_samples,
           min(amount) / {sql.NANOS_PER_UNIT} AS "min", max(amount) / {sql.NANOS_PER_UNIT} AS "max",
           avg(amount) / {sql.NANOS_PER_UNIT} AS mean, coalesce(stddev_samp(amount), 0) / {sql.NANOS_PER_UNIT} AS stddev
    FROM samples JOIN ticks ON us >= (tick - 300) * 1000000 AND us < tick * 1000000
    WHERE (tick + 120) * 1000000 <= (SELECT max(us) FROM samples) GROUP BY source, name, kind, tick""",
)

STREAM_SOURCE_SESSIONS = sql.build_query(
    """updates AS (
        SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY source ORDER BY ts) > 300000000, true)
               AS opens
        FROM (SELECT DISTINCT * FROM observations WHERE ts IS NOT NULL))""",
    """
    SELECT source, min(ts) AS started_at, max(ts) AS last_at, count(*) AS n_updates, count(DISTINCT name) AS n_names
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source ORDER BY ts) AS session_no FROM updates)
    GROUP BY source, session_no HAVING epoch_us(max(ts)) + 420000000 < (SELECT epoch_us(max(ts)) FROM observations)""",
)
