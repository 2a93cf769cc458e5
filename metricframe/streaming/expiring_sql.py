"""DuckDB reference query for the expiring counter totals."""

from metricframe.plans import shared_sql as sql

STREAM_EXPIRING_COUNTERS = sql.build_query(
    sql.USABLE_CTE,
    sql.TICKS_CTE,
    """updates AS (
        SELECT *, coalesce(us - lag(us) OVER (PARTITION BY source, name ORDER BY us) > 600000000, true) AS opens
        FROM usable WHERE kind = 'counter')""",
    """lives AS (
        SELECT *, max(us) OVER (PARTITION BY source, name, born_at) AS last_us
        FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY source, name ORDER BY us) AS born_at
              FROM updates))""",
    """
    SELECT source, name, tick AS timestamp, born_at, sum(amount)::BIGINT AS total
    FROM lives JOIN ticks ON us < tick * 1000000 AND tick * 1000000 <= last_us + 600000000
    WHERE (tick + 120) * 1000000 <= (SELECT max(us) FROM updates) GROUP BY ALL""",
)
