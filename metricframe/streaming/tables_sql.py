"""DuckDB reference queries for the tables maintained by the streaming jobs."""

from metricframe.plans import shared_sql as sql

STREAM_INGEST = sql.build_query(
    sql.USABLE_CTE,
    """
    SELECT source,
           CASE WHEN seq NOT IN (SELECT seq FROM usable) THEN 'rejected'
                WHEN epoch_us(received_at) - epoch_us(ts) > 120000000 THEN 'late' ELSE 'on_time' END AS route,
           count(DISTINCT seq) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received
    FROM observations GROUP BY 1, 2""",
)

STREAM_LATEST_GAUGES = sql.build_query(
    sql.USABLE_CTE,
    f"""
    SELECT source, name, ts, seq, {sql.number("reading")} AS value, {sql.json_or_null("reading")} AS value_json
    FROM usable WHERE kind = 'gauge'
    QUALIFY row_number() OVER (PARTITION BY source, name ORDER BY us DESC, seq DESC) = 1
        AND NOT {sql.is_empty_array("reading")}""",
)

STREAM_COUNTER_SPEED = sql.build_query(
    sql.latest_points_cte("counter_type = 'COUNTER' AND value IS NOT NULL"),
    f"""
    SELECT {sql.POINT_SERIES_KEY}, timestamp, value,
           (value - lag(value) OVER w) / (timestamp - lag(timestamp) OVER w) AS speed
    FROM points WINDOW w AS (PARTITION BY {sql.POINT_SERIES_KEY} ORDER BY timestamp)""",
)
