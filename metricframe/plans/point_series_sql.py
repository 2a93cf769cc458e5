"""DuckDB reference queries for the time series jobs on raw points."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.points_sql import TAG_ENTRIES_CTES

_SERIES_TIME_WINDOW = f"OVER (PARTITION BY {sql.POINT_SERIES_KEY} ORDER BY timestamp)"

DOWNSAMPLE_POINTS = sql.build_query(
    sql.latest_points_cte("counter_type = 'GAUGE' AND value IS NOT NULL"),
    f"""
    SELECT {sql.POINT_SERIES_KEY}, resolution, timestamp - timestamp % resolution AS bucket_start, count(*) AS n_points,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           arg_max(value, timestamp) AS last_value
    FROM (SELECT *, unnest([300, 3600]) AS resolution FROM points) GROUP BY ALL""",
)

COUNTER_INCREASE = sql.build_query(
    sql.latest_points_cte("counter_type = 'COUNTER' AND value IS NOT NULL"),
    f"""
    SELECT {sql.POINT_SERIES_KEY}, timestamp - timestamp % 3600 AS hour_start, count(*) AS n_points,
           count(*) FILTER (gain < 0) AS n_resets,
           coalesce(sum(CASE WHEN gain < 0 THEN value ELSE gain END), 0) AS increase
    FROM (SELECT *, value - lag(value) {_SERIES_TIME_WINDOW} AS gain FROM points) GROUP BY ALL""",
)

TAG_ROLLUP = sql.build_query(
    TAG_ENTRIES_CTES,
    f"""
    SELECT metric, tag_key, tag_value, timestamp - timestamp % 3600 AS hour_start, count(*) AS n_points,
           count(DISTINCT endpoint) AS n_endpoints, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value
    FROM (SELECT *, {sql.number("value_json")} AS value FROM entries WHERE tag_value IS NOT NULL
          QUALIFY place = max(place) OVER (PARTITION BY point_id, tag_key))
    WHERE metric IS NOT NULL AND timestamp BETWEEN 1 AND 9999999999 AND counter_type = 'GAUGE' AND value IS NOT NULL
    GROUP BY ALL""",
)

POINT_GAPS = sql.build_query(
    sql.latest_points_cte("true"),
    f"""
    SELECT *, (gap_end - gap_start) // step - 1 AS n_missing
    FROM (SELECT {sql.POINT_SERIES_KEY}, timestamp AS gap_start, lead(timestamp) {_SERIES_TIME_WINDOW} AS gap_end, step FROM points)
    WHERE step > 0 AND gap_end - gap_start >= 2 * step::BIGINT""",
)

STEP_MISMATCH = sql.build_query(
    "points AS (SELECT DISTINCT * FROM raw_points WHERE timestamp BETWEEN 1 AND 9999999999)",
    """distances AS (
        SELECT source, count(*) OVER (PARTITION BY source) AS n_reports,
               timestamp - lag(timestamp) OVER (PARTITION BY source ORDER BY timestamp) AS observed_step
        FROM (SELECT DISTINCT source, timestamp FROM points))""",
    """observed AS (
        SELECT source, n_reports, observed_step FROM distances WHERE observed_step IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, observed_step) = 1)""",
    """declared AS (
        SELECT source, declared_step FROM (SELECT source, coalesce(step, 0) AS declared_step FROM points) GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, declared_step) = 1)""",
    """
    SELECT *, CASE WHEN declared_step <= 0 THEN 'unset'
                   WHEN abs(observed_step - declared_step) <= observed_step / 10 THEN 'ok'
                   WHEN abs(observed_step - 60 * declared_step::BIGINT) <= observed_step / 10 THEN 'minutes'
                   ELSE 'mismatch' END AS verdict
    FROM observed JOIN declared USING (source)""",
)

EXACT_SERIES_CARDINALITY = sql.build_query(
    sql.NORMALIZED_POINTS,
    """
    SELECT metric, hour_start, count(DISTINCT (endpoint, tags)) AS n_series, count(DISTINCT endpoint) AS n_endpoints
    FROM (SELECT *, unnest([timestamp - timestamp % 3600, -1]) AS hour_start FROM addressed) GROUP BY ALL""",
)
