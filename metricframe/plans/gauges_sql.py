"""DuckDB SQL equivalents of the gauge analyses."""

from metricframe.plans import shared_sql as sql

_READINGS_CTES = f"{sql.USABLE_CTE}, readings AS (SELECT *, {sql.number('reading')} AS value FROM usable WHERE kind = 'gauge')"

GAUGE_TIME_AVERAGE = sql.build_query(
    _READINGS_CTES,
    "spans AS (SELECT *, lead(us) OVER (PARTITION BY source, name ORDER BY us, seq) AS end_us FROM readings)",
    f"""pieces AS (
        SELECT *, least(end_us, (hour_start + 3600) * 1000000) - greatest(us, hour_start * 1000000) AS held_us
        FROM (SELECT *, unnest(generate_series({sql.bucket("us", 3600)}, {sql.bucket("end_us", 3600)}, 3600))
                     AS hour_start
              FROM spans WHERE value IS NOT NULL))""",
    """
    SELECT source, name, hour_start, sum(held_us) / 1e6 AS covered_s, sum(value * held_us) / sum(held_us) AS mean_value,
           max(value) AS max_value
    FROM pieces WHERE held_us > 0 GROUP BY ALL""",
)

GAUGE_SATURATION = sql.build_query(
    _READINGS_CTES,
    """uses AS (
        SELECT source, name[:-6] AS resource, ts, seq,
               (SELECT arg_max(m.value, (m.us, m.seq)) FROM readings m
                WHERE m.source = u.source AND m.name = u.name[:-6] || '.max' AND m.value IS NOT NULL
                  AND (m.us < u.us OR m.us = u.us AND m.seq < u.seq)) AS capacity, value
        FROM readings u WHERE ends_with(name, '.used') AND value IS NOT NULL)""",
    """runs AS (
        SELECT *, count(*) FILTER (NOT saturated) OVER w AS run, lead(ts) OVER w AS next_at,
               row_number() OVER w AS place
        FROM (SELECT *, coalesce(capacity > 0 AND value / capacity >= 0.9, false) AS saturated FROM uses)
        WINDOW w AS (PARTITION BY source, resource ORDER BY ts, seq))""",
    """
    SELECT source, resource, arg_min(seq, place) AS first_seq, min(ts) AS started_at,
           arg_max_null(next_at, place) AS ended_at, count(*) AS n_readings, max(value / capacity) AS peak_ratio
    FROM runs WHERE saturated GROUP BY source, resource, run""",
)

GAUGE_TYPE_AUDIT = sql.build_query(
    f"""typed AS (
        SELECT DISTINCT source, name, seq, strlen(reading) AS n_bytes,
               CASE WHEN reading IS NULL THEN 'missing' WHEN NOT {sql.is_json("reading")} THEN 'malformed'
                    WHEN {sql.number("reading")} IS NOT NULL THEN 'number'
                    WHEN {sql.is_empty_array("reading")} THEN 'empty_array'
                    ELSE replace(lower(json_type({sql.json_or_null("reading")})), 'varchar', 'string') END AS value_type
        FROM observations WHERE kind = 'gauge')""",
    """
    SELECT source, name, value_type, count(*) AS n_readings,
           count(*) / sum(count(*)) OVER (PARTITION BY source, name) AS share, max(n_bytes) AS max_bytes
    FROM typed GROUP BY source, name, value_type""",
)

GAUGE_TREND_FORECAST = sql.build_query(
    _READINGS_CTES,
    """
    SELECT source, name, count(*) AS n_readings, regr_slope(value, seconds) AS slope_per_s,
           regr_r2(value, seconds) AS r_squared, max(ts) + INTERVAL 3600 SECONDS AS forecast_at,
           regr_intercept(value, seconds) + 3600 * regr_slope(value, seconds) AS forecast
    FROM (SELECT *, (us - max(us) OVER (PARTITION BY source, name)) / 1e6 AS seconds
          FROM readings WHERE value IS NOT NULL)
    GROUP BY source, name HAVING count(*) >= 10 AND count(DISTINCT us) > 1 AND count(DISTINCT value) > 1""",
)

REDUNDANT_GAUGE_GROUPS = sql.build_query(
    f"RECURSIVE {_READINGS_CTES}",
    f"""per_minute AS (
        SELECT source, name, {sql.bucket("us", 60)} AS minute_start, arg_max(value, (us, seq)) AS value
        FROM readings WHERE value IS NOT NULL GROUP BY ALL)""",
    """links AS (
        SELECT source, a.name, b.name AS partner
        FROM per_minute a JOIN per_minute b USING (source, minute_start) WHERE a.name != b.name GROUP BY ALL
        HAVING count(*) >= 10 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
           AND abs(corr(a.value, b.value)) >= 0.9)""",
    """reach AS (
        SELECT source, name AS start, name FROM per_minute
        UNION
        SELECT source, start, partner FROM reach JOIN links USING (source, name))""",
    """
    SELECT source, start AS name, min(r.name) AS group_name, count(*) AS group_size,
           (SELECT count(*) FROM links l WHERE l.source = r.source AND l.name = r.start) AS n_links
    FROM reach r GROUP BY source, start""",
)
