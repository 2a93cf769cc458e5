"""DuckDB SQL equivalents of the row-level jobs on raw points. Request bodies are omitted."""

from metricframe.plans import shared_sql as sql

_POINTS_CTE = "points AS (SELECT DISTINCT * FROM raw_points)"

TO_POINTS = sql.build_query(
    _POINTS_CTE,
    f"""
    SELECT point_id, source, endpoint, metric, timestamp, coalesce(step, 0) AS step,
           {sql.number("value_json")} AS value,
           coalesce(counter_type, 'GAUGE') AS counter_type, coalesce(tags, '') AS tags,
           {sql.json_or_null("value_json")} AS value_json
    FROM points""",
)

INVALID_POINTS = sql.build_query(
    _POINTS_CTE,
    """
    SELECT point_id, source, counter_type, timestamp, tags,
           coalesce(counter_type NOT IN ('GAUGE', 'COUNTER'), true) AS bad_type,
           coalesce(timestamp NOT BETWEEN 1 AND 9999999999, true) AS bad_timestamp,
           coalesce(tags != '' AND NOT regexp_full_match(tags || ',', '([^=,]+=[^,]*,)+'), false) AS bad_tags
    FROM points WHERE bad_type OR bad_timestamp OR bad_tags""",
)

TAG_ENTRIES_CTES = f"""{_POINTS_CTE},
entries AS (
    SELECT *, split_part(entry, '=', 1) AS tag_key,
           CASE WHEN contains(entry, '=') THEN substr(entry, strpos(entry, '=') + 1) END AS tag_value
    FROM (SELECT *, unnest(string_split(tags, ',')) AS entry, generate_subscripts(string_split(tags, ','), 1) AS place
          FROM points)
    WHERE entry != '')"""

PARSE_TAGS = sql.build_query(
    TAG_ENTRIES_CTES,
    "SELECT point_id, tag_key, arg_max_null(tag_value, place) AS tag_value FROM entries GROUP BY ALL",
)

COUNTER_SPEED = sql.build_query(
    _POINTS_CTE,
    f"""
    SELECT point_id, timestamp, counter_type, value,
           CASE WHEN counter_type = 'GAUGE' THEN value
                ELSE (value - lag(value) OVER w) / nullif(timestamp::HUGEINT - lag(timestamp) OVER w, 0) END
                    AS stored_value
    FROM (SELECT *, {sql.number("value_json")} AS value FROM points)
    WHERE timestamp IS NOT NULL AND counter_type IN ('GAUGE', 'COUNTER')
    WINDOW w AS (PARTITION BY {sql.POINT_SERIES_KEY}, counter_type ORDER BY timestamp, point_id)""",
)

ENCODE_PAYLOADS = sql.build_query(
    _POINTS_CTE,
    "SELECT source, timestamp, count(*) AS n_points FROM points WHERE timestamp IS NOT NULL GROUP BY ALL",
)

CHUNK_POINTS = sql.build_query(
    _POINTS_CTE,
    """
    SELECT point_id, source, timestamp, ((row_number() OVER w - 1) // 10)::INTEGER AS chunk,
           ((row_number() OVER w - 1) % 10)::INTEGER AS slot,
           ceil(count(*) OVER (PARTITION BY source, timestamp) / 10)::INTEGER AS n_chunks
    FROM points WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY source, timestamp ORDER BY metric NULLS FIRST, value_json NULLS FIRST, point_id)""",
)
