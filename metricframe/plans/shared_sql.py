"""DuckDB SQL fragments shared by the `*_sql` modules. They favour readability over performance."""

WHITESPACE_PATTERN = r"[ \t\n\r]*"
QUANTILE_LEVELS = {
    "median": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p98": 0.98,
    "p99": 0.99,
    "p999": 0.999,
}


def build_query(*parts: str) -> str:
    """Build a query from common table expressions followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH {', '.join(ctes)}\n{select}"


def floor_to(time_expr: str, width: int) -> str:
    return f"({time_expr} - (({time_expr} % {width}) + {width}) % {width})"


def bucket(micros_expr: str, width_s: int) -> str:
    """Return SQL for the start, in epoch seconds, of the aligned bucket containing a microsecond timestamp."""
    return f"({floor_to(micros_expr, width_s * 1_000_000)} // 1000000)"


def number(text: str) -> str:
    pattern = rf"{WHITESPACE_PATTERN}-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?{WHITESPACE_PATTERN}"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END)"


def is_json(text: str) -> str:
    """Return a strict JSON validity predicate. DuckDB's `json_valid` accepts NaN, infinities and trailing commas."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"coalesce(json_valid({text}) AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]'), false)"


def json_or_null(text: str) -> str:
    return f"(CASE WHEN {is_json(text)} THEN {text} ELSE 'null' END)"


def is_empty_array(text: str) -> str:
    return rf"coalesce(regexp_full_match({text}, '{WHITESPACE_PATTERN}\[{WHITESPACE_PATTERN}\]{WHITESPACE_PATTERN}'), false)"


def quantile(sorted_list: str, name: str) -> str:
    """Return SQL for the named quantile of a sorted list, using linear interpolation."""
    position = f"least(greatest({QUANTILE_LEVELS[name]} * (len({sorted_list}) + 1), 1), len({sorted_list}))"
    lower, upper = (
        f"{sorted_list}[{round_fn}({position})::BIGINT]::DOUBLE"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def snapshot_statistics(sorted_list: str) -> dict[str, str]:
    """Return SQL expressions for the ten snapshot statistics of a sorted list, keyed by name."""
    return {
        "min": f"{sorted_list}[1]::DOUBLE",
        "max": f"{sorted_list}[-1]::DOUBLE",
        "mean": f"list_avg({sorted_list})",
        "stddev": f"coalesce(list_stddev_samp({sorted_list}), 0)",
    } | {name: quantile(sorted_list, name) for name in QUANTILE_LEVELS}


def join_with_dots(*parts: str) -> str:
    non_empty_parts = ", ".join(f"nullif({part}, '')" for part in parts)
    return f"concat_ws('.', {non_empty_parts})"


def usable(observations_table: str) -> str:
    """Build the `usable` CTE: the valid, deduplicated updates that reports are computed from."""
    return f"""
usable AS (
    SELECT DISTINCT *, epoch_us(ts) AS us, CASE WHEN kind IN ('histogram', 'timer') THEN 1 ELSE amount END AS marks
    FROM {observations_table}
    WHERE ts IS NOT NULL
      AND (kind = 'gauge' OR kind IN ('counter', 'histogram', 'meter', 'timer') AND amount IS NOT NULL))"""


NANOS_PER_UNIT = "(CASE kind WHEN 'timer' THEN 1e9 ELSE 1 END)"

USABLE_CTE = usable("observations")

LAST_TICK = f"(SELECT {bucket('epoch_us(max(ts))', 60)} + 60 FROM observations)"

TICKS_CTE = f"""
ticks AS (
    SELECT unnest(generate_series({bucket("epoch_us(min(ts))", 60)} + 60, {LAST_TICK}, 60)) AS tick
    FROM observations)"""

IDENTITY_PATTERN = (
    r"^(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\.[^\n\r\x{85}\x{2028}\x{2029}]+$"
)

NAMES_CTES = f"""
identities AS (
    SELECT source, min(name) AS first_name,
           nullif(regexp_extract(min(name), '{IDENTITY_PATTERN}', 1), '') AS application,
           nullif(regexp_extract(min(name), '{IDENTITY_PATTERN}', 2), '') AS executor
    FROM observations GROUP BY source),
names AS (
    SELECT source, name, application, executor,
           coalesce(replace(name, application || '.' || executor || '.', ''), name) AS short_name,
           {join_with_dots("prefix", "short_name")} AS base,
           split_part({join_with_dots("base", "'value'")}, '.', 1) AS endpoint
    FROM (SELECT DISTINCT source, name FROM observations)
    JOIN identities USING (source) LEFT JOIN sink_configs USING (source))"""

SETTINGS_CTES = """
parsed_settings AS (
    SELECT source, coalesce(host, '127.0.0.1') AS host, coalesce(prefix, '') AS prefix, coalesce(tags, '') AS tags,
           TRY_CAST(regexp_extract(coalesce(port, '1988'), '^[+-]?[0-9]+$') AS INTEGER) AS port_no,
           TRY_CAST(regexp_extract(coalesce(period, '60'), '^[+-]?[0-9]+$') AS INTEGER) AS step,
           CASE upper(coalesce(unit, 'SECONDS'))
               WHEN 'NANOSECONDS' THEN step // 1000000000 WHEN 'MICROSECONDS' THEN step // 1000000
               WHEN 'MILLISECONDS' THEN step // 1000 WHEN 'SECONDS' THEN step WHEN 'MINUTES' THEN step * 60::BIGINT
               WHEN 'HOURS' THEN step * 3600::BIGINT WHEN 'DAYS' THEN step * 86400::BIGINT END AS period_s,
           CASE WHEN port_no IS NULL THEN 'port' WHEN step IS NULL THEN 'period'
                WHEN period_s IS NULL THEN 'unit' WHEN period_s < 1 THEN 'too_short' END AS problem
    FROM sink_configs),
settings AS (
    SELECT source, host, 'http://' || host || ':' || port_no || '/v1/push' AS url, period_s, step, prefix, tags
    FROM parsed_settings WHERE problem IS NULL)"""

SCHEDULE_CTES = """
spans AS (
    SELECT source, epoch_us(started) AS start_us, epoch_us(coalesce(
               (SELECT min(ts) FROM sink_calls c WHERE c.source = s.source AND action = 'stop' AND ts >= started),
               (SELECT max(ts) FROM observations o WHERE o.source = s.source))) AS end_us
    FROM (SELECT source, min(ts) AS started FROM sink_calls WHERE action = 'start' GROUP BY source) s),
schedule AS (
    SELECT source, report_no, start_us + report_no * period_s * 1000000 AS at_us
    FROM (SELECT *, unnest(generate_series(1, (end_us - start_us) // 1000000 // period_s)) AS report_no
          FROM spans JOIN settings USING (source)))"""

NORMALIZED_POINTS = f"""
addressed AS (
    SELECT DISTINCT * REPLACE (coalesce(tags, '') AS tags), {number("value_json")} AS value FROM raw_points
    WHERE endpoint IS NOT NULL AND metric IS NOT NULL AND timestamp BETWEEN 1 AND 9999999999)"""

POINT_SERIES_KEY = "source, endpoint, metric, tags"


def latest_points_cte(condition: str) -> str:
    """Build the `points` CTE: the latest normalized point matching `condition` per series and timestamp."""
    return f"""{NORMALIZED_POINTS},
points AS (
    SELECT * FROM addressed WHERE {condition}
    QUALIFY point_id = max(point_id) OVER (PARTITION BY {POINT_SERIES_KEY}, timestamp))"""


ELEMENTS = f"""
elements AS (
    SELECT payload_id, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS element
    FROM (SELECT payload_id, json_extract({json_or_null("body")}, '$[*]') AS items
          FROM (SELECT DISTINCT * FROM payloads)))"""
