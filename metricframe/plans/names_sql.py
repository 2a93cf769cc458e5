"""DuckDB reference queries for the metric name jobs."""

from metricframe.plans import shared_sql as sql

_WIDE_IDENTITY_PATTERN = r"^(app(?:lication)?[-_][0-9]+[-_][0-9]+)\.([0-9]+|driver)\.[^\n\r\x{85}\x{2028}\x{2029}]+$"

_SERIES_CTES = f"""{sql.USABLE_CTE}, {sql.NAMES_CTES},
series AS (
    SELECT *, CASE kind WHEN 'gauge' THEN ['value'] ELSE ['count'] END
           || CASE WHEN kind IN ('meter', 'timer') THEN ['mean_rate', 'm1', 'm5', 'm15'] ELSE [] END
           || CASE WHEN kind IN ('histogram', 'timer') THEN {list(sql.snapshot_statistics("samples"))} ELSE [] END AS statistics
    FROM (SELECT source, name, kind, count(*) AS n_updates FROM usable GROUP BY ALL) JOIN names USING (source, name))"""

FILTER_DECISIONS_CTE = r"""
verdicts AS (
    SELECT source, name, s.kind, min(rule_id) AS rule_id, coalesce(arg_min(keep, rule_id), true) AS kept, n_updates
    FROM (SELECT source, name, kind, count(DISTINCT seq) AS n_updates FROM observations
          WHERE kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') GROUP BY ALL) s
    LEFT JOIN filter_rules r ON coalesce(r.kind, s.kind) = s.kind
        AND regexp_full_match(name, '(?s)' || replace(regexp_escape(pattern), '\*', '.*'))
    GROUP BY source, name, s.kind, n_updates)"""

FILTERABLE_SERIES_CTE = """
series AS (
    SELECT source, name, kind, count(DISTINCT seq) AS n_updates FROM observations
    WHERE kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') GROUP BY ALL)"""


def build_rule_audit_query(*ctes: str, columns: str) -> str:
    """Build an audit query that evaluates every rule in `book`, prioritized by `rank`, against every row of `series`."""
    return sql.build_query(
        *ctes,
        """tried AS MATERIALIZED (
            SELECT rank, kind, replace(regexp_replace(pattern, '[%_!]', '!\\0', 'g'), '*', '%') AS wildcards
            FROM book)""",
        """matches AS (
            SELECT rank, n_updates, rank = min(rank) OVER (PARTITION BY source, name, s.kind) AS decides
            FROM series s JOIN tried r ON coalesce(r.kind, s.kind) = s.kind AND name LIKE wildcards ESCAPE '!')""",
        f"""
        SELECT {columns}, count(decides) AS n_matched, count(*) FILTER (decides) AS n_decided,
               coalesce(sum(n_updates) FILTER (decides), 0)::BIGINT AS n_updates,
               CASE WHEN n_matched = 0 THEN 'dead' WHEN n_decided = 0 THEN 'shadowed' ELSE 'active' END AS verdict
        FROM book LEFT JOIN matches USING (rank) GROUP BY {columns}""",
    )


AUDIT_RULE_BOOK = build_rule_audit_query(
    FILTERABLE_SERIES_CTE,
    "book AS (SELECT *, rule_id AS rank FROM filter_rules)",
    columns="rule_id, kind, pattern, keep",
)

SOURCE_IDENTITY = sql.build_query(sql.NAMES_CTES, "SELECT * FROM identities")
METRIC_NAMES = sql.build_query(
    sql.NAMES_CTES, "SELECT source, name, short_name, base, endpoint FROM names"
)
STRIP_PREFIX = sql.build_query(
    sql.NAMES_CTES, "SELECT source, name, application, executor, short_name FROM names"
)
FILTER_METRICS = sql.build_query(FILTER_DECISIONS_CTE, "SELECT * FROM verdicts")

QUALIFY_NAME = sql.build_query(
    _SERIES_CTES,
    f"""
    SELECT source, name, kind, statistic, {sql.join_with_dots("base", "statistic")} AS metric
    FROM (SELECT *, unnest(statistics) AS statistic FROM series)""",
)

DERIVE_ENDPOINT = sql.build_query(
    _SERIES_CTES,
    "SELECT endpoint, count(DISTINCT source) AS n_sources, count(*) AS n_series FROM series GROUP BY endpoint",
)

IDENTITY_MISSES = sql.build_query(
    sql.NAMES_CTES,
    f"""tried AS (
        SELECT source, name, CASE WHEN regexp_matches(name, '{_WIDE_IDENTITY_PATTERN}') THEN name END AS matching
        FROM names WHERE application IS NULL)""",
    f"""
    SELECT source,
           CASE WHEN bool_or(regexp_matches(name, '{sql.IDENTITY_PATTERN}')) THEN 'not_first'
                WHEN count(matching) > 0 THEN 'other_spelling' ELSE 'no_identity' END AS reason,
           regexp_extract(min(matching), '{_WIDE_IDENTITY_PATTERN}', 1) AS application,
           regexp_extract(min(matching), '{_WIDE_IDENTITY_PATTERN}', 2) AS executor,
           count(*) AS n_names, count(matching) AS n_matching
    FROM tried GROUP BY source""",
)

WIRE_NAME_COLLISIONS = sql.build_query(
    _SERIES_CTES,
    sql.SETTINGS_CTES,
    f"""
    SELECT endpoint, {sql.join_with_dots("base", "statistics[1]")} AS metric,
           CASE WHEN kind IN ('gauge', 'counter') THEN tags ELSE '' END AS tags,
           count(*) AS n_series, count(DISTINCT source) AS n_sources, count(*) > count(DISTINCT source) AS within_source
    FROM series JOIN settings USING (source) GROUP BY 1, 2, 3 HAVING count(*) > 1""",
)

METRIC_TREE_ROLLUP = sql.build_query(
    _SERIES_CTES,
    """
    SELECT array_to_string(segments[:depth], '.') AS path, depth::INTEGER AS depth, count(*) AS n_series,
           count(DISTINCT source) AS n_sources, sum(n_updates)::BIGINT AS n_updates,
           sum(len(statistics))::BIGINT AS points_per_tick
    FROM (SELECT *, generate_subscripts(segments, 1) AS depth
          FROM (SELECT *, string_split(short_name, '.') AS segments FROM series))
    GROUP BY 1, 2""",
)
