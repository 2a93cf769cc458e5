"""DuckDB SQL for sink settings, schedules and reports. Request bodies and JSON-encoded values are omitted."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.delivery_sql import AGENT_RESPONSES_CTE
from metricframe.plans.reports_sql import STATISTICS_CTES

_TAGS_EXPR = "CASE WHEN kind IN ('gauge', 'counter') THEN tags ELSE '' END AS tags"
_POINT_COLUMNS = (
    "source, name, kind, endpoint, metric, timestamp, step, value, counter_type, tags"
)


def _sink_points_ctes(reports_query: str) -> str:
    return f"""{sql.USABLE_CTE}, {sql.NAMES_CTES}, {sql.SETTINGS_CTES}, {sql.SCHEDULE_CTES},
instants AS (
    SELECT source, report_id, at_us, ceil(300 / period_s) * period_s AS reach_s
    FROM ({reports_query}) JOIN settings USING (source)),
{STATISTICS_CTES},
points AS (
    SELECT report_id, at_us, source, name, kind, endpoint, {sql.join_with_dots("base", "statistic")} AS metric, timestamp, step,
           value, 'GAUGE' AS counter_type, {_TAGS_EXPR}
    FROM statistics JOIN names USING (source, name) JOIN settings USING (source))"""


_SCHEDULED_POINTS = _sink_points_ctes(
    "SELECT source, report_no AS report_id, at_us FROM schedule"
)


def export_receipts_query(condition: str) -> str:
    """Build a query for the delivery receipts of the scheduled reports matching `condition`."""
    return sql.build_query(
        _SCHEDULED_POINTS,
        AGENT_RESPONSES_CTE,
        f"""
        SELECT source, timestamp, url, count(*) AS n_points, status, status IS DISTINCT FROM 200 AS failed
        FROM points JOIN settings USING (source) LEFT JOIN answers USING (host) WHERE {condition} GROUP BY ALL""",
    )


def receipts_cte(triggers_query: str) -> str:
    """Build the `answered` CTE: delivery receipts for report triggers (`source`, `cause`, `cause_id`, `at_us`)."""
    return f"""{sql.USABLE_CTE}, {sql.SETTINGS_CTES}, {AGENT_RESPONSES_CTE},
lives AS (
    SELECT source, epoch_us(started) AS start_us, epoch_us(
               (SELECT min(ts) FROM sink_calls c WHERE c.source = s.source AND action = 'stop' AND ts >= started)
           ) AS stop_us
    FROM (SELECT source, min(ts) AS started FROM sink_calls WHERE action = 'start' GROUP BY source) s),
instants AS (
    SELECT source, struct_pack(cause, cause_id) AS report_id, at_us, ceil(300 / period_s) * period_s AS reach_s
    FROM ({triggers_query}) JOIN settings USING (source)),
{STATISTICS_CTES},
answered AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed
    FROM (SELECT source, report_id.cause, report_id.cause_id, timestamp, url, count(*) AS n_points,
                 CASE WHEN at_us > stop_us THEN NULL ELSE status END AS status
          FROM statistics JOIN settings USING (source) LEFT JOIN lives USING (source) LEFT JOIN answers USING (host)
          GROUP BY ALL))"""


SINK_SETTINGS = sql.build_query(
    sql.SETTINGS_CTES,
    "SELECT * FROM (SELECT source, problem FROM parsed_settings) LEFT JOIN settings USING (source)",
)

REPORT_SCHEDULE = sql.build_query(
    sql.SETTINGS_CTES,
    sql.SCHEDULE_CTES,
    f"""
    SELECT source, report_no, make_timestamptz(at_us) AS report_at, {sql.bucket("at_us", 1)} AS timestamp
    FROM schedule""",
)

SINK_REPORT = sql.build_query(_SCHEDULED_POINTS, f"SELECT {_POINT_COLUMNS} FROM points")

ON_DEMAND_REPORT = sql.build_query(
    _sink_points_ctes(
        "SELECT DISTINCT source, call_id AS report_id, epoch_us(ts) AS at_us FROM sink_calls WHERE action = 'report'"
    ),
    f"SELECT report_id AS call_id, {_POINT_COLUMNS} FROM points",
)

SINK_EXPORT = export_receipts_query("true")

ON_DEMAND_EXPORT = sql.build_query(
    receipts_cte(
        """SELECT DISTINCT source, 'call' AS cause, call_id AS cause_id, epoch_us(ts) AS at_us
           FROM sink_calls WHERE action = 'report'"""
    ),
    "SELECT cause_id AS call_id, * EXCLUDE (cause, cause_id) FROM answered",
)

STAMP_POINTS = sql.build_query(
    sql.USABLE_CTE,
    sql.SETTINGS_CTES,
    sql.SCHEDULE_CTES,
    f"""
    SELECT source, name, kind, {sql.bucket("at_us", 1)} AS timestamp, step
    FROM (SELECT source, name, kind, min(us) AS born_us FROM usable GROUP BY ALL)
    JOIN schedule USING (source) JOIN settings USING (source) WHERE born_us < at_us""",
)

ATTACH_TAGS = sql.build_query(
    sql.USABLE_CTE,
    sql.SETTINGS_CTES,
    f"SELECT DISTINCT source, name, kind, tags AS sink_tags, {_TAGS_EXPR} FROM usable JOIN settings USING (source)",
)

UNREPORTED_UPDATES = sql.build_query(
    sql.USABLE_CTE,
    sql.SETTINGS_CTES,
    sql.SCHEDULE_CTES,
    """last_reports AS (
        SELECT source, max(at_us) AS at_us
        FROM (SELECT source, at_us FROM schedule
              UNION ALL SELECT source, epoch_us(ts) FROM sink_calls WHERE action = 'report')
        SEMI JOIN settings USING (source) GROUP BY source)""",
    """
    SELECT source, count(*) AS n_updates, make_timestamptz(max(at_us)) AS last_report_at,
           count(*) FILTER (at_us IS NULL OR us >= at_us) AS n_unreported,
           count(DISTINCT (name, kind)) FILTER (at_us IS NULL OR us >= at_us) AS n_series,
           source IN (SELECT source FROM sink_calls WHERE action = 'stop') AS stopped
    FROM usable LEFT JOIN last_reports USING (source) GROUP BY source""",
)
