"""DuckDB reference query for the points reported by the monitored event load."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.delivery_sql import AGENT_RESPONSES_CTE

_COLUMNS = ("event_id", "event_type", "props", "ts", "user_id", "value")
_NULL_COLUMN_NAMES_SQL = ", ".join(
    f"CASE WHEN count({column}) < count(*) THEN '{column}' END" for column in _COLUMNS
)

MONITOR_BATCH_JOB = sql.build_query(
    AGENT_RESPONSES_CTE,
    f"""readings(metric, value, json) AS (
        SELECT 'load.rows.count', count(*)::DOUBLE, NULL::VARCHAR FROM events
        UNION ALL SELECT 'load.max.value', max(value), NULL FROM events WHERE isfinite(value)
        UNION ALL SELECT 'load.mean.value', avg(value), NULL FROM events WHERE isfinite(value)
        UNION ALL SELECT 'load.last_day.value', NULL, strftime(max(ts), '"%Y-%m-%d"') FROM events
        UNION ALL SELECT 'load.has_errors.value', NULL, (count(*) > 0)::VARCHAR FROM events WHERE event_type = 'error'
        UNION ALL SELECT 'load.types.value', NULL, to_json(list_sort(coalesce(list(DISTINCT event_type), [])))::VARCHAR
                  FROM events WHERE event_type IS NOT NULL
        UNION ALL SELECT 'load.ids.value', NULL, json_object('min', min(event_id), 'max', max(event_id))::VARCHAR
                  FROM events
        UNION ALL SELECT 'load.null_columns.value', NULL, to_json(list_sort(list_distinct([{_NULL_COLUMN_NAMES_SQL}])))::VARCHAR
                  FROM events)""",
    """
    SELECT metric, 'load' AS endpoint, 'GAUGE' AS counter_type, value,
           CASE WHEN value IS NULL THEN coalesce(json, 'null') END AS other_json, status,
           status IS DISTINCT FROM 200 AS failed
    FROM readings LEFT JOIN answers ON host = '127.0.0.1' WHERE json IS DISTINCT FROM '[]'""",
)
