"""DuckDB reference queries for the expected results of the table maintenance jobs."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.reports_sql import build_default_points_query

INCREMENTAL_REPORT = build_default_points_query("true")
BACKFILL_REPORT = build_default_points_query(f"timestamp > {sql.LAST_TICK} - 3600")

LATE_DATA_REPAIR = sql.build_query(
    sql.USABLE_CTE,
    sql.TICKS_CTE,
    """counts AS (
        SELECT source, name, kind, tick AS timestamp, sum(marks)::BIGINT AS new_count,
               (sum(marks) FILTER (epoch_us(received_at) < tick * 1000000))::BIGINT AS old_count
        FROM usable JOIN ticks ON us < tick * 1000000 WHERE kind != 'gauge' GROUP BY 1, 2, 3, 4)""",
    """
    SELECT source, name, kind, timestamp, CASE WHEN old_count IS NULL THEN 'insert' ELSE 'update' END AS action,
           old_count, new_count
    FROM counts WHERE old_count IS DISTINCT FROM new_count""",
)

SERIES_CATALOG_MERGE = sql.build_query(
    sql.USABLE_CTE,
    """
    SELECT source, name, kind, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_updates,
           arg_max(seq, (us, seq)) AS last_seq,
           CASE WHEN kind != 'gauge' THEN arg_max(amount, (us, seq)) END AS last_amount,
           CASE WHEN kind = 'gauge' THEN arg_max_null(reading, (us, seq)) END AS last_reading
    FROM usable GROUP BY source, name, kind""",
)

LATEST_POINT_UPSERT = sql.build_query(
    sql.NORMALIZED_POINTS,
    """
    SELECT endpoint, metric,
           coalesce(array_to_string(list_sort(list_distinct([e FOR e IN string_split(tags, ',') IF e != ''])), ','), '')
               AS tag_set,
           point_id, source, timestamp, counter_type, value_json
    FROM addressed WHERE counter_type IN ('GAUGE', 'COUNTER')
    QUALIFY row_number() OVER (PARTITION BY endpoint, metric, tag_set ORDER BY timestamp DESC, point_id DESC) = 1""",
)
