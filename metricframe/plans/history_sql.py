"""DuckDB SQL equivalents of the store's balances and reports, computed by brute force over the full log."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.reports_sql import (
    COUNTER_REPORT,
    RATES,
    REPORT_AT,
    STATISTICS_CTES,
)

_LAST_HOUR = (
    f"(SELECT {sql.bucket('epoch_us(max(ts))', 3600)} + 3600 FROM observations)"
)
_RATE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN kind IN ('meter', 'timer') THEN wide.{rate} END AS {rate}"
    for rate in RATES[1:]
)

SERIES_HISTORY_STORE = sql.build_query(
    sql.USABLE_CTE,
    f"""instants AS (
        SELECT source, hour AS report_id, hour * 1000000 AS at_us, 300 AS reach_s
        FROM (SELECT source, unnest(generate_series({sql.bucket("min(us)", 3600)} + 3600, {_LAST_HOUR}, 3600)) AS hour
              FROM usable GROUP BY source))""",
    STATISTICS_CTES,
    """earlier AS (
        SELECT source, name, kind, report_id, min(ts) AS first_ts, count(*) AS n_updates
        FROM usable JOIN instants USING (source) WHERE us < at_us GROUP BY ALL)""",
    f"""
    SELECT source, name, kind, report_id AS timestamp, first_ts, n_updates, wide.total::BIGINT AS count, {_RATE_COLUMNS_SQL},
           CASE WHEN kind = 'gauge' THEN reading END AS reading,
           CASE WHEN kind IN ('histogram', 'timer') THEN coalesce(len(samples), 0) END AS n_samples
    FROM earlier JOIN seen USING (source, name, kind, report_id)
    LEFT JOIN wide USING (source, name, kind, report_id)""",
)

SERIES_HISTORY_APPEND = SERIES_HISTORY_STORE
STORED_REPORT_AT = REPORT_AT
STORED_COUNTER_REPORT = COUNTER_REPORT
