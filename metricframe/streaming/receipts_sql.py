"""DuckDB reference queries for streaming delivery matching and failure alerts."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.delivery_audit_sql import ATTEMPTS_CTE

STREAM_DELIVERY_MATCH = sql.build_query(
    ATTEMPTS_CTE,
    """
    SELECT p.payload_id, source, p.host, timestamp, count(sent_at) > 0 AS acknowledged, min(sent_at) AS acked_at
    FROM payloads p LEFT JOIN attempts a
      ON a.payload_id = p.payload_id AND NOT failed AND us BETWEEN timestamp * 1000000 AND (timestamp + 60) * 1000000
    GROUP BY ALL""",
)

STREAM_FAILURE_ALERTS = sql.build_query(
    ATTEMPTS_CTE,
    f"""
    SELECT host, window_start, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
           n_failed / n_attempts AS failure_rate
    FROM (SELECT *, {sql.bucket("us", 300)} - unnest([0, 300, 600]) AS window_start FROM attempts)
    GROUP BY host, window_start HAVING n_failed >= 3 AND 2 * n_failed >= n_attempts""",
)
