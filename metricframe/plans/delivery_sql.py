"""DuckDB SQL equivalents of the dry-run delivery jobs. Payload bodies and error messages are omitted."""

from metricframe.plans import shared_sql as sql

AGENT_RESPONSES_CTE = """
answers AS (
    SELECT host, probe_status AS status, probe_response AS response FROM agents
    WHERE probe_status IS NOT NULL AND coalesce(probe_ms, 0) <= 5000)"""

PUSH_POINTS = sql.build_query(
    AGENT_RESPONSES_CTE,
    """chunked AS (
        SELECT *, ((row_number() OVER (PARTITION BY source, timestamp ORDER BY point_id) - 1) // 10)::INTEGER AS chunk
        FROM (SELECT DISTINCT *, '127.0.0.1' AS host FROM raw_points)
        WHERE timestamp IS NOT NULL AND coalesce(counter_type, 'GAUGE') IN ('GAUGE', 'COUNTER'))""",
    """
    SELECT source, timestamp, chunk, count(*) AS n_points, min(point_id) AS first_point_id,
           'http://127.0.0.1:1988/v1/push' AS url, status, status IS DISTINCT FROM 200 AS failed
    FROM chunked LEFT JOIN answers USING (host) GROUP BY ALL""",
)

PUSH_PAYLOADS = sql.build_query(
    AGENT_RESPONSES_CTE,
    """
    SELECT DISTINCT payload_id, 'http://' || host || ':1988/v1/push' AS url, strlen(body) AS n_bytes, status, response,
           status IS DISTINCT FROM 200 AS failed
    FROM payloads LEFT JOIN answers USING (host) WHERE body IS NOT NULL""",
)

RESUME_DELIVERY = sql.build_query(
    AGENT_RESPONSES_CTE,
    """attempts AS (
        SELECT DISTINCT payload_id, false AS is_new, status, sent_at, receipt_id FROM receipts
        UNION ALL
        SELECT DISTINCT payload_id, true, status, to_timestamp(0), 0
        FROM payloads ANTI JOIN receipts USING (payload_id) LEFT JOIN answers USING (host) WHERE body IS NOT NULL)""",
    """
    SELECT payload_id, coalesce(bool_or(is_new), false) AS sent_now, count(is_new) AS attempts,
           arg_max_null(status, (sent_at, receipt_id)) AS last_status,
           coalesce(bool_or(status = 200), false) AS delivered
    FROM (SELECT DISTINCT payload_id FROM payloads) LEFT JOIN attempts USING (payload_id) GROUP BY payload_id""",
)
