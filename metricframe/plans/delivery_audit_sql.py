"""DuckDB SQL equivalents of the delivery audits."""

from metricframe.plans import shared_sql as sql

ATTEMPTS_CTE = """
attempts AS (SELECT DISTINCT *, epoch_us(sent_at) AS us, status IS DISTINCT FROM 200 AS failed FROM receipts)"""

DELIVERY_FAILURES = sql.build_query(
    ATTEMPTS_CTE,
    """
    SELECT receipt_id, payload_id, host, sent_at, status, response, error,
           CASE WHEN status IS NULL THEN 'exception' ELSE 'status' END AS cause, source, timestamp, chunk
    FROM attempts LEFT JOIN (SELECT DISTINCT payload_id, source, timestamp, chunk FROM payloads) USING (payload_id)
    WHERE failed""",
)

DELIVERY_HEALTH = sql.build_query(
    ATTEMPTS_CTE,
    f"""zoned AS (
        SELECT attempts.*, {sql.bucket("us", 3600)} AS hour_start, coalesce(zone, 'unknown') AS site
        FROM attempts LEFT JOIN agents USING (host))""",
    """
    SELECT hour_start, ['host', 'zone', NULL, 'all'][grouping(site, host) + 1] AS level,
           coalesce(site, '') AS zone, coalesce(host, '') AS host, count(*) AS n_attempts,
           count(DISTINCT payload_id) AS n_payloads, count(*) FILTER (failed) AS n_failed,
           count(*) FILTER (status IS NULL) AS n_no_answer, n_failed / n_attempts AS failure_rate,
           list_sort(list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL))[ceil(0.95 * count(elapsed_ms))::BIGINT] AS p95_ms
    FROM zoned GROUP BY hour_start, ROLLUP (site, zoned.host)""",
)

DELIVERY_OUTAGES = sql.build_query(
    ATTEMPTS_CTE,
    """runs AS (
        SELECT *, count(*) FILTER (NOT failed) OVER w AS run, lead(sent_at) OVER w AS next_at,
               row_number() OVER w AS place
        FROM attempts WINDOW w AS (PARTITION BY host ORDER BY sent_at, receipt_id))""",
    """
    SELECT host, arg_min(receipt_id, place) AS first_receipt_id, min(sent_at) AS started_at,
           max(sent_at) AS last_failed_at,
           arg_max_null(next_at, place) AS recovered_at, count(*) AS n_attempts,
           count(DISTINCT payload_id) AS n_payloads
    FROM runs WHERE failed GROUP BY host, run HAVING count(*) >= 3""",
)

LOST_POINTS = sql.build_query(
    ATTEMPTS_CTE,
    sql.ELEMENTS,
    """
    SELECT element ->> 'metric' AS metric, count(*) AS n_points, count(*) FILTER (successes IS NULL) AS n_unsent,
           count(*) FILTER (successes = 0) AS n_failed, count(*) FILTER (successes = 1) AS n_delivered,
           count(*) FILTER (successes > 1) AS n_doubled, (n_unsent + n_failed) / n_points AS loss_rate
    FROM elements
    LEFT JOIN (SELECT payload_id, count(*) FILTER (NOT failed) AS successes FROM attempts GROUP BY 1) USING (payload_id)
    WHERE json_type(element, '$.metric') = 'VARCHAR' GROUP BY 1""",
)
