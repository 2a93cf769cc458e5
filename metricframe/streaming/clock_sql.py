"""DuckDB reference query for the expected output of the clock-driven export, excluding request bodies."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.delivery_sql import AGENT_RESPONSES_CTE
from metricframe.plans.names_sql import FILTER_DECISIONS_CTE
from metricframe.plans.reports_sql import STATISTICS_CTES

STREAM_CLOCK_EXPORT = sql.build_query(
    sql.usable("(SELECT * REPLACE (received_at AS ts) FROM observations)"),
    """instants AS (
        SELECT source, at_us AS report_id, at_us, 300 AS reach_s
        FROM (SELECT source, min(us) AS first_us FROM usable GROUP BY source)
        JOIN (SELECT unnest(generate_series(epoch_us(min(received_at)), epoch_us(max(received_at)) + 300000000,
                                            60000000)) AS at_us
              FROM observations) ON first_us < at_us)""",
    STATISTICS_CTES,
    FILTER_DECISIONS_CTE,
    AGENT_RESPONSES_CTE,
    """
    SELECT source, timestamp, 'http://127.0.0.1:1988/v1/push' AS url, count(*) AS n_points, status,
           status IS DISTINCT FROM 200 AS failed
    FROM statistics JOIN verdicts USING (source, name, kind) LEFT JOIN answers ON host = '127.0.0.1'
    WHERE kept GROUP BY ALL""",
)
