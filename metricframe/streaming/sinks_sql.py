"""DuckDB reference query for the live sinks. Payload bodies are omitted."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.sinks_sql import receipts_cte

_WATERMARK = "((SELECT max(us) FROM usable) - 120000000)"

STREAM_LIVE_SINKS = sql.build_query(
    receipts_cte(f"""
        SELECT source, 'schedule' AS cause, cause_id, start_us + cause_id * period_s * 1000000 AS at_us
        FROM (SELECT *, unnest(generate_series(1, (least(stop_us, {_WATERMARK}) - start_us) // 1000000 // period_s))
                            AS cause_id
              FROM lives JOIN settings USING (source))
        UNION
        SELECT source, 'call', call_id, epoch_us(ts) FROM sink_calls
        WHERE action = 'report' AND epoch_us(ts) <= {_WATERMARK}"""),
    "SELECT * FROM answered",
)
