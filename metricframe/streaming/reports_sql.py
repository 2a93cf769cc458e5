"""DuckDB reference queries for the streaming reports. Payload bodies and JSON-encoded values are omitted."""

from metricframe.plans.reports_sql import build_default_points_query
from metricframe.plans.sinks_sql import export_receipts_query

_IS_CLOSED = "at_us + 120000000 <= (SELECT max(us) FROM usable)"

STREAM_REPORT = build_default_points_query(_IS_CLOSED)
STREAM_EXPORT = export_receipts_query(_IS_CLOSED)
