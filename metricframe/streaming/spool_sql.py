"""DuckDB reference query for streaming spool delivery, which must produce the same receipts as batch delivery."""

from metricframe.plans.delivery_sql import PUSH_PAYLOADS

STREAM_DELIVERY_SINK = PUSH_PAYLOADS
