"""Build monitoring reports from tables and streams of metric observations on Apache Spark."""

from metricframe.operators.reporter import report, report_at
from metricframe.operators.transports import HttpTransport, ProbeTransport, Transport
from metricframe.options import DeliveryOptions, ReportOptions
from metricframe.session import build_session

__all__ = [
    "DeliveryOptions",
    "HttpTransport",
    "ProbeTransport",
    "ReportOptions",
    "Transport",
    "build_session",
    "report",
]
