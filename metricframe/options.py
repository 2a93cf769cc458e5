"""Configuration options for reporting and delivery. Invalid values are rejected before any data is read."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from metricframe.functions.units import unit_nanos
from metricframe.operators.observations import KINDS

# Sink defaults and the receiving agent's push endpoint.
DEFAULT_HOST = "127.0.0.1"
DEFAULT_PORT = 1988
DEFAULT_PERIOD = 60
DEFAULT_UNIT = "SECONDS"
DEFAULT_BATCH_SIZE = 10
DEFAULT_TIMEOUT_MS = 5000
PUSH_PATH = "/v1/push"


@dataclass(frozen=True)
class ReportOptions:
    """Options for converting observations to data points.

    period_s: seconds between reports.
    kinds: the metric kinds to report.
    metric_filter: a predicate on the raw `name` and `kind`, as a Column or SQL expression.
    prefix: prepended to every metric name.
    removed: literal substring to remove from every raw name.
    tags: added to gauge and counter points, or to all points if `tag_all` is set.
    step: the period declared on each point; defaults to the actual reporting period.
    rate_unit, duration_unit: the units of rates and of timer durations.
    """

    period_s: int = DEFAULT_PERIOD
    kinds: tuple[str, ...] = KINDS
    metric_filter: Column | str | None = None
    prefix: str = ""
    removed: str = ""
    tags: str = ""
    tag_all: bool = False
    step: int | None = None
    rate_unit: str = DEFAULT_UNIT
    duration_unit: str = DEFAULT_UNIT

    def __post_init__(self):
        if self.period_s < 1:
            raise ValueError("the period must be at least one second")
        if not self.kinds or not set(self.kinds) <= set(KINDS):
            raise ValueError(f"kinds must be some of {', '.join(KINDS)}")
        unit_nanos(self.rate_unit)
        unit_nanos(self.duration_unit)


@dataclass(frozen=True)
class DeliveryOptions:
    """Options for sending requests.

    senders: the number of sending tasks; chosen by Spark by default.
    wave_size: the maximum number of requests a batch job sends before committing their receipts.
    """

    method: str = "PATCH"
    headers: Mapping[str, str] = field(default_factory=dict)
    connect_timeout_ms: int = DEFAULT_TIMEOUT_MS
    read_timeout_ms: int = DEFAULT_TIMEOUT_MS
    senders: int | None = None
    wave_size: int = 1_000_000

    def __post_init__(self):
        if min(self.connect_timeout_ms, self.read_timeout_ms) <= 0:
            raise ValueError("timeouts must be positive")
        if self.senders is not None and self.senders < 1:
            raise ValueError("there must be at least one sender")
        if self.wave_size < 1:
            raise ValueError("a wave must hold at least one request")
