"""DuckDB reference query for the live reporter's output after an outage. JSON-encoded values are omitted."""

from metricframe.plans import shared_sql as sql
from metricframe.plans.reports_sql import build_default_points_query

_IS_CLOSED_TEMPLATE = "at_us + 120000000 <= (SELECT max(us) FROM usable WHERE {})"
_CLOSED_BEFORE_DOWNTIME = _IS_CLOSED_TEMPLATE.format(
    f"us < ({sql.LAST_TICK} - 3600) * 1000000"
)

STREAM_DOWNTIME_RECOVERY = build_default_points_query(
    _IS_CLOSED_TEMPLATE.format("true"),
    f", ({_CLOSED_BEFORE_DOWNTIME}) IS NOT TRUE AS made_up",
)
