"""Tests for encoding reports whose serialized output is much larger than the input rows."""

import json

from metricframe.operators.delivery import with_destination
from metricframe.operators.payloads import encode_reports
from metricframe.operators.reporter import report_series
from metricframe.operators.schedules import PeriodicSchedule
from metricframe.operators.update_log import build_update_log
from tests.fleet import MIDNIGHT, update
from tests.plans import (
    get_operator_input_columns,
    get_shuffle_partition_counts,
    explain_plan,
)


def test_idle_reports_use_more_partitions_and_are_grouped_before_serialization(
    frame, small_tasks
):
    log = build_update_log(
        frame("observations", [update("counter", 1, 5), update("gauge", 2, "[7]")])
    )
    reports = report_series(log, PeriodicSchedule.grid(60, MIDNIGHT + 3600))
    requests = encode_reports(
        reports.transform(lambda df: with_destination(df, "h", 1))
    )
    assert 12 in get_shuffle_partition_counts("source", explain_plan(requests))
    assert not get_operator_input_columns(
        "ObjectHashAggregate", explain_plan(requests)
    ) & {"_text", "body"}
    actual = {
        row.timestamp
        - MIDNIGHT: (
            row.n_points,
            {point["metric"]: point["value"] for point in json.loads(row.body)},
        )
        for row in requests.collect()
    }
    assert actual == {
        tick: (2, {"m.count": 5, "m.value": [7]}) for tick in range(60, 3601, 60)
    }
