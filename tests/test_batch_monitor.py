"""Tests for the counters and gauges that a batch job reports about itself."""

import pytest
from metricframe.plans.monitored import monitor_batch_job
from tests.compare import parse_strict_json


def values(request):
    return {
        point["metric"]: point["value"] for point in parse_strict_json(request.body)
    }


def test_empty_load_reports_null_gauges_and_delivery_fails_without_agent(spark, tables):
    points = monitor_batch_job(spark, tables()).collect()
    assert {point.metric: (point.value, point.other_json) for point in points} == {
        "load.rows.count": (0, None),
        "load.max.value": (None, "null"),
        "load.mean.value": (None, "null"),
        "load.last_day.value": (None, "null"),
        "load.has_errors.value": (None, "false"),
        "load.ids.value": (None, '{"min":null,"max":null}'),
    }
    assert {(point.status, point.failed) for point in points} == {(None, True)}
