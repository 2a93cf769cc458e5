"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from metricframe.cli import jobs
from metricframe.operators.skew import LookupTable
from metricframe.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.M))


@pytest.mark.parametrize(
    "name",
    ["encode_payloads", "lost_points", "gauge_saturation", "straggler_executors"],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, plan, name
):
    plan_text = plan(jobs()[name](spark, sample_dir))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "name", ["lifetime_quantiles", "counter_increase", "gauge_saturation"]
)
def test_unskewed_groups_need_one_shuffle(spark, sample_dir, plan, name):
    assert count_operators(plan(jobs()[name](spark, sample_dir)), "Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert (
        count_operators(
            plan(jobs()["slowest_timers"](spark, sample_dir)), "WindowGroupLimit"
        )
        == 2
    )


def test_small_lookup_is_broadcast(spark, plan):
    assert (
        count_operators(
            plan(LookupTable(spark.range(5), ["id"]).attach(spark.range(50))),
            "BroadcastHashJoin",
        )
        == 1
    )


def test_large_lookup_without_hot_keys_uses_unsalted_shuffle_join(
    spark, plan, no_broadcast
):
    assert not re.search(
        "Broadcast|_salt",
        plan(LookupTable(spark.range(5), ["id"]).attach(spark.range(50))),
    )


def test_large_lookup_with_hot_keys_uses_salted_join(
    spark, plan, no_broadcast, tiny_groups
):
    facts_df = spark.range(500).selectExpr("id % 2 AS id", "id AS row_id")
    assert re.search(
        r"hashpartitioning\(id#\w+, _salt",
        plan(LookupTable(spark.range(5), ["id"]).attach(facts_df)),
    )
