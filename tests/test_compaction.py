"""Tests for compacting an update log that is too large for a single task."""

import re

from pyspark.sql import functions as F

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.operators.update_log import (
    compact_log,
    get_non_gauge_sizes,
    build_update_log,
)
from metricframe.sources.scratch import materialize
from metricframe.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.fleet import MIDNIGHT, update
from tests.plans import explain_plan


def test_small_series_are_compacted_in_one_shuffle(frame, small_tasks):
    rows = [update("counter", n, 1, f"m{n % 3}") for n in range(30)]
    log_df = build_update_log(frame("observations", rows + rows[:5]))
    compacted_df = compact_log(
        log_df, F.lit((MIDNIGHT + 60) * MICROS_PER_SECOND), get_non_gauge_sizes(log_df)
    )
    # Gauges account for the second shuffle.
    assert len(re.findall(r"^\(\d+\) Exchange", explain_plan(compacted_df), re.M)) <= 2
    assert sorted(compacted_df.select("name", "folded.marks").collect()) == [
        ("m0", 10),
        ("m1", 10),
        ("m2", 10),
    ]


def test_precomputed_sizes_do_not_change_compacted_state(
    spark, odd_dir, small_tasks, tiny_groups
):
    log_df = materialize(
        compact_log(
            build_update_log(read_table(spark, odd_dir, "observations")),
            F.lit((MIDNIGHT - 700) * MICROS_PER_SECOND),
        )
    )
    cutoff_us = F.lit((MIDNIGHT + 300) * MICROS_PER_SECOND)
    summary_exprs = [
        "string(folded.marks) AS marks",
        "folded.at_us",
        "folded.m1",
        "folded.m5",
        "folded.m15",
    ]
    state_dfs = (
        compact_log(log_df, cutoff_us, sizes)
        for sizes in (get_non_gauge_sizes(log_df), None)
    )
    assert_same_rows(
        *(
            df.selectExpr("* EXCEPT (folded)", *summary_exprs).toArrow()
            for df in state_dfs
        )
    )
