"""Tests for lookup tables that are too large to broadcast in full."""

from metricframe.operators.skew import MAX_BROADCAST_BYTES, LookupTable
from metricframe.session import session_settings
from tests.plans import explain_plan


def test_only_narrow_columns_of_large_lookup_table_are_broadcast(spark):
    with session_settings(
        spark,
        {MAX_BROADCAST_BYTES[0]: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        lookup = LookupTable(
            spark.range(5).selectExpr(
                "id", "2 * id AS step", "repeat('x', 200) AS tags"
            ),
            ["id"],
        )
        narrow_df, wide_df = (
            lookup.attach(spark.range(3), [column]) for column in ("step", "tags")
        )
        assert "BroadcastHashJoin" in explain_plan(narrow_df)
        assert "Broadcast" not in explain_plan(wide_df)
        assert sorted(narrow_df.collect()) == [(0, 0), (1, 2), (2, 4)]
