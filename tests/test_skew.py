"""Tests that the skew-handling operators return exact results and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from metricframe.operators.distributions import describe_groups
from metricframe.operators.ordered import (
    OrderedGroups,
    group_size,
    last_before,
    max_before,
    count_before,
)
from metricframe.operators.rows import RANGE_BLOCK_SIZE, explode_range
from metricframe.operators.skew import (
    LookupTable,
    SkewSplitGroups,
    join_distinct,
    join_salted,
    split_by_size,
)
from metricframe.session import session_settings
from tests.compare import assert_same_rows
from tests.registry import describe_samples

N_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key. Every row appears twice."""
    return spark.range(2 * N_ROWS).selectExpr(
        f"id % {N_ROWS} AS row_id",
        "CASE row_id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE 1 + row_id div 15 END AS key",
        "nullif(string(pmod(hash(row_id), 40)), '7') AS label",
        "if(row_id % 200 < 3, pmod(hash(row_id, 1), 1000), NULL) AS rare",
    )


def test_split_by_size_separates_skewed_groups_and_deduplicates(skewed, tiny_groups):
    groups = split_by_size(skewed, ["key"])
    assert dict(groups.heavy.groupBy("key").count().collect()) == {
        0: N_ROWS / 3,
        None: N_ROWS / 3,
    }
    assert groups.light.count() == N_ROWS / 3


def test_small_input_has_no_skewed_groups(skewed):
    assert split_by_size(skewed, ["key"]).heavy is None


@pytest.mark.parametrize(
    "fixtures", [[], ["tiny_groups"], ["tiny_groups", "no_broadcast"]], ids=str
)
def test_folds_match_native_window_functions(request, skewed, fixtures):
    for fixture_name in fixtures:
        request.getfixturevalue(fixture_name)
    sparse_col = F.col("rare")
    folded_groups = OrderedGroups.of(skewed, ["key"], ["label", "row_id"]).fold(
        rank=count_before(),
        highest=max_before(sparse_col),
        latest=last_before(sparse_col),
        size=group_size(),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("label", "row_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.distinct().select(
        "*",
        F.count("*").over(preceding_window).alias("rank"),
        F.max(sparse_col).over(preceding_window).alias("highest"),
        F.last(sparse_col, ignorenulls=True).over(preceding_window).alias("latest"),
        F.count("*").over(Window.partitionBy("key")).alias("size"),
    )
    assert_same_rows(
        folded_groups.rows.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, -1, id div 10) AS key")
    slice_sizes = (
        OrderedGroups.of(df, ["key"], ["id"])
        .sliced.groupBy("_slice")
        .count()
        .toPandas()["count"]
    )
    assert slice_sizes.sum() == 100_000
    assert slice_sizes.max() < 5_000


def test_fold_scales_to_thousands_of_slices(spark):
    df = spark.range(40_000).selectExpr("id", "1 AS key")
    ranked_df = (
        OrderedGroups.of_sized(SkewSplitGroups(df.limit(0), df, 2), ["key"], ["id"])
        .fold(rank=count_before())
        .rows
    )
    assert ranked_df.where("rank = id").count() == 40_000


def test_quantiles_match_reference_for_skewed_and_unskewed_groups(skewed, tiny_groups):
    samples_df = skewed.selectExpr(
        "key", "row_id", "bigint(pmod(hash(row_id), 500)) - 100 AS amount"
    )
    amounts_by_key = dict(
        samples_df.distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("amount")))
        .collect()
    )
    stats_rows = describe_groups(samples_df, ["key"], "amount").collect()
    assert len(stats_rows) == len(amounts_by_key)
    for row in stats_rows:
        expected = describe_samples(amounts_by_key[row.key]) | {
            "n_samples": len(amounts_by_key[row.key]),
            "key": row.key,
        }
        assert row.asDict() == pytest.approx(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_split_joins_match_native_join(
    spark, skewed, tiny_groups, no_broadcast, how
):
    lookup_df = spark.range(100).selectExpr("id AS key", "id * id AS square")
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).attach(skewed, how=how).toArrow(),
        skewed.join(lookup_df, "key", how).toArrow(),
    )
    assert_same_rows(
        join_distinct(skewed, lookup_df, ["key"], how).toArrow(),
        skewed.distinct().join(lookup_df, "key", how).toArrow(),
    )


def test_explode_range_has_no_gaps_or_duplicates_across_blocks(spark):
    upper_bound = 3 * (2 * RANGE_BLOCK_SIZE + 1)
    df = spark.createDataFrame(
        [(-6, upper_bound), (5, 4), (1, None)], "low bigint, high bigint"
    )
    assert [
        row.n for row in explode_range(df, "n", "low", "high", 3).collect()
    ] == list(range(-6, upper_bound + 1, 3))


def test_chained_folds_distribute_skewed_group_across_tasks(spark):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, -1, id div 10) AS key")
    ranked_groups = OrderedGroups.of(df, ["key"], ["id"]).fold(rank=count_before())
    lagged_df = ranked_groups.fold(previous=last_before(F.col("rank"))).sliced
    partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("previous = rank - 1")).alias("n")
    )
    total_rows, max_partition_rows = partition_counts_df.selectExpr(
        "sum(n)", "max(n)"
    ).first()
    assert total_rows == 99_999
    assert max_partition_rows < 30_000


def test_salted_join_distributes_hot_key_across_tasks(spark, tiny_groups):
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("int(id) AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = (
            join_salted(facts_df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        total_rows, max_partition_rows = partition_counts_df.selectExpr(
            "sum(count)", "max(count)"
        ).first()
    assert total_rows == 30_000
    assert max_partition_rows < 8_000


def test_range_partitioned_fold_computes_global_rank(spark):
    ranked_df = (
        OrderedGroups.of_ranges(spark.range(5000).selectExpr("-id AS key"), ["key"])
        .fold(rank=count_before())
        .rows
    )
    assert ranked_df.where("rank = key + 4999").count() == 5000
