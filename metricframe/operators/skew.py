"""Skew-aware grouping and joins for data in which one key may hold a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.session import get_int_setting
from metricframe.sources.scratch import materialize

# Session config keys and their defaults.
SMALL_GROUP_ROWS = ("spark.metricframe.smallGroupRows", 50_000)
MAX_GROUP_ROWS = ("spark.metricframe.maxGroupRows", 1_000_000)
MAX_BROADCAST_BYTES = ("spark.metricframe.maxBroadcastBytes", 64 << 20)
ROWS_PER_TASK = ("spark.metricframe.rowsPerTask", 400_000)
SORT_BEFORE_SHUFFLE = ("spark.metricframe.sortBeforeShuffle", 0)

LIGHT_GROUPS_PER_PARTITION = 4
SLICES_PER_PARTITION = 16
MAX_SLICES = 50_000
_BYTES_PER_KEY_HASH = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to keep each task to about `rowsPerTask` rows."""
    return max(
        get_shuffle_partitions(spark),
        -(-n_rows // get_int_setting(spark, ROWS_PER_TASK)),
    )


@dataclass(frozen=True)
class GroupSizes:
    """Row `counts` per `_key_hash`, with their sum (`total`) and maximum (`largest`). All may be overestimates."""

    counts: DataFrame
    total: int
    largest: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "GroupSizes":
        return cls.of_counts(rows.groupBy(F.xxhash64(*keys).alias("_key_hash")).count())

    @classmethod
    def of_counts(cls, counts: DataFrame) -> "GroupSizes":
        total, largest = counts.selectExpr("sum(count)", "max(count)").collect()[0]
        return cls(counts, total or 0, largest or 0)

    @property
    def fair_share(self) -> int:
        """The largest group size that does not skew the shuffle partitions."""
        return self.total // (
            LIGHT_GROUPS_PER_PARTITION
            * get_shuffle_partitions(self.counts.sparkSession)
        )


@dataclass(frozen=True)
class SkewSplitGroups:
    """Deduplicated rows, split by group size.

    `light` holds the groups that fit in a task's memory, already partitioned by their keys, so a
    window or aggregation over those keys needs no further shuffle. `heavy` holds the skewed groups,
    evenly distributed and materialized, or is None if there are none. `slice_rows` is the target
    number of rows per slice when splitting a heavy group.
    """

    light: DataFrame
    heavy: DataFrame | None
    slice_rows: int


def split_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    group_sizes: GroupSizes | None = None,
    copies: str | None = None,
) -> SkewSplitGroups:
    """Count rows per group, deduplicate them, and separate out the skewed groups that would overload a task.

    A group is heavy if it exceeds `maxGroupRows`, or both `smallGroupRows` and a quarter of an average
    shuffle partition. Groups are identified by key hash: a collision can only send a light group down
    the heavy path, which gives the same results. Pass precomputed `group_sizes` to skip the count.
    If set, `copies` names a new column holding each row's number of occurrences.
    """
    spark = rows.sparkSession

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            if copies is None
            else df.groupBy(*df.columns).agg(F.count("*").alias(copies))
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        if get_int_setting(spark, SORT_BEFORE_SHUFFLE):
            df = _sort_by_key_hash(df, keys)
        # Set the partition count explicitly: the rows compress so well that AQE would coalesce them into too few tasks.
        return deduplicate(
            df.repartition(estimate_num_tasks(spark, group_sizes.total), *keys)
        )

    group_sizes = group_sizes or GroupSizes.of(rows, keys)
    skew_threshold = min(
        max(group_sizes.fair_share, get_int_setting(spark, SMALL_GROUP_ROWS)),
        get_int_setting(spark, MAX_GROUP_ROWS),
    )
    slice_rows = 1 + group_sizes.total // min(
        SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES
    )
    if group_sizes.largest <= skew_threshold:
        return SkewSplitGroups(repartition_and_deduplicate(rows), None, slice_rows)

    # At most total / skew_threshold groups can be heavy. If that many key hashes would be too
    # large to broadcast, treat every group as heavy.
    if group_sizes.total // skew_threshold * _BYTES_PER_KEY_HASH > get_int_setting(
        spark, MAX_BROADCAST_BYTES
    ):
        return SkewSplitGroups(
            deduplicate(rows).limit(0), materialize(deduplicate(rows)), slice_rows
        )
    heavy_keys_df = F.broadcast(
        materialize(
            group_sizes.counts.filter(F.col("count") > skew_threshold).select(
                "_key_hash"
            )
        )
    )
    join_condition = F.xxhash64(*keys) == F.col("_key_hash")
    light_df = repartition_and_deduplicate(
        rows.join(heavy_keys_df, join_condition, "left_anti")
    )
    heavy_df = deduplicate(rows.join(heavy_keys_df, join_condition, "left_semi"))
    return SkewSplitGroups(light_df, materialize(heavy_df), slice_rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the JSON-serialized size of `rows` is within `maxBroadcastBytes`. Materialize `rows` first."""
    n_bytes = (
        rows.selectExpr("sum(octet_length(to_json(struct(*))))").collect()[0][0] or 0
    )
    return n_bytes <= get_int_setting(rows.sparkSession, MAX_BROADCAST_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if they fit. Intended for joins without hot keys."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


class LookupTable:
    """A lookup table with one or a few rows per key, for joining to a much larger fact table with hot keys.

    The table is materialized and its size measured up front. The columns a join needs are broadcast
    if they fit within `maxBroadcastBytes`. Otherwise the join falls back to `join_salted`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = materialize(rows)
        self._keys = list(keys)
        self._is_small = fits_broadcast(self.rows)

    def attach(
        self,
        fact_df: DataFrame,
        columns: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join `columns` (all by default) onto `fact_df`. `how` must be `inner` or one of the left join types."""
        lookup_df = (
            self.rows if columns is None else self.rows.select(*self._keys, *columns)
        )
        if self._is_small or (columns is not None and fits_broadcast(lookup_df)):
            return fact_df.join(F.broadcast(lookup_df), self._keys, how)
        return join_salted(fact_df, lookup_df, self._keys, how)


def join_salted(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each heavy key in `fact_df` in proportion to its row count.

    Fact rows are counted per key first. Only lookup rows for heavy keys are replicated. There are at
    most `LIGHT_GROUPS_PER_PARTITION` heavy keys per shuffle partition, which bounds their broadcast size.
    """
    spark = fact_df.sparkSession
    key_hash = F.xxhash64(*keys)
    group_sizes = GroupSizes.of(fact_df, keys)
    skew_threshold = max(
        group_sizes.fair_share,
        min(
            get_int_setting(spark, SMALL_GROUP_ROWS),
            get_int_setting(spark, MAX_GROUP_ROWS),
        ),
    )
    if group_sizes.largest <= skew_threshold:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)

    heavy_keys_df = group_sizes.counts.filter(F.col("count") > skew_threshold)
    heavy_keys_df = F.broadcast(
        materialize(
            heavy_keys_df.selectExpr(
                "_key_hash", f"int(ceil(count / {skew_threshold})) AS _n_salts"
            )
        )
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(heavy_keys_df, key_hash == F.col("_key_hash"), "left").select(
            *rows.columns, salt.alias("_salt")
        )

    hashable_columns = [
        name for name, sql_type in fact_df.dtypes if "map<" not in sql_type
    ]
    salted_df = with_salt(fact_df, F.pmod(F.hash(*hashable_columns), n_salts))
    # Cast the join keys to match: equal values hash identically only if they have the same type.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(fact_df.schema[key].dataType) for key in keys}
    )
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_distinct(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Deduplicate `fact_df` and join it to a lookup table that has one row per key but is too large to replicate.

    Fact rows with heavy keys are not repartitioned by key. They are joined separately to just the
    lookup rows for those keys.
    """
    groups = split_by_size(fact_df, keys)
    joined_df = groups.light.join(lookup_df, list(keys), how)
    if groups.heavy is None:
        return joined_df
    heavy_lookup_df = lookup_df.join(
        groups.heavy.select(*keys).distinct(), list(keys), "left_semi"
    )
    return joined_df.unionByName(
        LookupTable(heavy_lookup_df, keys).attach(groups.heavy, how=how)
    )


def _sort_by_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort within partitions by key hash so that repeated keys are adjacent and compress well in a shuffle.

    Sorting on a single numeric column uses radix sort, which avoids row comparisons.
    """
    # The no-op explode stops the optimizer from eliminating a sort that feeds an aggregation.
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*keys))
    return sorted_df.selectExpr("*", "explode(array(0)) AS _once").drop("_once")
