"""Persistent store of the observation log, used to build reports without scanning or shuffling the full history.

The store has four tables, each partitioned by `hour` in epoch seconds:

- `light` holds the updates of non-skewed series, bucketed by series and sorted by series and time.
- `heavy` holds the updates of skewed series (too large for one task), range-partitioned by series and time.
- `balances` holds a checkpoint of each series' state at the start of the hour.
- `samples` holds the samples that are within the snapshot window at the start of the hour.

Incremental loads are append-only, and each row is tagged with its `load_no`. Late-arriving updates append delta
balances to subsequent hours, which are merged with the existing ones on read. A rebuild compacts all loads into one.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    bucket_start,
)
from metricframe.operators import rates
from metricframe.operators.balances import (
    BALANCE_SCHEMA,
    IS_OPENING_SAMPLE,
    compute_hourly_balances,
    forward_fill_balances,
    merge_balances,
    balances_to_update_log,
)
from metricframe.operators.observations import (
    KINDS,
    SERIES_KEYS,
    Census,
    scan_observations,
    next_tick_after,
    widen_amount_sql,
)
from metricframe.operators.reporter import POINT_COLUMNS, report_counts, report_series
from metricframe.operators.rows import compute_running_totals, union_all
from metricframe.operators.schedules import (
    SNAPSHOT_SECONDS,
    PeriodicSchedule,
    snapshot_lookback_s,
)
from metricframe.operators.skew import (
    GroupSizes,
    broadcast_if_small,
    get_shuffle_partitions,
    split_by_size,
    estimate_num_tasks,
)
from metricframe.options import ReportOptions
from metricframe.sources.bucketed import BucketedTable
from metricframe.sources.files import HadoopPath
from metricframe.sources.outputs import append_rows, read_or_empty, replace_table
from metricframe.sources.scratch import materialize, create_scratch_dir
from metricframe.sources.tables import read_table

UPDATE_SCHEMA = "source string, name string, kind string, ts_us bigint, seq bigint, amount bigint, reading string, hour bigint"

DEFAULT_LOADS = 3

_UPDATES_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class _Progress:
    """Commit metadata: the log's latest event time (if any), the last load started, and any uncommitted loads."""

    latest_us: int | None = None
    last_load: int = 0
    unfinished: Sequence[int] = ()

    def after(self, times_us: Iterable[int | None]) -> "_Progress":
        return replace(
            self,
            latest_us=max(
                (us for us in (self.latest_us, *times_us) if us is not None),
                default=None,
            ),
        )


class SeriesStore:
    """Single-writer series store rooted at a directory. Reads are safe during an append but not during a build."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._light = BucketedTable(
            spark,
            f"{folder}/light",
            f"load_no int, {UPDATE_SCHEMA}",
            "hour",
            SERIES_KEYS,
            ["ts_us", "seq"],
        )
        self._note = HadoopPath(spark, f"{folder}/_PROGRESS")

    def exists(self) -> bool:
        """Return whether a build has ever been started in this directory."""
        return (
            self._note.exists()
            or HadoopPath(self._spark, f"{self._folder}/light").exists()
        )

    def build(self, observations: DataFrame, n_buckets: int | None = None) -> None:
        """Overwrite the store with the valid, deduplicated observations.

        Defaults to one bucket per shuffle partition, or one per core if the log is too small to fill them. Balances
        extend to the first hour boundary after the latest observation, whether or not that observation is valid.
        """
        self._note.write_note("")
        log_stats = Census.of(observations)
        sizes = log_stats.sizes(KINDS)
        n_tasks = get_shuffle_partitions(self._spark)
        groups = split_by_size(_updates(observations), SERIES_KEYS, sizes)
        target_buckets = max(
            sizes.total // _UPDATES_PER_BUCKET,
            self._spark.sparkContext.defaultParallelism,
        )
        n_buckets = n_buckets or min(n_tasks, target_buckets)
        is_bucketed = n_buckets == estimate_num_tasks(self._spark, sizes.total)
        light = (
            groups.light
            if is_bucketed
            else groups.light.repartition(n_buckets, *SERIES_KEYS)
        )
        self._light.replace(_with_load_no(light, 0), n_buckets)
        heavy = (
            light.limit(0)
            if groups.heavy is None
            else _range_partition_and_sort(groups.heavy)
        )
        replace_table(_with_load_no(heavy, 0), f"{self._folder}/heavy", ["hour"])

        update_dfs = self._all_updates(_Progress())
        balances = union_all(
            compute_hourly_balances(df, log_stats.last_tick(SECONDS_PER_HOUR))
            for df in update_dfs
        )
        replace_table(_with_load_no(balances, 0), f"{self._folder}/balances", ["hour"])
        replace_table(
            _with_load_no(_get_carryover_samples(union_all(update_dfs)), 0),
            f"{self._folder}/samples",
            ["hour"],
        )
        self._record(
            _Progress().after(
                kind_stats.last_us for kind_stats in log_stats.by_kind.values()
            )
        )

    def append(self, observations: DataFrame) -> None:
        """Append valid observations not yet in the store, however late. Reports then match those of a full rebuild.

        Reads only the latest balances and the `seq` column of the affected hour partitions, and never rewrites
        existing rows. A load becomes visible only once committed; after a failure, retry the append.
        """
        old_progress = self._progress()
        last_hour = next_tick_after(old_progress.latest_us or 0, SECONDS_PER_HOUR)
        load_no = old_progress.last_load + 1
        by_hour = observations.filter("ts IS NOT NULL").groupBy(
            bucket_start("ts", SECONDS_PER_HOUR)
        )
        hourly_stats = by_hour.agg(F.unix_micros(F.max("ts")), F.count("*")).collect()
        latest_by_hour = {hour: latest_us for hour, latest_us, _ in hourly_stats}
        if not latest_by_hour:
            return
        new_progress = replace(
            old_progress.after(latest_by_hour.values()), last_load=load_no
        )
        until_s = next_tick_after(new_progress.latest_us, SECONDS_PER_HOUR)

        existing_seqs = (
            union_all(self._all_updates(old_progress))
            .filter(F.col("hour").isin(list(latest_by_hour)))
            .select("seq")
        )
        # Deduplication within the load and the anti join against stored rows share one shuffle and one sort.
        by_seq = _updates(observations).repartition(
            estimate_num_tasks(self._spark, sum(n for *_, n in hourly_stats)), "seq"
        )
        new_updates = materialize(
            by_seq.dropDuplicates(["seq"]).join(existing_seqs, "seq", "left_anti")
        )
        latest_balances = materialize(self._balances(old_progress, last_hour))
        balances = merge_balances(
            compute_hourly_balances(new_updates, until_s).unionByName(
                forward_fill_balances(latest_balances, until_s)
            )
        )
        # Detect skew from all-time update counts, so a slowly growing series also moves out of its bucket eventually.
        update_counts = latest_balances.select(*SERIES_KEYS, "n_updates").union(
            new_updates.select(*SERIES_KEYS, F.lit(1))
        )
        total_counts = update_counts.groupBy(
            F.xxhash64(*SERIES_KEYS).alias("_key_hash")
        ).agg(F.sum("n_updates").alias("count"))
        groups = split_by_size(
            new_updates, SERIES_KEYS, GroupSizes.of_counts(total_counts)
        )

        self._record(
            replace(
                old_progress,
                last_load=load_no,
                unfinished=[*old_progress.unfinished, load_no],
            )
        )
        self._light.append(_with_load_no(groups.light, load_no))
        if groups.heavy is not None:
            append_rows(
                _with_load_no(_range_partition_and_sort(groups.heavy), load_no),
                f"{self._folder}/heavy",
                ["hour"],
            )
        append_rows(
            _with_load_no(balances, load_no), f"{self._folder}/balances", ["hour"]
        )
        append_rows(
            _with_load_no(_get_carryover_samples(new_updates), load_no),
            f"{self._folder}/samples",
            ["hour"],
        )
        self._record(new_progress)

    @property
    def latest_us(self) -> int:
        """The log's latest event time in epoch microseconds. Raises FileNotFoundError unless a build has completed."""
        return self._progress().latest_us or 0

    def balances(self) -> DataFrame:
        """Return each series' state at every hour boundary, with its count and rates as a report would show them."""
        return self._balances(self._progress()).selectExpr(
            *SERIES_KEYS,
            "hour AS timestamp",
            "timestamp_micros(birth.ts_us) AS first_ts",
            "n_updates",
            "bigint(count) AS count",
            *(
                f"{rates.reported_rate_sql(rate)} AS {rate}"
                for rate in rates.MOVING_RATES
            ),
            "latest.reading",
            "n_samples",
        )

    def report_at(
        self, at_us: int, options: ReportOptions = ReportOptions()
    ) -> DataFrame:
        """Build a point-in-time report at `at_us` (epoch microseconds) from the latest balances and later updates.

        Only the required hour partitions are listed and read. If a long period extends the snapshot lookback
        beyond five minutes, the report starts from correspondingly older balances.
        """
        extra_lookback_s = snapshot_lookback_s(options.period_s) - SNAPSHOT_SECONDS
        progress = self._progress()
        last_hour = next_tick_after(progress.latest_us or 0, SECONDS_PER_HOUR)
        start_hour = min(
            (at_us // MICROS_PER_SECOND - extra_lookback_s)
            // SECONDS_PER_HOUR
            * SECONDS_PER_HOUR,
            last_hour,
        )
        log = balances_to_update_log(
            self._balances(progress, start_hour),
            self._read("samples", UPDATE_SCHEMA, progress, start_hour),
        )
        for hour in range(
            start_hour,
            min(next_tick_after(at_us - 1, SECONDS_PER_HOUR), last_hour),
            SECONDS_PER_HOUR,
        ):
            for table in ("light", "heavy"):
                updates = (
                    self._read(table, UPDATE_SCHEMA, progress, hour)
                    .filter(F.col("ts_us") < at_us)
                    .drop("hour")
                )
                log = log.unionByName(updates, allowMissingColumns=True)
        return report_series(
            log, PeriodicSchedule.once(at_us, options.period_s), options
        ).points()

    def counter_report(self, options: ReportOptions = ReportOptions()) -> DataFrame:
        """Return each counter's total at every tick. Light series need no shuffle; heavy ones shuffle per-tick sums."""
        progress = self._progress()
        period_s = options.period_s
        until_s = next_tick_after(progress.latest_us or 0, options.period_s)
        tick = F.expr(
            f"(ts_us - pmod(ts_us, {period_s * MICROS_PER_SECOND}L)) div {MICROS_PER_SECOND} + {period_s} AS tick"
        )

        def sum_per_tick(updates: DataFrame) -> DataFrame:
            counters = updates.filter("kind = 'counter'")
            if options.metric_filter is not None:
                counters = counters.filter(options.metric_filter)
            return counters.groupBy(*SERIES_KEYS, tick).agg(
                F.expr(f"sum({widen_amount_sql('amount')}) AS count")
            )

        light, heavy = map(sum_per_tick, self._all_updates(progress))
        if progress.last_load and not heavy.isEmpty():
            # A series that became skewed still has rows from earlier loads in the `light` table.
            heavy_keys = broadcast_if_small(heavy.select(*SERIES_KEYS).distinct())
            heavy = heavy.union(light.join(heavy_keys, list(SERIES_KEYS), "left_semi"))
            heavy = heavy.groupBy(*SERIES_KEYS, "tick").agg(
                F.sum("count").alias("count")
            )
            light = light.join(heavy_keys, list(SERIES_KEYS), "left_anti")
        counts = union_all(
            compute_running_totals(df, SERIES_KEYS, ["count"], until_s, period_s)
            for df in (light, heavy)
        )
        reports = counts.selectExpr(
            *SERIES_KEYS, f"timestamp * {MICROS_PER_SECOND} AS report_us", "count"
        )
        return report_counts(reports, options).points(POINT_COLUMNS)

    def _progress(self) -> _Progress:
        if not (self._note.exists() and (progress_json := self._note.read_note())):
            raise FileNotFoundError(f"{self._folder} holds no finished store")
        return _Progress(**json.loads(progress_json))

    def _record(self, progress: _Progress) -> None:
        self._note.write_note(json.dumps(asdict(progress)))

    def _all_updates(self, progress: _Progress) -> list[DataFrame]:
        """Return the light and heavy updates separately, since a union would hide the bucketing from the planner."""
        return [
            _filter_committed_loads(self._light.read(), progress),
            self._read("heavy", UPDATE_SCHEMA, progress),
        ]

    def _balances(self, progress: _Progress, hour: int | None = None) -> DataFrame:
        partial_balances = self._read("balances", BALANCE_SCHEMA, progress, hour)
        return (
            merge_balances(partial_balances) if progress.last_load else partial_balances
        )

    def _read(
        self, table: str, schema: str, progress: _Progress, hour: int | None = None
    ) -> DataFrame:
        """Read the rows of committed loads. If `hour` is given, only that partition is listed and read."""
        path = f"{self._folder}/{table}" + ("" if hour is None else f"/hour={hour}")
        rows = _filter_committed_loads(
            read_or_empty(self._spark, path, f"load_no int, {schema}"), progress
        )
        return (
            rows
            if hour is None
            else rows.withColumn("hour", F.lit(hour).cast("bigint"))
        )


def series_history_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Build or rebuild the store from the observations in `input_dir` and return every series' hourly balances."""
    store = SeriesStore(
        spark, output_dir or create_scratch_dir(spark, "series_history_store")
    )
    store.build(read_table(spark, input_dir, "observations"), n_buckets)
    return store.balances()


def series_history_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Append the input observations to the store in `output_dir`, creating it if needed. Return all hourly balances.

    Observations are appended in arrival order as `n_loads` loads of roughly equal size. The result does not depend
    on `n_loads`. Appends are idempotent, so a failed run can safely be retried.
    """
    if n_loads < 1:
        raise ValueError("there must be at least one load")
    store = SeriesStore(
        spark, output_dir or create_scratch_dir(spark, "series_history_append")
    )
    observations = read_table(spark, input_dir, "observations")
    arrival = F.coalesce(F.unix_seconds("received_at"), F.lit(0)).alias("arrival")
    boundaries = observations.select(arrival).approxQuantile(
        "arrival", [n / n_loads for n in range(1, n_loads)], 0.01
    )
    load_index = sum(
        ((arrival > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    for n in range(len(boundaries) + 1):
        write_load = store.append if store.exists() else store.build
        write_load(observations.filter(load_index == n))
    return store.balances()


def stored_report_at(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    at_us: int | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return the same rows as `report_at`, computed from a store's latest balances and later updates.

    If `store_dir` is not given, a store is first built from the log in `input_dir`.
    """
    store = _open_store(spark, input_dir, store_dir)
    return store.report_at(store.latest_us + 1 if at_us is None else at_us, options)


def stored_counter_report(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return the same rows as `counter_report`, reading only from a store.

    If `store_dir` is not given, a store is first built from the log in `input_dir`.
    """
    return _open_store(spark, input_dir, store_dir).counter_report(options)


def _open_store(
    spark: SparkSession, input_dir: str, store_dir: str | None
) -> SeriesStore:
    store = SeriesStore(spark, store_dir or create_scratch_dir(spark, "series_store"))
    if store_dir is None:
        store.build(read_table(spark, input_dir, "observations"))
    return store


def _updates(observations: DataFrame) -> DataFrame:
    update_cols = [
        F.unix_micros("ts").alias("ts_us"),
        "seq",
        "amount",
        "reading",
        bucket_start("ts", SECONDS_PER_HOUR).alias("hour"),
    ]
    return scan_observations(observations).select(*SERIES_KEYS, *update_cols)


def _get_carryover_samples(updates: DataFrame) -> DataFrame:
    return updates.filter(IS_OPENING_SAMPLE).withColumn(
        "hour", F.col("hour") + SECONDS_PER_HOUR
    )


def _range_partition_and_sort(updates: DataFrame) -> DataFrame:
    sort_keys = ["hour", *SERIES_KEYS, "ts_us", "seq"]
    return updates.repartitionByRange(
        get_shuffle_partitions(updates.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _with_load_no(rows: DataFrame, load_no: int) -> DataFrame:
    return rows.withColumn("load_no", F.lit(load_no))


def _filter_committed_loads(rows: DataFrame, progress: _Progress) -> DataFrame:
    load_no = F.col("load_no")
    return rows.filter(
        (load_no <= progress.last_load) & ~load_no.isin(list(progress.unfinished))
    ).drop("load_no")
