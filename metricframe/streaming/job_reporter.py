"""Build and deliver reports from the small set of metric updates that a monitor collects on the driver."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricframe.functions.clock import MICROS_PER_SECOND
from metricframe.operators.delivery import DeliveryClient, with_destination
from metricframe.operators.payloads import encode_payloads
from metricframe.operators.reporter import POINT_COLUMNS, POINT_SCHEMA, report_series
from metricframe.operators.schedules import PeriodicSchedule
from metricframe.operators.update_log import LOG_SCHEMA, compact_after_report
from metricframe.options import ReportOptions
from metricframe.plans.delivery import EXPORT_SCHEMA, SENT_COLUMNS, deliver_batch
from metricframe.sources.outputs import read_or_empty, write_partition
from metricframe.streaming.carried_state import CarriedState

RECEIPTS_SCHEMA = f"report_no bigint, cause string, {EXPORT_SCHEMA}"


class JobReporter:
    """Delivers a job's own metrics to one agent and writes the `points`, `receipts` and `failures` tables.

    Counts and report numbers persist across restarts. A receiver stores one value per series per second,
    so no two reports may fall in the same second.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        client: DeliveryClient,
        options: ReportOptions,
        host: str,
        port: int,
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._courier = client
        self._options = options
        self._host = host
        self._port = port
        self._schema = to_arrow_schema(StructType.fromDDL(LOG_SCHEMA))

    def next_free_instant(self, now_us: int) -> int:
        """Return the later of `now_us` and the start of the first second after the latest report."""
        reported_us = self._state().clocks.get("reported_us")
        return (
            now_us
            if reported_us is None
            else max(now_us, (reported_us // MICROS_PER_SECOND + 1) * MICROS_PER_SECOND)
        )

    def report(
        self, updates: Sequence[dict], start_us: int, cause: str, n_reports: int = 1
    ) -> None:
        """Append `updates` to the update log in order and send `n_reports` reports, one period apart, from `start_us`."""
        state = self._state()
        period_s = self._options.period_s
        n_updates = state.clocks.get("n_updates", 0)
        n_sent = state.clocks.get("n_reports", 0)
        last_report_us = start_us + (n_reports - 1) * period_s * MICROS_PER_SECOND
        rows = [
            row | {"ts_us": min(row["ts_us"], last_report_us - 1), "seq": seq}
            for seq, row in enumerate(updates, n_updates)
        ]
        log_df = state.with_rows(
            self._spark.createDataFrame(pa.Table.from_pylist(rows, self._schema))
        )

        series_reports = report_series(
            log_df,
            PeriodicSchedule.common(start_us, period_s, 0, n_reports - 1),
            self._options,
        )
        write_partition(
            series_reports.points(POINT_COLUMNS),
            f"{self._output_dir}/points",
            "batch",
            state.batch_id,
        )
        points_df = self._table(f"points/batch={state.batch_id}", POINT_SCHEMA)
        report_no = F.expr(
            f"{n_sent + 1}L + (timestamp - {start_us // MICROS_PER_SECOND}L) div {period_s}"
        )
        requests_df = with_destination(
            encode_payloads(points_df), self._host, self._port
        )
        requests_df = requests_df.withColumns(
            {"report_no": report_no, "cause": F.lit(cause)}
        )
        deliver_batch(
            self._courier,
            requests_df,
            ["report_no", "cause", *SENT_COLUMNS],
            self._output_dir,
            state.batch_id,
        )

        progress = {
            "reported_us": last_report_us,
            "n_updates": n_updates + len(rows),
            "n_reports": n_sent + n_reports,
        }
        state.save(compact_after_report(log_df, last_report_us, period_s), progress)

    def receipts(self) -> DataFrame:
        """Return one receipt per report, with its `report_no` and `cause`."""
        return self._table("receipts", RECEIPTS_SCHEMA)

    def points(self) -> DataFrame:
        """Return every point sent, joined with the `report_no`, `status` and `failed` columns of its request."""
        outcomes_df = self.receipts().select(
            "source", "timestamp", "report_no", "status", "failed"
        )
        return self._table("points", POINT_SCHEMA).join(
            outcomes_df, ["source", "timestamp"]
        )

    def _state(self) -> CarriedState:
        return CarriedState.after_last_batch(self._spark, self._output_dir, LOG_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self._spark, f"{self._output_dir}/{name}", schema)
