"""Custom data source that lets any batch or streaming job deliver rows of `url` and `body` as requests.

    output = DeliveryOutput(spark, "/data/receipts", key=["payload_id"], transport=HttpTransport)
    output.write(requests)
    stream.writeStream.format(output.format).option("checkpointLocation", "/data/checkpoint").start()

Each task commits its own receipts in parts and reads them back on retry. A crash or a lost executor
therefore resends at most one part per task, requests are not staged beforehand, and the driver handles
only one summary per task.
"""

import uuid
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from metricframe.operators import receipt_parts
from metricframe.operators.delivery import (
    FAILED_CONDITION,
    TransportFactory,
    build_request_template,
)
from metricframe.operators.receipt_parts import (
    BatchWriter,
    CheckpointedSender,
    StreamWriter,
)
from metricframe.operators.rows import latest_per_key
from metricframe.operators.skew import get_shuffle_partitions
from metricframe.operators.transports import OUTCOME, Request
from metricframe.options import DeliveryOptions
from metricframe.sources.files import HadoopPath
from metricframe.sources.outputs import read_or_empty

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(receipt_parts)

DEFAULT_PART_SIZE = 10_000


class DeliveryOutput:
    """Sends each row as one request and writes a receipt under `path` with every column except the body.

    The `key` columns uniquely identify a request within a batch. A failed request also counts as complete:
    it gets a receipt and is not resent. Tasks access the directory through Arrow, so it must be on a shared
    disk, HDFS, S3 or GCS. Only one job may use it. `format` is the data source name registered in the session.

    A task reads only its own receipts, so `write` repartitions the rows by key. A stream should be
    partitioned by key too, as it is after `dropDuplicates(key)` or `repartition(n, *key)`; otherwise a
    restart may resend more requests than necessary, though it never skips one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        transport: TransportFactory,
        options: DeliveryOptions = DeliveryOptions(),
        part_size: int = DEFAULT_PART_SIZE,
    ):
        if part_size < 1 or not key or "body" in key:
            raise ValueError(
                "a part must hold at least one request, and requests need a key other than their body"
            )
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._options = options
        self.format = f"metricframe_delivery_{uuid.uuid4().hex}"
        receipts_uri = HadoopPath(spark, path).uri()
        spark.dataSource.register(
            _source(
                self.format,
                receipts_uri,
                self._key,
                part_size,
                build_request_template(options),
                transport,
            )
        )

    def write(self, requests_df: DataFrame, batch_id: int = 0) -> None:
        """Deliver a batch job's requests. Rerunning the same `batch_id` sends only those without a receipt."""
        # Persist the task count on the first attempt, so a rerun on another cluster finds each task's receipts.
        task_count_file = HadoopPath(
            self._spark, f"{self._path}/batch={batch_id}/_TASKS"
        )
        if not (task_count_file.exists() and task_count_file.read_note()):
            task_count_file.write_note(
                str(self._options.senders or get_shuffle_partitions(self._spark))
            )
        partitioned_df = requests_df.repartition(
            int(task_count_file.read_note()), *self._key
        )
        partitioned_df.write.format(self.format).option("batch", batch_id).mode(
            "append"
        ).save()

    def attempts(self, request_schema: str) -> DataFrame:
        """Return all committed receipts: the `request_schema` (DDL) columns, the outcome columns and `failed`."""
        schema = StructType(
            [*StructType.fromDDL(request_schema), *from_arrow_schema(OUTCOME)]
        )
        return read_or_empty(self._spark, self._path, schema).selectExpr(
            "*", f"{FAILED_CONDITION} AS failed"
        )

    def receipts(self, request_schema: str) -> DataFrame:
        """Return the latest receipt per request. Duplicates arise only from concurrent attempts of a task."""
        attempts_df = self.attempts(f"{request_schema}, batch bigint")
        return (
            latest_per_key(attempts_df, ["batch", *self._key], ["sent_at"])
            .select(*attempts_df.columns)
            .drop("batch")
        )


def _source(
    format_name: str,
    receipts_uri: str,
    key: Sequence[str],
    part_size: int,
    template: Request,
    transport: TransportFactory,
) -> type[DataSource]:
    """Build a data source class bound to one transport, since data source options can only be strings."""
    reserved_columns = [*OUTCOME.names, "failed", "batch", "task"]

    def create_sender(schema: StructType, overwrite: bool) -> CheckpointedSender:
        if overwrite:
            raise ValueError(
                "requests cannot be taken back, so the mode must be append"
            )
        if missing_columns := [
            column for column in (*key, "url", "body") if column not in schema.names
        ]:
            raise ValueError(
                f"the requests lack the columns {', '.join(missing_columns)}"
            )
        if conflicting_columns := [
            column for column in schema.names if column in reserved_columns
        ]:
            raise ValueError(
                f"receipts have their own columns {', '.join(conflicting_columns)}"
            )
        receipt_columns = [column for column in schema.names if column != "body"]
        return CheckpointedSender(
            receipts_uri, key, receipt_columns, part_size, template, transport
        )

    class DeliveryDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
            return BatchWriter(
                create_sender(schema, overwrite), int(self.options.get("batch", 0))
            )

        def streamWriter(self, schema: StructType, overwrite: bool) -> StreamWriter:
            return StreamWriter(create_sender(schema, overwrite))

    return DeliveryDataSource
