"""Send payloads from the executors and record one receipt per attempt."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from metricframe.operators import transports
from metricframe.operators.skew import LookupTable
from metricframe.operators.transports import OUTCOME, Request, Transport, send_batches
from metricframe.options import PUSH_PATH, DeliveryOptions

# Serialize the module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(transports)

# Only HTTP 200 counts as success: 204 is a failure, as is an attempt with no response.
FAILED_CONDITION = "status IS DISTINCT FROM 200"

TransportFactory = Callable[[], Transport]


def push_url(host: Column, port: Column | int) -> Column:
    """Build the URL of an agent's push endpoint."""
    return F.concat(
        F.lit("http://"), host, F.lit(":"), F.lit(port).cast("string"), F.lit(PUSH_PATH)
    )


def with_destination(df: DataFrame, host: str, port: int) -> DataFrame:
    """Add `host` and `url` columns for a single agent."""
    return df.withColumns({"host": F.lit(host), "url": push_url(F.lit(host), port)})


def build_request_template(options: DeliveryOptions) -> Request:
    """Build a template with the shared settings; the URL, body and row are filled in per request."""
    headers = dict(options.headers)
    return Request(
        options.method,
        "",
        "",
        headers,
        options.connect_timeout_ms,
        options.read_timeout_ms,
        {},
    )


class DeliveryClient:
    """Delivers requests through a transport. `agents` is needed only by a transport that reads probes."""

    def __init__(
        self,
        transport: TransportFactory,
        options: DeliveryOptions = DeliveryOptions(),
        agents: DataFrame | None = None,
    ):
        self._transport = transport
        self.options = options
        self._probes = (
            None if agents is None else LookupTable(agents.drop("zone"), ["host"])
        )

    def send(
        self, requests: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Send rows with `host`, `url` and `body`; return receipts with `passthrough_columns`, the outcome and `failed`.

        Every action on the result resends the requests, so write it once and read that table. A task
        retried after executor loss also repeats its requests. This is safe because receivers are
        idempotent: they keep one value per series and timestamp.
        """
        options = self.options
        if self._probes is not None:
            requests = self._probes.attach(requests, how="left")
        if options.senders is not None:
            requests = requests.repartition(
                options.senders, F.xxhash64(*passthrough_columns)
            )
        template = build_request_template(options)
        schema = StructType(
            [*requests.select(*passthrough_columns).schema, *from_arrow_schema(OUTCOME)]
        )
        receipts = requests.mapInArrow(
            partial(send_batches, self._transport, template, list(passthrough_columns)),
            schema,
        )
        return receipts.selectExpr("*", f"{FAILED_CONDITION} AS failed")


def get_failed_attempts(receipts: DataFrame) -> DataFrame:
    """Return the failed attempts with their `cause`: `exception` if there was no response, otherwise `status`."""
    return receipts.where(FAILED_CONDITION).selectExpr(
        "*", "if(status IS NULL, 'exception', 'status') AS cause"
    )
