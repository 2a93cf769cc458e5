"""Draining a stream of ready payloads through the delivery output."""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricframe.operators.delivery import TransportFactory, push_url
from metricframe.operators.skew import broadcast_if_small
from metricframe.operators.transports import (
    InterruptedTransport,
    Interruption,
    ProbeTransport,
)
from metricframe.options import DEFAULT_PORT, DeliveryOptions
from metricframe.plans.delivery import probed_agents
from metricframe.sources.delivery_output import DEFAULT_PART_SIZE, DeliveryOutput
from metricframe.sources.replay import DEFAULT_BATCHES, Replay
from metricframe.sources.scratch import create_scratch_dir
from metricframe.sources.tables import read_table_stream, read_table
from metricframe.streaming.lifecycle import (
    CONTINUOUS_TRIGGER,
    DEFAULT_POLL_S,
    Trigger,
    run_until_caught_up,
    interval_trigger,
    start_sink,
)

_KEY_COLUMNS = ["payload_id"]


def start_draining(
    payloads: DataFrame,
    output_dir: str,
    output: DeliveryOutput,
    agents: DataFrame | None = None,
    port: int = DEFAULT_PORT,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Write every payload that has a body to the output, once, addressed to its host.

    A copy may come at any later time, so the id of every payload stays in the state. `agents` is needed
    only by a transport that reads probes.
    """
    requests = payloads.filter("body IS NOT NULL").select(
        "payload_id",
        "host",
        push_url(F.col("host"), port).alias("url"),
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        "body",
    )
    if agents is not None:
        requests = requests.join(
            broadcast_if_small(agents.drop("zone")), "host", "left"
        )
    return start_sink(
        requests.dropDuplicates(_KEY_COLUMNS), output_dir, trigger, format=output.format
    )


def start_payload_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    transport: TransportFactory = ProbeTransport,
    delivery: DeliveryOptions = DeliveryOptions(),
    port: int = DEFAULT_PORT,
    part_size: int = DEFAULT_PART_SIZE,
    poll_s: int = DEFAULT_POLL_S,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Deliver the payloads that arrive as files, with receipts in the table `receipts`, until the query is stopped."""
    output = DeliveryOutput(
        spark, f"{output_dir}/receipts", _KEY_COLUMNS, transport, delivery, part_size
    )
    payloads = read_table_stream(spark, input_dir, "payloads", max_batch_bytes)
    return start_draining(
        payloads,
        output_dir,
        output,
        probed_agents(spark, input_dir, transport),
        port,
        interval_trigger(poll_s),
    )


def stream_delivery_sink(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    transport: TransportFactory = ProbeTransport,
    delivery: DeliveryOptions = DeliveryOptions(),
    part_size: int | None = None,
) -> DataFrame:
    """Replay the spool in no order through `start_draining`, rehearsing a crash: one receipt for each payload sent.

    The job dies in the middle of a batch, when it comes to the payload with the largest id, and is started again.
    By default a part is about a quarter of what a task gets of a batch, so that some are finished by then.
    """
    output_dir = output_dir or create_scratch_dir(spark, "stream_delivery_sink")
    sendable = read_table(spark, input_dir, "payloads").filter("body IS NOT NULL")
    n_payloads, fatal_id = sendable.selectExpr("count(*)", "max(payload_id)").first()
    if part_size is None:
        part_size = min(
            1 + n_payloads // (4 * n_batches * spark.sparkContext.defaultParallelism),
            DEFAULT_PART_SIZE,
        )
    anywhere = F.hash("payload_id", "_metadata.row_index")
    replay = Replay(spark, input_dir, output_dir, {"payloads": anywhere}, n_batches)
    start = partial(
        start_draining,
        replay.stream("payloads"),
        output_dir,
        agents=probed_agents(spark, input_dir, transport),
    )

    def open_output(sender: TransportFactory) -> DeliveryOutput:
        return DeliveryOutput(
            spark, f"{output_dir}/receipts", _KEY_COLUMNS, sender, delivery, part_size
        )

    output = open_output(
        partial(InterruptedTransport, transport, {"payload_id": fatal_id})
    )
    for _ in replay:
        try:
            run_until_caught_up(spark, partial(start, output))
        except StreamingQueryException as error:
            if Interruption.__name__ not in str(error):
                raise
            output = open_output(transport)
            run_until_caught_up(spark, partial(start, output))
    return output.receipts("payload_id bigint, url string, n_bytes bigint").drop(
        "sent_at", "elapsed_ms"
    )
