"""The input tables and their declared schemas.

Each table is the Parquet file or directory `<input_dir>/<name>.parquet`. The log tables may contain
duplicate rows, which share the same ID.
"""

from pyspark.sql import DataFrame, SparkSession

from metricframe.session import get_int_setting

SCHEMAS = {
    "observations": (
        "source string, name string, kind string, ts timestamp, seq bigint, amount bigint, "
        "reading string, received_at timestamp"
    ),
    "sink_configs": "source string, host string, port string, period string, unit string, prefix string, tags string",
    "sink_calls": "call_id bigint, source string, action string, ts timestamp",
    "raw_points": (
        "point_id bigint, source string, endpoint string, metric string, timestamp bigint, step int, "
        "value_json string, counter_type string, tags string, received_at timestamp"
    ),
    "payloads": "payload_id bigint, source string, host string, timestamp bigint, chunk int, body string",
    "receipts": (
        "receipt_id bigint, payload_id bigint, host string, sent_at timestamp, elapsed_ms int, "
        "status int, response string, error string"
    ),
    "agents": "host string, zone string, probe_status int, probe_response string, probe_ms int",
    "filter_rules": "rule_id bigint, kind string, pattern string, keep boolean",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

# Session config key and default for the maximum bytes of Parquet that a stream reads per micro-batch.
MAX_BATCH_BYTES = ("spark.metricframe.maxBatchBytes", 8 << 30)

# By default, a file stream silently skips files with a modification time over a week before the newest file's.
_MAX_FILE_AGE = "36500d"
_SOURCE_TABLE_KEY = "metricframe.followed"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_validated_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but raise ValueError for a missing column instead of reading it as null."""
    df = read_table(spark, input_dir, name)
    stored_columns = spark.read.parquet(table_path(input_dir, name)).columns
    missing_columns = [column for column in df.columns if column not in stored_columns]
    if missing_columns:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing_columns)}")
    return df


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive, oldest first.

    A micro-batch reads one file, or as many as fit in `max_batch_bytes` (default: the session's `maxBatchBytes`).
    The source table is recorded in column metadata so that a reporting job can inspect the unprocessed files.
    """
    max_bytes = (
        get_int_setting(spark, MAX_BATCH_BYTES)
        if max_batch_bytes is None
        else max_batch_bytes
    )
    if max_bytes < 1:
        raise ValueError("the limit on a batch's bytes must be positive")
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # Use a glob pattern so that the path can also match a single-file table.
    path = table_path(input_dir, f"{{{name}}}")
    stream_df = reader.parquet(path)
    return stream_df.withMetadata(
        stream_df.columns[0], {_SOURCE_TABLE_KEY: [name, path]}
    )


def get_source_table(stream_df: DataFrame) -> tuple[str, str] | None:
    """Return the source table's name and path for a stream from `read_table_stream`, or None for any other stream."""
    return next(
        (
            tuple(field.metadata[_SOURCE_TABLE_KEY])
            for field in stream_df.schema
            if _SOURCE_TABLE_KEY in field.metadata
        ),
        None,
    )


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{name}.parquet"
