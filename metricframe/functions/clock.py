"""Epoch time arithmetic. Uses integers only, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 9_999_999_999


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to_bucket(dividend, divisor), F.lit(divisor))


def floor_to_bucket(time: Column, width: Column | int) -> Column:
    """Round `time` down to the start of its epoch-aligned bucket of size `width`."""
    return time - F.pmod(time, F.lit(width))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket containing a timestamp, in epoch seconds."""
    return floor_to_bucket(F.unix_seconds(ts), seconds)


def next_tick(ts: Column | str, period_s: int = SECONDS_PER_MINUTE) -> Column:
    """Return the first multiple of the period strictly after a timestamp, in epoch seconds."""
    return bucket_start(ts, period_s) + period_s


def utc_micros(timestamp_ntz: Column) -> Column:
    """Convert a timestamp without a time zone to epoch microseconds, interpreting it as UTC."""
    return F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp_ntz
    )


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC calendar date."""
    return F.date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def is_epoch_seconds(timestamp: Column) -> Column:
    """Check whether a data point's timestamp is plausible as epoch seconds. Rejects zero and epoch milliseconds."""
    return timestamp.between(1, MAX_EPOCH_SECONDS)
