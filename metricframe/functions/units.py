"""Time units and unit conversion for rates and durations."""

from pyspark.sql import Column

# The length of each time unit in nanoseconds.
NANOS_PER_UNIT = {
    "NANOSECONDS": 1,
    "MICROSECONDS": 1_000,
    "MILLISECONDS": 1_000_000,
    "SECONDS": 1_000_000_000,
    "MINUTES": 60_000_000_000,
    "HOURS": 3_600_000_000_000,
    "DAYS": 86_400_000_000_000,
}
NANOS_PER_SECOND = NANOS_PER_UNIT["SECONDS"]


def unit_nanos(unit: str) -> int:
    """Return the length of a unit (case-insensitive) in nanoseconds. Raises ValueError for an unknown unit."""
    if unit.upper() not in NANOS_PER_UNIT:
        raise ValueError(
            f"unknown time unit {unit!r}; use one of {', '.join(NANOS_PER_UNIT)}"
        )
    return NANOS_PER_UNIT[unit.upper()]


def convert_rate(per_second: Column, unit: str = "seconds") -> Column:
    """Convert events per second to events per `unit`."""
    return per_second * (unit_nanos(unit) / NANOS_PER_SECOND)


def convert_duration(nanos: Column, unit: str = "seconds") -> Column:
    """Convert nanoseconds to a fractional number of `unit`."""
    return nanos / float(unit_nanos(unit))
