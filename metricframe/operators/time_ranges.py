"""Find the time ranges that a batch covers and build predicates that let a scan skip the data between them."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.clock import floor_div

# Times are grouped into this many equal-width bins, and ranges are split at the widest gaps between bins.
_N_CELLS = 4096
MAX_RANGES = 32

Range = tuple[int, int]


def find_covering_ranges(df: DataFrame, column: str, min_gap: int) -> list[Range]:
    """Return up to `MAX_RANGES` inclusive ranges, at least `min_gap` apart, covering all values of an integer column."""
    min_value, max_value = df.select(F.min(column), F.max(column)).first()
    if min_value is None or max_value - min_value < min_gap:
        return [] if min_value is None else [(min_value, max_value)]
    bin_index = floor_div(
        F.col(column) - min_value, 1 + (max_value - min_value) // _N_CELLS
    )
    bin_bounds = sorted(
        row[1:]
        for row in df.dropna(subset=column)
        .groupBy(bin_index)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    gaps = [
        (end, start)
        for (_, end), (start, _) in zip(bin_bounds, bin_bounds[1:])
        if start - end >= min_gap
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    return list(
        zip(
            [min_value, *(start for _, start in widest_gaps)],
            [*(end for end, _ in widest_gaps), max_value],
        )
    )


def matches_any_range(
    ranges: Sequence[Range], condition: Callable[[int, int], Column]
) -> Column:
    """Build a predicate that is true if `condition(start, end)` holds for any of the ranges."""
    return reduce(or_, (condition(*bounds) for bounds in ranges), F.lit(False))
