"""Extract a process's application and executor ids from its metric names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.functions.naming import strip_prefix
from metricframe.operators.skew import LookupTable

# Match names prefixed with an application id and an executor id. The wide pattern also accepts
# the other application id formats that cluster managers use.
IDENTITY_PATTERN = r"(application-\d+-\d+)\.(\d+|driver)\..+"
WIDE_IDENTITY_PATTERN = r"(app(?:lication)?[-_]\d+[-_]\d+)\.(\d+|driver)\..+"


def has_identity(name: Column, pattern: str = IDENTITY_PATTERN) -> Column:
    """Return whether the entire name matches the pattern."""
    return name.rlike(_anchor_pattern(pattern))


def identity_columns(
    name: Column, pattern: str = IDENTITY_PATTERN
) -> dict[str, Column]:
    """Extract `application` and `executor` from the pattern's two capture groups; both are null if it does not match."""
    return {
        column: F.nullif(
            F.regexp_extract(name, _anchor_pattern(pattern), group), F.lit("")
        )
        for group, column in enumerate(("application", "executor"), start=1)
    }


def extract_source_identities(
    metric_names: DataFrame, pattern: str = IDENTITY_PATTERN
) -> DataFrame:
    """Return each source's `first_name`, the identity parsed from it, and the prefix to strip from its names (`removed`).

    Only the lexicographically smallest name is parsed, so all of a process's metrics share one identity, or have none.
    """
    first_names = (
        metric_names.select("source", "name")
        .distinct()
        .groupBy("source")
        .agg(F.min("name").alias("first_name"))
    )
    identities = first_names.withColumns(identity_columns(F.col("first_name"), pattern))
    return identities.withColumn(
        "removed", F.expr("concat(application, '.', executor, '.')")
    )


def with_identity(
    df: DataFrame, metric_names: DataFrame, identified_only: bool = False
) -> DataFrame:
    """Add `application`, `executor` and `short_name`, deriving each source's identity from all of `metric_names`."""
    identities = extract_source_identities(metric_names).drop("first_name")
    if identified_only:
        identities = identities.filter("application IS NOT NULL")
    joined = LookupTable(identities, ["source"]).attach(df)
    return joined.withColumn(
        "short_name", strip_prefix(F.col("name"), F.col("removed"))
    ).drop("removed")


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"
