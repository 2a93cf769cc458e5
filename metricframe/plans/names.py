"""Metric name jobs: source identity extraction, wire name mapping and filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.functions import naming
from metricframe.operators.filters import apply_rules, audit_rules
from metricframe.operators.identity import (
    IDENTITY_PATTERN,
    WIDE_IDENTITY_PATTERN,
    has_identity,
    identity_columns,
    extract_source_identities,
    with_identity,
)
from metricframe.operators.observations import (
    KINDS,
    SERIES_KEYS,
    scan_observations,
    count_series_updates,
)
from metricframe.operators.reporter import (
    STATISTICS_BY_KIND,
    attach_tags,
    with_wire_names,
)
from metricframe.operators.sinks import parse_settings
from metricframe.operators.skew import LookupTable
from metricframe.sources.tables import SCHEMAS, read_table


def source_identity(
    spark: SparkSession, input_dir: str, pattern: str = IDENTITY_PATTERN
) -> DataFrame:
    """Extract each source's application and executor ID from its lexicographically smallest metric name."""
    return extract_source_identities(
        read_table(spark, input_dir, "observations"), pattern
    ).drop("removed")


def identity_misses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sources without an identity, with the reason and any identity a broader pattern finds in their names."""
    name = F.col("name")
    matching_name = F.when(has_identity(name, WIDE_IDENTITY_PATTERN), name)
    return (
        _read_distinct_names(spark, input_dir)
        .groupBy("source")
        .agg(
            F.min(name).alias("first_name"),
            F.min(matching_name).alias("recovered"),
            F.bool_or(has_identity(name)).alias("any_exact"),
            F.count(name).alias("n_names"),
            F.count(matching_name).alias("n_matching"),
        )
        .filter(~has_identity(F.col("first_name")))
        .withColumns(identity_columns(F.col("recovered"), WIDE_IDENTITY_PATTERN))
        .selectExpr(
            "source",
            "CASE WHEN any_exact THEN 'not_first' WHEN n_matching > 0 THEN 'other_spelling'"
            " ELSE 'no_identity' END AS reason",
            "application",
            "executor",
            "n_names",
            "n_matching",
        )
    )


def metric_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each raw name to its short name (source identity stripped), base name (sink prefix added) and endpoint."""
    names = _with_sink_names(spark, input_dir, _read_distinct_names(spark, input_dir))
    return names.select("source", "name", "short_name", "base", "endpoint")


def strip_prefix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw name with its source's identity and the short name left after stripping that identity."""
    names = _read_distinct_names(spark, input_dir)
    return with_identity(names, names)


def qualify_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fully qualified wire metric name for every statistic of every series."""
    series = _with_sink_names(spark, input_dir, _read_distinct_series(spark, input_dir))
    statistics = series.withColumn("statistic", F.explode(_statistics_for_kind()))
    metric = naming.qualify_name(F.col("base"), F.col("statistic"))
    return statistics.select(*SERIES_KEYS, "statistic", metric.alias("metric"))


def derive_endpoint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the sources and series for each endpoint reported to the receiver."""
    series = _with_sink_names(spark, input_dir, _read_distinct_series(spark, input_dir))
    return series.groupBy("endpoint").agg(
        F.expr("count(DISTINCT source) AS n_sources"), F.expr("count(*) AS n_series")
    )


def wire_name_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find wire series where multiple raw series collide after identities are stripped and prefixes added."""
    settings = parse_settings(read_table(spark, input_dir, "sink_configs")).filter(
        "problem IS NULL"
    )
    identities = extract_source_identities(read_table(spark, input_dir, "observations"))
    source_lookup = LookupTable(
        settings.join(identities, "source").select(
            "source", "prefix", "removed", "tags"
        ),
        ["source"],
    )
    series = attach_tags(
        with_wire_names(source_lookup.attach(_read_distinct_series(spark, input_dir)))
    )
    metric = naming.qualify_name(
        F.col("base"), F.expr("if(kind = 'gauge', 'value', 'count')")
    )
    return (
        series.groupBy("endpoint", metric.alias("metric"), "tags", "source")
        .count()
        .groupBy("endpoint", "metric", "tags")
        .agg(
            F.expr("sum(count) AS n_series"),
            F.expr("count(*) AS n_sources"),
            F.expr("max(count) > 1 AS within_source"),
        )
        .filter("n_series > 1")
    )


def filter_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each series with the first filter rule matching its raw name and kind, and whether it is kept."""
    series = get_filterable_series(read_table(spark, input_dir, "observations"))
    decisions = apply_rules(series, read_table(spark, input_dir, "filter_rules"))
    return decisions.select(*SERIES_KEYS, "rule_id", "kept", "n_updates")


def audit_rule_book(
    spark: SparkSession, input_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Audit the filter rules to find those that match no series or are shadowed by earlier rules.

    Rules are read from `filter_rules` in `input_dir`, or from a Parquet table of any size with the same
    schema at `rules_path`. Each rule is returned with the counts and verdict from `audit_rules`.
    """
    if rules_path is None:
        rules = read_table(spark, input_dir, "filter_rules")
    else:
        rules = spark.read.schema(SCHEMAS["filter_rules"]).parquet(rules_path)
    return audit_rules(
        get_filterable_series(read_table(spark, input_dir, "observations")), rules
    )


def get_filterable_series(observations: DataFrame) -> DataFrame:
    """Return every series of a known kind with its `n_updates`, including invalid updates."""
    return count_series_updates(observations.filter(F.col("kind").isin(*KINDS)))


def metric_tree_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up series, updates and points per tick at each level of the name hierarchy, to help choose filter rules."""
    observations = read_table(spark, input_dir, "observations")
    return (
        with_identity(
            count_series_updates(scan_observations(observations)), observations
        )
        .withColumn("n_points", F.size(_statistics_for_kind()))
        .selectExpr(
            "*", "explode(sequence(1, size(split(short_name, '[.]')))) AS depth"
        )
        .groupBy(F.expr("substring_index(short_name, '.', depth) AS path"), "depth")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("count(DISTINCT source) AS n_sources"),
            F.expr("sum(n_updates) AS n_updates"),
            F.expr("sum(n_points) AS points_per_tick"),
        )
    )


def _read_distinct_names(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        read_table(spark, input_dir, "observations").select("source", "name").distinct()
    )


def _read_distinct_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        scan_observations(read_table(spark, input_dir, "observations"))
        .select(*SERIES_KEYS)
        .distinct()
    )


def _with_sink_names(spark: SparkSession, input_dir: str, df: DataFrame) -> DataFrame:
    identities = extract_source_identities(read_table(spark, input_dir, "observations"))
    source_metadata = identities.join(
        read_table(spark, input_dir, "sink_configs"), "source", "left"
    )
    return with_wire_names(
        LookupTable(
            source_metadata.select("source", "removed", "prefix"), ["source"]
        ).attach(df)
    )


def _statistics_for_kind() -> Column:
    entries = (
        F.lit(item)
        for kind, statistics in STATISTICS_BY_KIND.items()
        for item in (kind, list(statistics))
    )
    return F.create_map(*entries)[F.col("kind")]
