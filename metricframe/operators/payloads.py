"""Encode and decode request bodies (JSON arrays of seven-field points) inside the JVM."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from metricframe.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from metricframe.functions.json_text import (
    may_exceed_parser_limit,
    follows_json_grammar,
    hash_sentinel,
    sealed,
)
from metricframe.operators import oversized_bodies
from metricframe.operators.ordered import OrderedGroups, group_size, count_before
from metricframe.operators.points import POINT_DEFAULTS
from metricframe.operators.reporter import (
    NAMED_POINT_COLUMNS,
    STATISTICS_BY_KIND,
    Reported,
    with_report_timestamp,
)
from metricframe.operators.skew import estimate_num_tasks
from metricframe.options import DEFAULT_BATCH_SIZE
from metricframe.session import session_settings
from metricframe.sources.scratch import materialize

# Pickle the module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(oversized_bodies)

REPORT_KEYS = ("source", "timestamp")
_REQUEST_KEYS = (*REPORT_KEYS, "report_us", "host", "url")

# Partition key that co-locates a source's reports per quarter hour. They are similar, so they compress well together.
QUARTER_HOUR_SQL = (
    f"report_us div {15 * SECONDS_PER_MINUTE * MICROS_PER_SECOND} AS _quarter"
)

# JSON allows duplicate keys in an object. Spark reads this setting when it resolves the expression.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Column name -> (JSON key, SQL type) for every point field except the value.
WIRE_FIELDS = {
    "endpoint": ("endpoint", "string"),
    "metric": ("metric", "string"),
    "timestamp": ("timestamp", "bigint"),
    "step": ("step", "int"),
    "counter_type": ("counterType", "string"),
    "tags": ("tags", "string"),
}


def chunk_points(
    points_df: DataFrame,
    order_by: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    report_keys: Sequence[str] = REPORT_KEYS,
) -> DataFrame:
    """Batch each report's distinct points into requests by `order_by`, adding `chunk`, `slot` and `n_chunks`."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    ranked_groups = OrderedGroups.of(points_df, report_keys, order_by).fold(
        _number=count_before(), _size=group_size()
    )
    return ranked_groups.rows.selectExpr(
        *points_df.columns,
        f"int(_number div {batch_size}) AS chunk",
        f"int(_number % {batch_size}) AS slot",
        f"int((_size + {batch_size - 1}) div {batch_size}) AS n_chunks",
    )


def encode_payloads(
    points_df: DataFrame,
    keys: Sequence[str] = REPORT_KEYS,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Serialize each group of points into one row with `n_points` and `body`. `value_json` must be strict JSON.

    A body is one request, so it is held in a single value; the order of its points is nondeterministic.
    If reports can be very large, apply `chunk_points` first and add `chunk` to the keys.
    """
    wire_struct = F.struct(
        *(F.col(column).alias(key) for column, (key, _) in WIRE_FIELDS.items())
    )
    json_suffix = F.substr(
        F.to_json(wire_struct, {"ignoreNullFields": "false"}), F.lit(2)
    )
    point_json = F.concat(F.lit('{"value":'), "value_json", F.lit(","), json_suffix)
    return _aggregate_bodies(
        points_df.withColumns({"_text": point_json, "_n_points": F.lit(1)}),
        keys,
        aggregates,
    )


def encode_reports(reported: Reported, batch_size: int | None = None) -> DataFrame:
    """Build the requests for reported series that have `host` and `url` columns.

    Each report becomes one request, unless `batch_size` limits the points per request. Only one compact
    row per series and report is shuffled and sorted, with the task count scaled to the row count. The
    points are many times larger, so they are expanded only after each report has been grouped.
    """
    if batch_size is not None:
        points_df = materialize(
            reported.points([*NAMED_POINT_COLUMNS, "report_us", "host", "url"])
        )
        chunked_df = chunk_points(
            points_df, ["metric", "kind", "name"], batch_size, ["source", "report_us"]
        )
        return encode_payloads(chunked_df, [*_REQUEST_KEYS, "chunk"])
    return encode_reports_by_quarter_hour(reported).drop("_quarter")


def encode_reports_by_quarter_hour(reported: Reported) -> DataFrame:
    """Build one request per report, partitioned by `source` and the added `_quarter` column (`QUARTER_HOUR_SQL`)."""
    # The timestamp is derived from `report_us`, so it does not need to be shuffled.
    group_keys = [column for column in _REQUEST_KEYS if column != "timestamp"]
    series_df = reported.series(
        [*group_keys, "kind", "endpoint", "base", "step", "tags"]
    )
    series_struct = F.struct(
        *(column for column in series_df.columns if column not in group_keys)
    )
    count_cases = " ".join(
        f"WHEN '{kind}' THEN {len(STATISTICS_BY_KIND[kind])}" for kind in reported.kinds
    )
    reports_df = with_report_timestamp(
        series_df.selectExpr("*", QUARTER_HOUR_SQL)
        .repartition(
            estimate_num_tasks(series_df.sparkSession, reported.count_rows()),
            "source",
            "_quarter",
        )
        .groupBy(*group_keys, "_quarter")
        .agg(
            F.expr(f"sum(CASE kind {count_cases} END) AS n_points"),
            F.collect_list(series_struct).alias("_series"),
        )
    )
    # A series' points share a JSON prefix up to the metric's statistic suffix, so serialize that prefix once.
    metric_sql = "if(_one.base = '', '', concat(_one.base, '.')) AS metric"
    common_sql = "_one.endpoint AS endpoint, timestamp, _one.step AS step, 'GAUGE' AS counterType, _one.tags AS tags"
    prefix_sql = f"transform(array(to_json(struct({common_sql}, {metric_sql}))), _closed -> left(_closed, length(_closed) - 2))"
    json_cases = " ".join(
        f"WHEN '{kind}' THEN {_points_json_sql(kind)}" for kind in reported.kinds
    )
    points_sql = f"transform(_series, _one -> transform({prefix_sql}, _opening -> CASE _one.kind {json_cases} END)[0])"
    return reports_df.selectExpr(
        *_REQUEST_KEYS,
        "_quarter",
        "n_points",
        f"concat('[', concat_ws(',', {points_sql}), ']') AS body",
    )


def decode_payloads(payloads_df: DataFrame) -> DataFrame:
    """Explode `body` into one row per element, with its `position`, the point's fields and `value_type`.

    Keys must match exactly. A missing key yields the field's default, and a value of the wrong JSON type
    yields null. Malformed input keeps its text in `undecoded` and sets `problem`: `not_an_object` for an
    element, `not_an_array` for an entire body. An empty array yields no rows. The result is materialized.
    """
    passthrough_columns = [column for column in payloads_df.columns if column != "body"]
    fields_ddl = ", ".join(
        f"{key}: variant"
        for key in ("value", *(key for key, _ in WIRE_FIELDS.values()))
    )
    elements_df = (
        _with_elements(payloads_df)
        .selectExpr(
            "*",
            "_elements IS NULL AS _is_broken",
            "if(_elements IS NULL, body, NULL) AS _broken_body",
        )
        .selectExpr(
            *passthrough_columns,
            "_is_broken",
            "_broken_body",
            "posexplode_outer(_elements) AS (position, _element)",
        )
        .where("_is_broken OR position IS NOT NULL")
        .selectExpr("*", f"try_cast(_element AS struct<{fields_ddl}>) AS _point")
        .selectExpr("*", "left(schema_of_variant(_point.value), 3) AS _type")
    )
    decoded_df = elements_df.select(
        *passthrough_columns,
        "position",
        *(_decode_field(column).alias(column) for column in WIRE_FIELDS),
        F.expr(
            "if(_type IN ('BIG', 'DEC', 'DOU'), try_cast(_point.value AS double), NULL) AS value"
        ),
        F.expr(
            """CASE WHEN _type IN ('BIG', 'DEC', 'DOU') THEN 'number' WHEN _type = 'STR' THEN 'string'
                    WHEN _type = 'BOO' THEN 'boolean' WHEN _type = 'ARR' THEN 'array'
                    WHEN _type = 'OBJ' THEN 'object' ELSE 'null' END AS value_type"""
        ),
        F.expr(
            "CASE WHEN _is_broken THEN 'not_an_array' WHEN _point IS NULL THEN 'not_an_object' END AS problem"
        ),
        F.expr(
            "CASE WHEN _is_broken THEN _broken_body WHEN _point IS NULL THEN to_json(_element) END AS undecoded"
        ),
    )
    decoded_df, oversized_df = _decode_rejected_bodies(
        decoded_df, F.expr("if(problem = 'not_an_array', undecoded, NULL)")
    )
    if oversized_df is None:
        return decoded_df
    fallback_df = oversized_df.selectExpr(
        *passthrough_columns, "posexplode(_points) AS (position, _point)"
    )
    # Normalize each element's JSON as for any other body, unless the element itself exceeds the parser's limits.
    with session_settings(payloads_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        normalized_json = F.coalesce(
            F.to_json(F.try_parse_json("undecoded")), "undecoded"
        )
        return decoded_df.unionByName(
            fallback_df.select(*passthrough_columns, "position", "_point.*").withColumn(
                "undecoded", normalized_json
            )
        )


def extract_payload_metrics(payloads_df: DataFrame) -> DataFrame:
    """Replace `body` with a `metrics` array, skipping points without a metric name. The result is materialized."""
    variants_sql = "transform(_elements, element -> try_variant_get(element, '$.metric', 'variant'))"
    names_sql = f"CAST(filter({variants_sql}, metric -> schema_of_variant(metric) = 'STRING') AS array<string>)"
    metrics_df = _with_elements(payloads_df).selectExpr(
        "* EXCEPT (body, _elements)",
        f"{names_sql} AS metrics",
        "if(_elements IS NULL, body, NULL) AS body",
    )
    metrics_df, oversized_df = _decode_rejected_bodies(metrics_df, F.col("body"))
    if oversized_df is not None:
        metrics_df = metrics_df.unionByName(
            oversized_df.withColumn("metrics", F.array_compact("_points.metric")).drop(
                "_points"
            )
        )
    return metrics_df.drop("body")


def _aggregate_bodies(
    serialized_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    return serialized_df.groupBy(*keys).agg(
        F.expr("sum(_n_points) AS n_points"),
        F.expr("concat('[', concat_ws(',', collect_list(_text)), ']') AS body"),
        *aggregates,
    )


def _points_json_sql(kind: str) -> str:
    """Return SQL that serializes all points of the series `_one` of the given kind as comma-separated JSON."""
    value_exprs = {
        name: "_one.value_json" if kind == "gauge" else f"string(_one.{name})"
        for name in STATISTICS_BY_KIND[kind]
    }
    point_exprs = (
        f"""_opening, '{name}","value":', {value}"""
        for name, value in value_exprs.items()
    )
    return "concat(" + ", '},', ".join(point_exprs) + ", '}')"


def _with_elements(payloads_df: DataFrame) -> DataFrame:
    """Add `_elements`, the body parsed as an array of variants; null unless the body is a strict JSON array."""
    body = F.col("body")
    is_fully_parsed = "try_variant_get(_parsed, '$[1]', 'string') = _seal"
    with session_settings(payloads_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return payloads_df.withColumns(
            {"_parsed": F.try_parse_json(sealed(body)), "_seal": hash_sentinel(body)}
        ).selectExpr(
            *payloads_df.columns,
            f"if({is_fully_parsed}, try_variant_get(_parsed, '$[0]', 'array<variant>'), NULL) AS _elements",
        )


def _decode_rejected_bodies(
    df: DataFrame, rejected_body: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split off the rows with a valid body that Spark's parser rejected, and decode those bodies into `_points`."""
    could_be_valid = may_exceed_parser_limit(rejected_body) & rejected_body.rlike(
        r"\A\s*+\["
    )
    is_oversized = F.when(
        could_be_valid, follows_json_grammar(rejected_body)
    ).otherwise(False)
    df = materialize(df)
    oversized_df = materialize(df.where(is_oversized))
    if oversized_df.count() == 0:
        return df, None

    fields, defaults = WIRE_FIELDS, POINT_DEFAULTS
    fields_ddl = ", ".join(
        f"{column}: {sql_type}" for column, (_, sql_type) in fields.items()
    )
    result_type = DataType.fromDDL(
        f"array<struct<{fields_ddl}, value: double, value_type: string, problem: string, undecoded: string>>"
    )

    @F.arrow_udf(result_type)
    def decode(bodies: pa.Array) -> pa.Array:
        points = [
            oversized_bodies.decode_json_body(fields, defaults, body)
            for body in bodies.to_pylist()
        ]
        return pa.array(points, to_arrow_type(result_type))

    return df.where(~is_oversized), materialize(
        oversized_df.withColumn("_points", decode(rejected_body))
    )


def _decode_field(column: str) -> Column:
    key, sql_type = WIRE_FIELDS[column]
    json_type = "STRING" if sql_type == "string" else "BIGINT"
    typed_value = F.expr(
        f"if(schema_of_variant(_point.{key}) = '{json_type}', try_cast(_point.{key} AS {sql_type}), NULL)"
    )
    if column not in POINT_DEFAULTS:
        return typed_value
    return F.when(F.expr(f"_point.{key} IS NULL"), POINT_DEFAULTS[column]).otherwise(
        typed_value
    )
