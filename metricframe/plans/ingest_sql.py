"""DuckDB SQL equivalents of the ingestion jobs."""

from metricframe.plans import shared_sql as sql


def _json_field_sql(key: str, sql_type: str, default: str = "NULL") -> str:
    accepted_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }.get(sql_type, "'BIGINT', 'UBIGINT'")
    return f"""CASE WHEN json_type(element, '$.{key}') IS NULL THEN {default}
                    WHEN json_type(element, '$.{key}') IN ({accepted_types})
                        THEN TRY_CAST(element ->> '{key}' AS {sql_type}) END"""


SCAN_OBSERVATIONS = sql.build_query(
    sql.USABLE_CTE, "SELECT source, name, kind, ts, seq, amount, reading FROM usable"
)

INGEST_OBSERVATIONS = f"""
    SELECT source,
           CASE WHEN copy_no > 1 THEN 'repeat'
                WHEN kind IS NULL OR kind NOT IN ('gauge', 'counter', 'histogram', 'meter', 'timer') THEN 'bad_kind'
                WHEN ts IS NULL THEN 'no_ts'
                WHEN kind != 'gauge' AND amount IS NULL THEN 'no_amount'
                WHEN kind = 'gauge' AND reading IS NOT NULL AND NOT {sql.is_json("reading")} THEN 'bad_reading'
                ELSE kind END AS outcome,
           count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM observations) GROUP BY 1, 2"""

INGEST_PAYLOADS = sql.build_query(
    sql.ELEMENTS,
    f"""
    SELECT payload_id, position::INTEGER AS position, {_json_field_sql("endpoint", "VARCHAR")} AS endpoint,
           {_json_field_sql("metric", "VARCHAR")} AS metric, {_json_field_sql("timestamp", "BIGINT")} AS timestamp,
           {_json_field_sql("step", "INTEGER", "0")} AS step, {_json_field_sql("value", "DOUBLE")} AS value,
           CASE WHEN json_type(element, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(element, '$.value') = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(element, '$.value'), 'null')) END AS value_type,
           {_json_field_sql("counterType", "VARCHAR", "'GAUGE'")} AS counter_type, {_json_field_sql("tags", "VARCHAR", "''")} AS tags
    FROM elements WHERE json_type(element) = 'OBJECT'""",
)

ARRIVAL_LATENESS = sql.build_query(
    """arrivals AS (
        SELECT source, epoch_us(ts) AS us, epoch_us(received_at) AS received_us, received_us - us AS lag_us
        FROM (SELECT DISTINCT * FROM observations) WHERE ts IS NOT NULL)""",
    f"""
    SELECT source, count(*) AS n_rows, list_sort(list(lag_us))[ceil(0.5 * count(*))::BIGINT] AS median_lag_us,
           list_sort(list(lag_us))[ceil(0.99 * count(*))::BIGINT] AS p99_lag_us, max(lag_us) AS max_lag_us,
           count(*) FILTER (received_us >= ({sql.bucket("us", 60)} + 60) * 1000000) AS n_missed_tick,
           count(*) FILTER (newest_us > us) AS n_out_of_order
    FROM (SELECT *, max(us) OVER (PARTITION BY source ORDER BY received_us
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_us FROM arrivals)
    GROUP BY source""",
)
