"""Builders for small synthetic input tables. Much of the data is intentionally malformed."""

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metricframe.sources.tables import SCHEMAS, table_path

# A UTC midnight that is also an era boundary in the moving rate calculation.
MIDNIGHT = 1_741_824_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_EDGE_CASE_JSON = [
    None,
    "",
    "[]",
    " [ ] ",
    "[[]]",
    "[null]",
    "{}",
    "null",
    "true",
    '"17"',
    '"[]"',
    '"a\\nb"',
    '{"a":1,"a":2}',
    "NaN",
    "007",
    "1.",
    "+1",
    "1,2",
    "[1] x",
    "[1,]",
    "[NaN]",
    '{"used":',
    "'a'",
    " 7 ",
    "1.5e3",
    "9007199254740993",
]
_EDGE_CASE_TAGS = [
    None,
    "",
    "a=1",
    "a=1,b=2",
    "b=2,a=1",
    "a=1,a=2",
    "a=1,a",
    "a=b=c",
    "=x,svc=",
    ",a=1,,",
    " a=1,A=2",
    "k=é",
]


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `MIDNIGHT`."""
    return datetime.fromtimestamp(MIDNIGHT, timezone.utc) + timedelta(seconds=seconds)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def write_tables(directory: Path, **rows_by_table: list[dict]) -> str:
    """Write the given rows as Parquet input tables. Unspecified tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(directory), name),
        )
    return str(directory)


_sequence = count(1)


def update(
    kind: str | None,
    seconds: float,
    value,
    name: str = "m",
    source: str = "p",
    late_s: float = 0,
) -> dict:
    """Build an `observations` row, storing `value` in `reading` for gauges and in `amount` otherwise."""
    return {
        "source": source,
        "name": name,
        "kind": kind,
        "ts": timestamp_at(seconds),
        "seq": next(_sequence),
        "reading" if kind == "gauge" else "amount": value,
        "received_at": timestamp_at(seconds + late_s),
    }


def call(action: str, seconds: float, source: str = "p") -> dict:
    """Build a `sink_calls` row."""
    return {
        "call_id": next(_sequence),
        "source": source,
        "action": action,
        "ts": timestamp_at(seconds),
    }


def point(seconds: int, value_json: str | None, late_s: float = 0, **fields) -> dict:
    """Build a `raw_points` row, with `fields` overriding the defaults."""
    return {
        "point_id": next(_sequence),
        "source": "script",
        "endpoint": "web",
        "metric": "hits",
        "timestamp": MIDNIGHT + seconds,
        "step": 60,
        "value_json": value_json,
        "counter_type": "GAUGE",
        "tags": "",
        "received_at": timestamp_at(seconds + late_s),
    } | fields


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate about 45 minutes of shuffled data around `MIDNIGHT`, covering every expected data quality issue."""
    rng = random.Random(seed)
    payloads = _generate_payloads(rng)
    log_tables = {
        "observations": _generate_observations(rng),
        "sink_calls": _generate_sink_calls(rng),
        "raw_points": _generate_raw_points(rng),
        "payloads": payloads,
        "receipts": _generate_receipts(rng, payloads),
    }
    for rows in log_tables.values():
        rows += rng.choices(rows, k=len(rows) // 20) + [rng.choice(rows)] * 30
        rng.shuffle(rows)
    config_tables = {
        "sink_configs": _generate_sink_configs(),
        "agents": _generate_agents(),
        "filter_rules": _generate_filter_rules(),
    }
    return log_tables | config_tables | {"events": _generate_events(rng)}


def _generate_events(rng: random.Random) -> list[dict]:
    """Generate two days of events with nulls, non-finite values, exact duplicates and distinct rows sharing an ID."""
    rows = [
        {
            "event_id": rng.randrange(-5, 150),
            "ts": (
                None
                if n % 17 == 0
                else timestamp_at(_random_time(rng, -90_000, 90_000))
            ),
            "user_id": n,
            "event_type": rng.choice(["click", "Click", "error", "", 'é "😀"', None]),
            "value": rng.choice(
                [None, float("nan"), float("inf"), -float("inf"), rng.random(), -n]
            ),
        }
        for n in range(200)
    ]
    return rows + rows[::9]


def _random_time(rng: random.Random, low: int = -1200, high: int = 1500) -> float:
    """Return a random offset in seconds, often on or within a microsecond of a bucket or tick boundary."""
    seconds = rng.uniform(low, high)
    bucket_width = rng.choice([None, None, 5, 60])
    return (
        round(seconds, 6)
        if bucket_width is None
        else seconds // bucket_width * bucket_width + rng.choice([0, 0, -1e-6, 1e-6])
    )


def _generate_observations(rng: random.Random) -> list[dict]:
    prefixes = [f"application-1-2.{executor}." for executor in ("driver", 1, 2, 3, 4)]
    prefixes += ["app-3-4.0.", "application_5_6.driver.", "", "application-7-8.0."]
    rows = []
    for source_index, prefix in enumerate(prefixes):

        def add_row(kind, name, value, seconds, source=f"p{source_index}"):
            rows.append(
                update(
                    kind,
                    seconds,
                    value,
                    name,
                    source,
                    rng.choice([0, 0.2, 3, 3, -2, 61, 120, 121, 900]),
                )
            )

        for _ in range(70):
            slowdown_factor = (
                40 if rng.random() < 0.05 else 5 if source_index == 4 else 1
            )
            add_row(
                "timer",
                prefix + "task.run",
                rng.randint(-1, 50) * 10**7 * slowdown_factor,
                _random_time(rng),
            )
        for _ in range(12):
            add_row(
                "histogram",
                prefix + "rows",
                rng.randint(-5, 20),
                _random_time(rng, high=400),
            )
            add_row("meter", prefix + "rows", rng.randint(0, 900), _random_time(rng))
            add_row(
                "gauge",
                prefix + '队列 "q"\\.',
                rng.choice(_EDGE_CASE_JSON),
                _random_time(rng),
            )
        for name in (
            prefix + "rows",
            prefix + prefix + "rows",
            prefix * 2,
            prefix + "a..b.",
        ):
            for _ in range(4):
                add_row(
                    "counter",
                    name,
                    rng.choice([-3, 0, 1, 8, 2**53 + 1]),
                    _random_time(rng),
                )
        for minute in range(-15, 10):
            heap_used = rng.choice([10, 89, 90, 95, 100])
            add_row("gauge", prefix + "heap.used", str(heap_used), minute * 60)
            add_row(
                "gauge",
                prefix + "heap.free",
                str(100 - heap_used + rng.random()),
                minute * 60 + 7,
            )
            if minute % 2:
                add_row(
                    "gauge",
                    prefix + "heap.max",
                    rng.choice(["100", "100", "100", "0", "n/a"]),
                    minute * 60,
                )
        for kind in (None, "Gauge", "counter ", "meter"):
            add_row(
                kind, prefix + "rows", None if kind == "meter" else 1, _random_time(rng)
            )
        rows.append(
            update("gauge", 0, "1", prefix + "heap.used", f"p{source_index}")
            | {"ts": None}
        )
    rows.append(update("summary", 1700, 1, ".hidden", "p8"))
    rows.append(update("counter", 5, 1, "application-9-9.0.a\nb", "unconfigured"))
    return rows


def _generate_sink_configs() -> list[dict]:
    configs = [
        {},
        {"host": "busy", "period": "7", "prefix": "prod.etl", "tags": "idc=lg"},
        {
            "host": "slow",
            "port": "+080",
            "period": "2",
            "unit": "Minutes",
            "prefix": ".lab.",
        },
        {"host": "Ok", "period": "45500", "unit": "milliseconds", "prefix": ""},
        {"host": "quiet", "period": "2147483647", "unit": "days"},
        {"host": "ok", "period": "3"},
        {"port": "99999999999", "period": "0", "prefix": "broken"},
        {"host": "empty", "period": "7", "unit": "MINUTES", "tags": ""},
        {"period": "30"},
        {"period": "60 "},
        {"unit": "minute"},
        {"period": "999", "unit": "MILLISECONDS"},
    ]
    return [
        {"source": f"p{source_index}"} | config
        for source_index, config in enumerate(configs)
    ]


def _generate_sink_calls(rng: random.Random) -> list[dict]:
    calls = []
    for source_index in range(11):
        start_s, report_s = _random_time(rng, high=-300), _random_time(rng)
        calls += [
            (source_index, "report", seconds)
            for seconds in (
                report_s,
                report_s,
                report_s + 0.5,
                _random_time(rng),
                -5000,
            )
        ]
        calls += [
            (source_index, "stop", start_s - 10),
            (source_index, "START", start_s - 20),
        ]
        if source_index != 8:
            calls += [
                (source_index, "start", start_s),
                (source_index, "start", start_s + 100),
            ]
        if source_index % 4 == 1:
            calls += [
                (source_index, "stop", start_s + 420),
                (source_index, "stop", start_s + 900),
            ]
    return [
        {
            "call_id": call_id,
            "source": f"p{source_index}",
            "action": action,
            "ts": timestamp_at(seconds),
        }
        for call_id, (source_index, action, seconds) in enumerate(calls)
    ]


def _generate_raw_points(rng: random.Random) -> list[dict]:
    rows = []
    for source, period, step in [
        ("s0", 60, 60),
        ("s1", 300, 5),
        ("s2", 60, None),
        ("s3", 45, 10),
    ]:
        for _ in range(150):
            fields = {
                "source": source,
                "step": step,
                "metric": rng.choice(["hits", "hits", 'é "q"']),
                "counter_type": rng.choice(["GAUGE", "COUNTER"]),
                "tags": rng.choice(["a=1", rng.choice(_EDGE_CASE_TAGS)]),
            }
            if rng.random() < 0.3:
                invalid_fields = [("timestamp", 0)] * 4 + [
                    ("timestamp", MIDNIGHT * 1000)
                ]
                invalid_fields += [("counter_type", "gauge"), ("step", -1)]
                invalid_fields += [
                    (column, None)
                    for column in ("endpoint", "metric", "timestamp", "counter_type")
                ]
                fields.update([rng.choice([*invalid_fields, ("endpoint", "")])])
            value = (
                rng.choice(_EDGE_CASE_JSON)
                if rng.random() < 0.2
                else str(rng.randint(0, 400) / 4)
            )
            rows.append(
                point(
                    rng.randint(-12, 12) * period,
                    value,
                    rng.choice([0, 5, 2000]),
                    **fields,
                )
            )
    return rows


def _generate_payloads(rng: random.Random) -> list[dict]:
    valid_point = {
        "endpoint": "e",
        "metric": "a",
        "timestamp": MIDNIGHT,
        "step": 60,
        "value": 1.5,
        "counterType": "GAUGE",
        "tags": "",
    }
    elements = [
        valid_point,
        valid_point | {"metric": 'é "q"'},
        {},
        {"Metric": "a", "extra": [1]},
        7,
        None,
        [valid_point],
        json.dumps(valid_point),
    ]
    elements += [
        valid_point | {key: value}
        for key in valid_point
        for value in (None, "60", 0.5, 60.0, 2**31, 2**63, True, [], {})
    ]
    malformed_bodies = [
        None,
        "",
        "[]",
        json.dumps(valid_point),
        json.dumps([valid_point])[:-9],
        json.dumps([valid_point]) + " x",
        "[NaN]",
    ]
    bodies = malformed_bodies + [
        json.dumps(rng.sample(elements, 6), indent=rng.choice([None, 1]))
        for _ in range(60)
    ]
    hosts = ["ok", "ok", "busy", "busy", "slow", "quiet", "empty", "edge", "Ok"]
    return [
        {
            "payload_id": payload_id,
            "source": "spool",
            "host": rng.choice(hosts),
            "timestamp": MIDNIGHT + rng.randint(-20, 20) * 60,
            "chunk": payload_id % 2,
            "body": body,
        }
        for payload_id, body in enumerate(bodies)
    ]


def _generate_receipts(rng: random.Random, payloads: list[dict]) -> list[dict]:
    purged_payload = {"payload_id": 999, "host": "gone", "timestamp": MIDNIGHT}
    attempted_payloads = (
        rng.choices([*payloads, purged_payload], k=110) + [payloads[-1]] * 40
    )
    return [
        {
            "receipt_id": receipt_id,
            "payload_id": payload["payload_id"],
            "host": payload["host"],
            "sent_at": timestamp_at(
                payload["timestamp"]
                - MIDNIGHT
                + rng.choice([-1e-6, 0, 1.5, 30, 60, 60.000001, 400])
            ),
            "elapsed_ms": rng.choice([None, rng.randint(1, 5000), 20]),
            "status": rng.choice(
                [503, 503, None, 200]
                if payload["host"] == "busy"
                else [200, 200, 200, 204]
            ),
            "response": rng.choice([None, "text"]),
        }
        for receipt_id, payload in enumerate(attempted_payloads)
    ]


def _generate_agents() -> list[dict]:
    agents = [
        ("127.0.0.1", None, 200, "accepted", 20),
        ("ok", "amber", 200, "accepted", None),
        ("busy", "amber", 503, "队列已满", 30),
        ("edge", "birch", 200, "accepted", 5000),
        ("slow", "birch", 200, "accepted", 5001),
        ("empty", None, 204, "", 3),
        ("quiet", "birch", None, None, None),
    ]
    return [
        dict(zip(("host", "zone", "probe_status", "probe_response", "probe_ms"), agent))
        for agent in agents
    ]


def _generate_filter_rules() -> list[dict]:
    rules = [
        (50, None, "*heap.*", False),
        (10, "gauge", "*.driver.*.used", True),
        (20, "Gauge", "*", False),
        (30, None, None, False),
        (40, None, "%", False),
        (60, "counter", "", False),
        (70, None, "application_*rows", False),
        (80, "timer", "app-*.task.ru?", False),
        (90, None, '*.3.*"q"\\.', False),
    ]
    return [dict(zip(("rule_id", "kind", "pattern", "keep"), rule)) for rule in rules]
