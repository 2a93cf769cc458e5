"""Helpers for comparing Spark results with DuckDB reference results and with each other."""

import json
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# Columns whose exact text is unspecified. Reference SQL may omit them; they are validated separately.
FREE_FORM_COLUMNS = {"value_json", "body", "error"}


def run_sql(input_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference query from its companion `_sql` module, or None if there is none."""
    sql_module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), job.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same schema and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [field.type for field in actual.schema] == [
        field.type for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
            )
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not matches.all():
            row_index = int(np.argmin(matches))
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_sql(actual: pa.Table, input_dir: str, query: str) -> None:
    expected = run_sql(input_dir, query)
    extra_columns = set(actual.column_names) - set(expected.column_names)
    assert extra_columns <= FREE_FORM_COLUMNS
    assert_same_rows(actual.drop_columns(list(extra_columns)), expected)
    if "value_json" in extra_columns:
        for text, value in zip(
            actual["value_json"].to_pylist(), actual["value"].to_pylist()
        ):
            parsed = parse_strict_json(text)
            assert value == (float(parsed) if type(parsed) in (int, float) else None)
    if "body" in extra_columns:
        assert [
            len(parse_strict_json(body)) for body in actual["body"].to_pylist()
        ] == actual["n_points"].to_pylist()
    if "error" in extra_columns:
        assert actual["error"].is_valid().equals(actual["status"].is_null())


def parse_strict_json(text: str):
    """Parse JSON, rejecting the NaN and Infinity literals that Python accepts by default."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)
