"""Fallback parser for the rare valid body that exceeds a JSON parser's digit, length or nesting limits.

This module runs on executors and imports nothing from the package.
"""

import json
import re
from collections.abc import Iterator, Mapping

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s\[\]{},:"]++')
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_INTEGER_BITS = {"int": 32, "bigint": 64}


def decode_json_body(
    fields: Mapping[str, tuple[str, str]], defaults: Mapping[str, object], body: str
) -> list[dict]:
    """Decode a valid JSON array into one dict per element. `fields` maps each column to its JSON key and SQL type."""
    records = []
    for element_text, members in _elements(body):
        if not element_text.startswith("{"):
            records.append({"problem": "not_an_object", "undecoded": element_text})
            continue
        point = {
            column: (
                _cast_token(members[key], sql_type)
                if key in members
                else defaults.get(column)
            )
            for column, (key, sql_type) in fields.items()
        }
        value = members.get("value", "null")
        value_type = _TYPE_BY_FIRST_CHARACTER.get(value[0], "number")
        records.append(
            point
            | {
                "value": float(value) if value_type == "number" else None,
                "value_type": value_type,
            }
        )
    return records


def _elements(body: str) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield each element's text and a dict of each member's first value token by key, without recursion."""
    depth, start, members = 0, None, {}
    key = prev_token = ""
    for match in _TOKEN.finditer(body):
        token = match[0]
        if depth == 1 and token in (",", "]"):
            if start is not None:
                yield body[start : match.start()].rstrip(), members
            start, members = None, {}
        elif depth == 1:
            start = match.start()
        elif depth == 2 and prev_token == ":":
            members[json.loads(key)] = token
        depth += (token in ("[", "{")) - (token in ("]", "}"))
        key, prev_token = prev_token, token


def _cast_token(token: str, sql_type: str) -> str | int | None:
    if sql_type == "string":
        return (
            json.loads(token).encode(errors="replace").decode()
            if token.startswith('"')
            else None
        )
    bound = 1 << _INTEGER_BITS[sql_type] - 1
    return (
        int(token)
        if _INTEGER.fullmatch(token) and -bound <= int(token) < bound
        else None
    )
