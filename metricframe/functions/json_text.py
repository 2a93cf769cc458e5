"""Strict JSON validation and serialization for string columns.

Values remain strings end to end, so that non-numeric gauges and integers above 2^53 reach the
receiver unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_NUMBER_TOKEN_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_TOKEN_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}{_NUMBER_TOKEN_PATTERN}{_WHITESPACE_PATTERN}\z"
)
_EMPTY_ARRAY_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser fails beyond 1,000 digits or nesting levels; its other limits are much higher.
_LOWEST_PARSER_LIMIT = 1000

# Pushdown automaton for the JSON grammar: maps the top stack symbol and next token to the symbols that replace
# the top. Stack symbols are a value (v), a key (k), a colon, and the rest of an array (a) or object (o).
# Token \x01 is a string and \x02 is any other scalar or an empty container.
_GRAMMAR_TRANSITIONS = {
    "v\x01": "",
    "v\x02": "",
    "v[": "va",
    "a,": "va",
    "a]": "",
    "v{": "k:vo",
    "o,": "k:vo",
    "o}": "",
    "k\x01": "",
    "::": "",
}


def as_json(value: Column) -> Column:
    """Serialize a value of any type as compact JSON. Null fields are kept; NaN and infinities become strings."""
    wrapped = F.to_json(
        F.array(value), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return F.substr(wrapped, F.lit(2), F.length(wrapped) - 2)


def is_json_number(text: Column) -> Column:
    """Check whether the text is a JSON number. `NaN`, `007` and `"17"` are not."""
    return text.rlike(_NUMBER_PATTERN)


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number to the nearest double. Returns null for any other text."""
    return F.when(is_json_number(text), text.try_cast("double"))


def is_empty_array(text: Column) -> Column:
    """Check whether the text is `[]`, ignoring whitespace. Never returns null."""
    return text.isNotNull() & text.rlike(_EMPTY_ARRAY_PATTERN)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any size. Never returns null."""
    elements = F.from_json(sealed(text), "array<string>", _STRICT_JSON_OPTIONS)
    is_parsed = is_json_number(text) | F.slice(elements, 2, 2).eqNullSafe(
        F.array(hash_sentinel(text))
    )
    return text.isNotNull() & (
        is_parsed | (may_exceed_parser_limit(text) & follows_json_grammar(text))
    )


def may_exceed_parser_limit(text: Column) -> Column:
    """Check whether the text is long enough that Spark's parser could reject it even if it is valid."""
    return F.octet_length(text) >= _LOWEST_PARSER_LIMIT


def follows_json_grammar(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Slower than a parser, but has no limits. Never returns null."""
    tokens = F.regexp_replace(
        F.regexp_replace(text, r"[\x01\x02]", "\x00"),
        rf'{_STRING_TOKEN_PATTERN}|(")(?s:.*+)',
        "$1\x01",
    )
    tokens = F.regexp_replace(
        tokens,
        rf"{_NUMBER_TOKEN_PATTERN}|true|false|null|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}",
        "\x02",
    )
    transitions = F.create_map(
        *(F.lit(part) for rule in _GRAMMAR_TRANSITIONS.items() for part in rule)
    )

    def consume_token(stack: Column, token: Column) -> Column:
        return F.concat(
            transitions[F.concat(F.left(stack, F.lit(1)), token)],
            F.substr(stack, F.lit(2)),
        )

    return F.aggregate(
        F.regexp_extract_all(tokens, F.lit(r"[^ \t\n\r]"), 0), F.lit("v"), consume_token
    ).eqNullSafe("")


def json_or_null(text: Column) -> Column:
    """Return the text if it is valid JSON, otherwise the JSON literal `null`."""
    return F.when(is_json(text), text).otherwise("null")


def json_type(text: Column) -> Column:
    """Return the type of the top-level value: `missing` for SQL null and `malformed` for invalid JSON."""
    return (
        F.when(text.isNull(), "missing")
        .when(is_json_number(text), "number")
        .when(is_empty_array(text), "empty_array")
        .when(~is_json(text), "malformed")
        .when(text.rlike(rf'\A{_WHITESPACE_PATTERN}"'), "string")
        .when(text.rlike(rf"\A{_WHITESPACE_PATTERN}\["), "array")
        .when(text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{"), "object")
        .when(text.rlike(rf"\A{_WHITESPACE_PATTERN}n"), "null")
        .otherwise("boolean")
    )


def sealed(text: Column) -> Column:
    """Wrap the text as `[text,sentinel]` to detect trailing content.

    Spark's JSON readers stop after the first complete value and ignore anything that follows it.
    The wrapped text parses as one value plus the sentinel only if there is no trailing content.
    """
    return F.concat(F.lit("["), text, F.lit(","), hash_sentinel(text), F.lit("]"))


def hash_sentinel(text: Column) -> Column:
    """Return the text's hash as a numeric sentinel that is unlikely to occur in the text itself."""
    return F.xxhash64(text).cast("string")
