"""Map raw metric names to the metric and endpoint names sent to the receiver."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_prefix(name: Column, prefix: Column) -> Column:
    """Remove every literal occurrence of `prefix`, not just a leading one. A null prefix is a no-op."""
    return F.replace(name, F.coalesce(prefix, F.lit("")))


def qualify_name(*parts: Column) -> Column:
    """Join the parts with dots, skipping null and empty ones."""
    return F.concat_ws(".", *(F.nullif(part, F.lit("")) for part in parts))


def derive_endpoint(qualified_name: Column) -> Column:
    """Return the first dot-separated segment of a qualified name, or `value` if the name is empty."""
    return F.when(qualified_name == "", "value").otherwise(
        F.substring_index(qualified_name, ".", 1)
    )


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether `pattern` matches the whole name. `*` is the only wildcard."""
    if "*" not in pattern:
        return name == pattern
    prefix, *inner_parts, suffix = pattern.split("*")
    # Matching the leftmost occurrence of each inner part is sufficient, so atomic groups are used to
    # avoid backtracking. Cheap substring checks reject most names before the regex is evaluated.
    inner_regex = "".join(f"(?>.*?{_quote_regex(part)})" for part in inner_parts)
    prefilter = name.startswith(prefix) & name.endswith(suffix)
    if inner_parts:
        prefilter &= name.contains(max(inner_parts, key=len))
    return prefilter & name.rlike(
        rf"(?s)\A{_quote_regex(prefix)}{inner_regex}.*{_quote_regex(suffix)}\z"
    )


def matches_glob_parts(name: Column, parts: Column) -> Column:
    """Like `matches_glob`, but for a per-row pattern given as the array produced by splitting it on `*`."""
    prefix = F.element_at(parts, 1)
    suffix = F.element_at(parts, -1)
    n_parts = F.size(parts)
    middle_length = F.length(name) - F.length(prefix) - F.length(suffix)

    def consume_part(remaining: Column, part: Column) -> Column:
        return F.when(
            remaining.contains(part),
            F.substr(remaining, F.instr(remaining, part) + F.length(part)),
        )

    inner_parts = F.slice(parts, 2, F.greatest(n_parts - 2, F.lit(0)))
    middle = F.substr(name, F.length(prefix) + 1, middle_length)
    return (
        F.when(n_parts == 1, name == prefix)
        .when(
            (middle_length < 0) | ~name.startswith(prefix) | ~name.endswith(suffix),
            False,
        )
        .when(n_parts == 2, True)
        .otherwise(F.aggregate(inner_parts, middle, consume_part).isNotNull())
    )


def _quote_regex(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
