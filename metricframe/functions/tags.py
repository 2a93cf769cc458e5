"""Parse tag strings of comma-separated `k=v` entries. Whitespace and case are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_entries(tags: Column) -> Column:
    """Split a tag string into its non-empty entries, preserving order."""
    return F.array_remove(F.split(F.coalesce(tags, F.lit("")), ","), "")


def parse_tags(tags: Column, bare_keys: bool = True) -> Column:
    """Parse a tag string into a map. Entries split on the first `=`, and duplicate keys keep the last value.

    An entry without `=` becomes a key with a null value, or is ignored if `bare_keys` is false.
    """
    pairs = F.transform(tag_entries(tags), _parse_tag)
    if not bare_keys:
        pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    empty_pairs = F.array().cast("array<struct<key: string, value: string>>")
    return F.map_from_entries(F.aggregate(pairs, empty_pairs, _upsert_tag))


def tag_set(tags: Column) -> Column:
    """Return the canonical tag string, with entries deduplicated and sorted."""
    return F.array_join(F.sort_array(F.array_distinct(tag_entries(tags))), ",")


def has_malformed_tags(tags: Column) -> Column:
    """Check whether any entry is missing a key or an `=`. Null and empty tag strings are valid."""
    has_malformed_entry = F.exists(
        F.split(tags, ","), lambda entry: F.instr(entry, "=") <= 1
    )
    return tags.isNotNull() & (tags != "") & has_malformed_entry


def _parse_tag(entry: Column) -> Column:
    separator_pos = F.instr(entry, "=")
    value = F.when(separator_pos > 0, F.substr(entry, separator_pos + 1))
    return F.struct(F.substring_index(entry, "=", 1).alias("key"), value.alias("value"))


def _upsert_tag(pairs: Column, pair: Column) -> Column:
    return F.array_append(
        F.filter(pairs, lambda existing: existing["key"] != pair["key"]), pair
    )
