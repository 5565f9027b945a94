"""Column expressions for decoding, splitting and casting strings."""

from collections.abc import Mapping
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_non_empty(value: Column) -> Column:
    """Return true unless the string is null or empty. Whitespace counts as non-empty."""
    return value.isNotNull() & (value != "")


def comma_list(value: Column) -> Column:
    """Split a comma-separated string into distinct, non-empty entries, preserving order and whitespace."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce(value, F.lit("")), ","), "")
    )


def ascii_lower(value: Column) -> Column:
    return F.translate(value, ascii_uppercase, ascii_lowercase)


def map_lookup(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a string in a small mapping; null if the key is missing."""
    return (
        F.create_map(*map(F.lit, chain(*mapping.items())))[value]
        if mapping
        else F.lit(None)
    )


def folder_name(value: Column) -> Column:
    """Convert a string to a directory name. Simple names are unchanged; others are sanitized and get a hash suffix.

    Spark's own partition directories conflate null with the empty string and fail on long names.
    """
    sanitized = F.substring(
        F.regexp_replace(ascii_lower(value), "[^a-z0-9_]+", "_"), 1, 40
    )
    return (
        F.when(value.isNull(), "-null-")
        .when(value.rlike(r"\A[a-z0-9_]{1,64}\z"), value)
        .otherwise(F.concat_ws("-", sanitized, F.md5(value)))
    )


def _trim_if_matches(value: Column, pattern: str) -> Column:
    """Return the trimmed string if it fully matches `pattern`, otherwise null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def to_decimal(value: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal number, rounding half away from zero; null on invalid input or overflow."""
    return _trim_if_matches(value, r"[-+]?(?:\d+\.?\d*|\.\d+)").try_cast(
        f"decimal({precision},{scale})"
    )


def to_long(value: Column) -> Column:
    return _trim_if_matches(value, r"[-+]?\d+").try_cast("bigint")


def to_flag(value: Column) -> Column:
    return _trim_if_matches(value, "true|false|1|0").try_cast("boolean")


def to_utc_time(value: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp regardless of the session time zone; null if invalid."""
    timestamp_str = _trim_if_matches(
        value, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d"
    )
    return F.concat(timestamp_str, F.lit("Z")).try_cast("timestamp")
