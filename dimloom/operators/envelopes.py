"""Parse raw topic messages into row changes.

A message is a Maxwell-style JSON envelope: `database`, `table`, `type`, `ts`, the row in `data`
and, for updates, the previous values in `old`. Malformed messages never raise errors, and
everything except `unpivot_fields` and `field_shapes` also supports streaming DataFrames.
"""

import re
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions.text import decode_utf8
from dimloom.workspace import repartition_if_small

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
BOOTSTRAP_INSERT = "bootstrap-insert"
CHANGE_TYPES = (INSERT, UPDATE, DELETE, BOOTSTRAP_INSERT)


def once(df: DataFrame) -> DataFrame:
    """Deduplicate messages by `seq`. Deduplication starts map-side, so select only the required columns first."""
    return df.dropDuplicates(["seq"])


def message_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `value`, used to detect duplicates at different log positions."""
    return F.unhex(F.sha2("value", 256))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Drop messages with a null `value`, and replace that column with `message_text` and `had_bad_bytes`."""
    value = F.col("value")
    decoded_columns = {
        "message_text": decode_utf8(value),
        "had_bad_bytes": ~F.is_valid_utf8(value.cast("string")),
    }
    return messages.where(value.isNotNull()).withColumns(decoded_columns).drop("value")


def prefilter_messages(messages: DataFrame, search_terms: Collection[str]) -> DataFrame:
    """Filter out, without parsing, messages that cannot contain a JSON value equal to any search term.

    A simple identifier appears either as a quoted literal or with Unicode escapes. Other terms have
    more possible JSON encodings, so passing one disables the filter.
    """
    if not all(
        re.fullmatch(r"(?!true$|false$)[A-Za-z][A-Za-z0-9_-]*", term)
        for term in search_terms
    ):
        return messages
    raw_text = F.col("value").cast("string")
    return messages.where(
        reduce(
            or_,
            [raw_text.contains(f'"{term}"') for term in search_terms]
            + [raw_text.contains("\\u")],
        )
    )


def parse_envelopes(messages: DataFrame, database: str) -> DataFrame:
    """Add the envelope fields to every message as columns, with nulls where they cannot be parsed.

    `is_object` indicates whether the message is a single JSON object, and `is_valid` whether it is a row
    change in `database` with a payload. The payload stays in `envelope` until `with_payload` is called.
    """
    envelope = F.col("envelope")
    columns = {
        "is_object": J.member_count(envelope).isNotNull(),
        "database_name": J.text(envelope, "database"),
        "source_table": J.text(envelope, "table"),
        "op": J.text(envelope, "type"),
        "commit_s": J.get_integer(envelope, "ts"),
        "field_count": J.member_count(envelope, "data"),
    }
    is_valid = (
        (columns["database_name"] == database)
        & columns["op"].isin(*CHANGE_TYPES)
        & (columns["field_count"] > 0)
    )
    parsed = J.with_parsed_json(
        repartition_if_small(messages, "seq"), "envelope", decode_utf8(F.col("value"))
    )
    return parsed.withColumns({**columns, "is_valid": is_valid.eqNullSafe(True)})


def payload(image: str = "data") -> Column:
    """Return a parsed message's `data` or `old` as a map of field name to exact text, or null if not an object."""
    return J.exact_members(F.col("envelope"), image)


def payload_field(name: Column) -> Column:
    """Extract one field, such as the primary key, from a parsed message's `data`."""
    return J.get_exact_member(F.col("envelope"), "data", name)


def with_payload(envelopes: DataFrame, image: str = "data") -> DataFrame:
    """Add the `payload` map as a column. This is more expensive than the rest of parsing, so filter first."""
    return J.evaluate_once(envelopes, image, payload(image))


def parse_valid_changes(
    messages: DataFrame, database: str, tables: Collection[str] | None = None
) -> DataFrame:
    """Parse a database's valid row changes, optionally filtered to `tables`. Duplicates are not removed."""
    if tables is None:
        return parse_envelopes(messages, database).where("is_valid")
    return parse_valid_changes(prefilter_messages(messages, tables), database).where(
        F.col("source_table").isin(*tables)
    )


def unpivot_fields(messages: DataFrame, database: str) -> DataFrame:
    """Return one row per deduplicated valid change and payload field; `field_no` is the zero-based field index."""
    changes = parse_valid_changes(
        once(repartition_if_small(messages.select("seq", "value"), "seq")), database
    )
    string_values = F.map_values(J.get_string_members(F.col("envelope"), "data"))
    return (
        changes.select(
            "seq",
            "source_table",
            "op",
            payload().alias("data"),
            string_values.alias("strings"),
        )
        .select("*", F.posexplode("data").alias("field_no", "field", "value"))
        .withColumn(
            "json_kind",
            J.json_type(F.col("value"), F.get("strings", "field_no").isNotNull()),
        )
        .drop("data", "strings")
    )


def field_shapes(messages: DataFrame, database: str) -> DataFrame:
    """Unpivot like `unpivot_fields`, but replace each value with its length (`chars`) to avoid shuffling values."""
    values = F.map_values("data")
    string_values = F.map_values(J.get_string_members(F.col("envelope"), "data"))
    field_metadata = {
        "field": F.map_keys("data"),
        "json_kind": F.zip_with(
            values,
            string_values,
            lambda value, string_value: J.json_type(value, string_value.isNotNull()),
        ),
        "chars": F.transform(values, lambda value: F.length(value)),
    }
    return (
        with_payload(parse_valid_changes(messages.select("seq", "value"), database))
        .select(
            "seq",
            "source_table",
            *[column.alias(name) for name, column in field_metadata.items()],
        )
        .distinct()
        .select(
            "seq",
            "source_table",
            F.posexplode(F.arrays_zip(*field_metadata)).alias("field_no", "shape"),
        )
        .select("seq", "source_table", "field_no", "shape.*")
    )
