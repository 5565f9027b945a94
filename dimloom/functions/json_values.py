"""Strict, lossless access to JSON whose schema is only known at runtime.

`with_parsed_json` parses a string once, and the other functions extract values from the result by a path of
member names. The *text* of a value is a string's content, a number's digits, `true`, `false` or compact
JSON; null stays null.

This module works around three quirks of Spark's variant parser: it ignores trailing content after the first value,
it normalizes some numbers (`19.90` to `19.9`, forty digits to a rounded double), and it rejects very long numbers.
Two parser limits still apply: input with over 1,000 levels of nesting, or with a value of many megabytes (Spark's
variant size limit, or a string of 20 million characters), is treated as malformed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.evaluation import evaluate_once

# Two Unicode noncharacters, which are reserved for internal use.
_SENTINEL = "\ufdd0\ufdef"

# Numbers that variant parsing would alter: over 38 digits, a trailing fractional zero, an exponent or negative zero.
_LOSSY_NUMBER_PATTERN = r"(?:-?\d(?:[\d.]{38}|\d*\.\d*0(?!\d)|[\d.]*[eE])|-0(?![\d.]))"
_OVERLONG_DIGITS = 900
_OVERLONG_NUMBER_PATTERN = rf"-?[\d.]{{{_OVERLONG_DIGITS}}}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?(?=\s*[,\]}])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_FRAGILE_NUMBER, _UP_TO_OVERLONG_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{prefix})[-\d.]++)*+)({_NUMBER_PATTERN})'
    for prefix in (_LOSSY_NUMBER_PATTERN, _OVERLONG_NUMBER_PATTERN)
)

_STRING_MAP_TYPE = "map<string,string>"


def with_parsed_json(df: DataFrame, col_name: str, source: Column) -> DataFrame:
    """Parse `source` into column `col_name`, which is null unless the input is exactly one JSON value."""
    document = F.col(col_name)
    # Replace overlong numbers with a placeholder in the tree; `exact_members` reads their digits from the source.
    has_overlong_number = (
        F.octet_length(document) > _OVERLONG_DIGITS
    ) & document.rlike(_OVERLONG_NUMBER_PATTERN)
    sanitized = F.when(
        has_overlong_number,
        F.regexp_replace(document, _UP_TO_OVERLONG_NUMBER, "$1 1e999"),
    ).otherwise(document)
    # Wrap the source in an array and append a sentinel. If the sentinel is the second element,
    # the source has no trailing content after its first value.
    tree = F.try_parse_json(F.concat(F.lit("["), sanitized, F.lit(f',"{_SENTINEL}"]')))
    is_single_value = F.try_variant_get(document["tree"], "$[1]", "string") == _SENTINEL
    for expr in (
        source,
        F.struct(document.alias("source"), tree.alias("tree")),
        F.when(is_single_value, document),
    ):
        df = evaluate_once(df, col_name, expr)
    return df


def _get_path(tree: Column, path: tuple[str, ...], target_type: str) -> Column:
    return F.try_variant_get(tree, ".".join(["$[0]", *path]), target_type)


def text(document: Column, *path: str) -> Column:
    """Extract a value as a string. Use for names, codes and other values where exact digits do not matter."""
    return _get_path(document["tree"], path, "string")


def get_integer(document: Column, *path: str) -> Column:
    """Extract a 64-bit JSON integer; null for anything else, including `1.0` and quoted digits."""
    value = _get_path(document["tree"], path, "variant")
    return F.when(
        F.schema_of_variant(value) == "BIGINT",
        _get_path(document["tree"], path, "bigint"),
    )


def member_count(document: Column, *path: str) -> Column:
    """Count the members of a JSON object; null for non-objects."""
    # Casting each member to an empty struct yields the keys without converting any values.
    return F.array_size(
        F.map_keys(_get_path(document["tree"], path, "map<string,struct<>>"))
    )


def get_members(document: Column, *path: str) -> Column:
    """Extract a JSON object as a map from member name to `text`; null for non-objects."""
    return _get_path(document["tree"], path, _STRING_MAP_TYPE)


def exact_members(document: Column, *path: str) -> Column:
    """Like `get_members`, but preserve the original representation of every number, at any depth.

    Only documents with numbers the parser would alter are reparsed, with those numbers quoted and sentinel-marked.
    """
    source = document["source"]
    quoted_json = F.regexp_replace(
        source, _UP_TO_FRAGILE_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    marked_members = _get_path(
        F.try_parse_json(F.concat(F.lit("["), quoted_json, F.lit("]"))),
        path,
        _STRING_MAP_TYPE,
    )
    restored_members = F.transform_values(
        marked_members, lambda _, value: F.regexp_replace(value, f'"?{_SENTINEL}"?', "")
    )
    return F.when(
        source.rlike(rf"[:,\[]\s*{_LOSSY_NUMBER_PATTERN}"), restored_members
    ).otherwise(get_members(document, *path))


def get_exact_member(document: Column, parent: str, name: Column) -> Column:
    """Return one entry of `exact_members`. Strings and integers with simple names are extracted directly."""
    path = F.when(name.rlike(r"\A\w+\z"), F.concat(F.lit(f"$[0].{parent}."), name))
    is_lossless = F.schema_of_variant(
        F.try_variant_get(document["tree"], path, "variant")
    ).isin("STRING", "BIGINT")
    direct_value = F.try_variant_get(document["tree"], path, "string")
    return F.when(is_lossless, direct_value).otherwise(
        exact_members(document, parent)[name]
    )


def get_string_members(document: Column, *path: str) -> Column:
    """Extract a JSON object as a map in which non-string members are null."""
    return _get_path(document["tree"], path, "map<string,binary>")


def json_type(value: Column, is_string: Column) -> Column:
    """Infer the JSON type from a value's text: string, number, boolean, object, array or null."""
    return (
        F.when(is_string, "string")
        .when(value.isNull(), "null")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )


def sorted_names(fields: Column) -> Column:
    """Return the keys of a string map in code point order."""
    return F.sort_array(F.map_keys(fields))


def sorted_values(fields: Column) -> Column:
    """Return the values of a string map in the order of `sorted_names`."""
    return F.sort_array(F.map_entries(fields))["value"]


def field_arrays(fields: Column) -> list[Column]:
    """Split a string map into the parallel array columns `field_names` and `field_values`."""
    return [
        sorted_names(fields).alias("field_names"),
        sorted_values(fields).alias("field_values"),
    ]
