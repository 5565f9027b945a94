import json
from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions import text, times
from tests.sequential_model import Number, compact, parse_object, to_text
from tests.support import make_df

_numbers = st.from_regex(
    r"(0|-?[1-9][0-9]{0,45})(\.[0-9]{1,45})?([eE][-+]?[0-9]{1,3})?", fullmatch=True
).map(Number)
_strings = st.text('ab"\\:,[]{}0.e1 \n/é上😀', max_size=12)
_values = st.recursive(
    st.none() | st.booleans() | _numbers | _strings,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), inner),
    max_leaves=5,
)
_objects = st.lists(
    st.dictionaries(_strings, _values, max_size=4), min_size=15, max_size=15
)
_few_examples = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(function(F.col("x"))).toArrow().column(0).to_pylist()


def read_json(spark, function, payloads):
    parsed = J.with_parsed_json(
        make_df(spark, "x string", [(payload,) for payload in payloads]),
        "document",
        F.col("x"),
    )
    return [row[0] for row in parsed.select(function(F.col("document"))).collect()]


@_few_examples
@given(objects=_objects)
def test_json_objects_round_trip_exactly(spark, objects):
    expected = [
        {name: to_text(value) for name, value in members.items()} for members in objects
    ]
    assert read_json(spark, J.exact_members, map(compact, objects)) == expected


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "19.90",
        "10000000.00",
        "0.00000001",
        "9007199254740993",
        "1E+3",
        "0." + "3" * 60,
        "-" + "9" * 65,
    ]
    payloads = [
        f'{{ "top" : {number} , "deep": [ {number}\n], "words": "a: {number},"}}'
        for number in literals
    ]
    expected = [
        {"top": number, "deep": f"[{number}]", "words": f"a: {number},"}
        for number in literals
    ]
    assert read_json(spark, J.exact_members, payloads) == expected


def test_get_exact_member_preserves_values(spark):
    payload = '{"data": {"id": 7, "code": "007", "price": 100.00, "a.b": 1, "a": {"b": 2}, "": 3, "none": null}}'
    names = [*parse_object(payload)["data"], "absent"]
    result = read_json(
        spark,
        lambda doc: F.array(
            *[J.get_exact_member(doc, "data", F.lit(n)) for n in names]
        ),
        [payload],
    )
    assert result == [["7", "007", "100.00", "1", '{"b":2}', "3", None, None]]


def test_long_strings_are_preserved_alongside_format_sensitive_numbers(spark):
    long_text = 'line "one"\n' * 20_000
    assert read_json(
        spark, J.exact_members, [f'{{"a":{json.dumps(long_text)},"b":1.50}}']
    ) == [{"a": long_text, "b": "1.50"}]


def test_only_a_single_well_formed_json_object_is_accepted(spark):
    # Synthetic payloads, deliberately malformed for this test.
    valid_json = '{"a": [1, {"b": "x,\\"y"}], "c": 1.50}'
    payloads = [valid_json[:length] for length in range(len(valid_json) + 1)]
    payloads += [
        valid_json + suffix
        for suffix in (" \n", "x", "]", "}", ",1", ',"x"]', valid_json)
    ]
    payloads += [
        None,
        "null",
        "[{}]",
        '"{}"',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{1.50:2}",
        "{}",
    ]
    expected = [
        None if (parsed := parse_object(payload)) is None else len(parsed)
        for payload in payloads
    ]
    assert read_json(spark, J.member_count, payloads) == expected


def test_json_type_detection_and_integer_extraction(spark):
    values = [
        "17",
        '"17"',
        "1.0",
        "1e2",
        str(2**63),
        "-5",
        "true",
        "null",
        "[1]",
        '{"a":1}',
        '"null"',
    ]
    payloads = [f'{{"v":{value}}}' for value in values]
    expected_types = "number string number number number number boolean null array object string".split()

    def get_json_type(document):
        return J.json_type(
            J.text(document, "v"), J.get_string_members(document)["v"].isNotNull()
        )

    assert read_json(spark, get_json_type, payloads) == expected_types
    assert read_json(
        spark, lambda document: J.get_integer(document, "v"), payloads
    ) == [17, *[None] * 4, -5, *[None] * 5]


@_few_examples
@given(values=st.lists(st.binary(max_size=6), min_size=40, max_size=40))
def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark, values):
    assert evaluate(spark, text.decode_utf8, values, "binary") == [
        value.decode(errors="replace") for value in values
    ]


def test_comma_lists_are_not_trimmed(spark):
    assert evaluate(spark, text.comma_list, ["id, name,,id,", ",", None]) == [
        ["id", " name"],
        [],
        [],
    ]


def test_folder_names_are_safe_and_distinct(spark):
    names = evaluate(
        spark,
        text.folder_name,
        ["dim_user", "Dim_User", "../x", "华东", "华北", "", None, "x" * 300],
    )
    assert names[0] == "dim_user"
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 100 for name in names
    )


def test_conversions_return_null_for_invalid_input(spark):
    prices = {
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "+7": "7",
        "1e3": None,
        "1,5": None,
        "9" * 15: None,
        "1\n": None,
    }
    expected = [price and Decimal(price) for price in prices.values()]
    assert evaluate(spark, lambda x: text.to_decimal(x, 16, 2), prices) == expected
    assert evaluate(spark, text.to_long, ["+5", "007", "5.0", str(2**63), ""]) == [
        5,
        7,
        None,
        None,
        None,
    ]
    assert evaluate(spark, text.to_flag, ["true", " 0", "TRUE", "yes"]) == [
        True,
        False,
        None,
        None,
    ]
    raw_times = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
    ]
    assert evaluate(spark, text.to_utc_time, raw_times) == [
        datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        *[None] * 3,
    ]


def test_days_and_hours_are_utc_and_round_down(spark):
    timestamps = [
        datetime(2024, 3, 4, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(spark, times.utc_day, timestamps, "timestamp") == [
        date(2024, 3, 4),
        date(1969, 12, 31),
    ]
    hours = evaluate(spark, times.utc_hour, timestamps, "timestamp")
    assert hours == [
        datetime(2024, 3, 4, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(spark, times.epoch_seconds, timestamps, "timestamp") == [
        1_709_596_799,
        -1,
    ]
