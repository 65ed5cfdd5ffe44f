"""Test row-level functions on hand-computed cases. Phone numbers and invalid values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, struct

from larder.functions import values
from larder.functions.dates import hour_start, month_start, week_start
from larder.functions.documents import json_members, unpack_json
from larder.functions.phone import format_phone, register_format_phone
from larder.functions.weather import describe_weather
from tests.support import collect_rows

PHONES = {
    "+61 2 5550 1234": "+61 2 5550 1234",
    "61255501234": "+61 2 5550 1234",
    "(02) 5550-1234": "+61 2 5550 1234",
    "0491 570 156": "+61 4 9157 0156",
    "02 5550 1234 ext 9": "+61 2 5550 1234",
    "6125550123": "+61 2 5550 123",
    "+61 (0)2 5550 1234": "+61 0 2555 0123",
    "+61": "+61   ",
    **dict.fromkeys(
        ["025550123", "+1 202 555 0100", "０２５５５０１２３４", "", None], "invalid"
    ),
}
VALID_JSON = [
    '{"a": [1, null]}',
    " [] ",
    '"text"',
    "-1.5e3",
    "true",
    '{"a": 1, "a": 2}',
]
# Each case holds the type, a mapping of valid inputs to parsed values, and the invalid inputs.
CONVERSIONS = {
    "double": (
        values.DOUBLE,
        {"1": 1.0, "-2.50": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01},
        [
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            " 1",
            "1\n",
            "$5",
            "1,000",
            "NULL",
            ".",
            "１",
        ],
    ),
    "bigint": (
        values.BIGINT,
        {
            "2.5": 3,
            "-2.5": -3,
            "2.49": 2,
            "0800": 800,
            "1e2": 100,
            str(2**63 - 1): 2**63 - 1,
        }
        | {"1e0002": 100, "5e-0001": 1, "1e-999999999": 0, "0e99999999999": 0},
        [str(2**63), "1e30", "1e2147483647", "ten", "1 "],
    ),
    "two digits": (
        values.bounded_int(2),
        {"12": 12, "-99": -99, "99.4": 99},
        ["100", "99.5"],
    ),
    "three characters": (
        values.bounded_text(3),
        {"Mär": "Mär", "😀😀😀": "😀😀😀"},
        ["Sept", "Mar "],
    ),
    "boolean": (
        values.BOOLEAN,
        {"TRUE": True, "Yes": True, "1": True, "false": False, "NO": False, "0": False},
        ["on", "t", "2", " true"],
    ),
    "date": (
        values.DATE,
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024", "2024-3-5", "01/31/2024", "2024-03-05 10:00:00"],
    ),
    "timestamp": (
        values.TIMESTAMP,
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-03-05T14:05:09.25": datetime(2024, 3, 5, 14, 5, 9, 250000),
        },
        [
            "2024-03-05",
            "2024-03-05 24:00:00",
            "2024-03-05 14:05",
            "2024-03-05 14:05:09Z",
        ],
    ),
    "json": (
        values.JSON,
        {text: text for text in VALID_JSON},
        [
            "{bad",
            '{"a": 1} x',
            '{"a": 1}}',
            "1,2",
            "{'a': 1}",
            '{"a": 1,}',
            "NaN",
            "NULL",
            " ",
        ],
    ),
}


def _evaluate_expression(spark, inputs, spark_type, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"input {spark_type}")
    return dict(collect_rows(df.select("input", expression)))


@pytest.mark.parametrize("case", CONVERSIONS)
def test_conversions_accept_only_supported_formats(spark, case):
    dtype, valid_cases, invalid_inputs = CONVERSIONS[case]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
    assert (
        _evaluate_expression(spark, expected, "string", expr(dtype.read("input")))
        == expected
    )


def test_normalizes_phone_numbers(spark):
    assert (
        _evaluate_expression(spark, PHONES, "string", format_phone("input")) == PHONES
    )


def test_phone_formatter_can_be_registered_again_and_called_from_sql(spark, warehouse):
    register_format_phone(spark, warehouse.namespace("silver"))
    function_name = register_format_phone(spark, warehouse.namespace("silver"))
    assert (
        _evaluate_expression(spark, PHONES, "string", expr(f"{function_name}(input)"))
        == PHONES
    )


def test_maps_weather_codes_to_descriptions(spark):
    expected = {
        0: "clear sky",
        99: "thunderstorm with heavy hail",
        4: "unknown",
        None: "unknown",
    }
    assert (
        _evaluate_expression(spark, expected, "bigint", describe_weather("input"))
        == expected
    )


def test_date_truncation_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    period_starts = struct(
        hour_start("input"), week_start("input"), month_start("input")
    )
    assert _evaluate_expression(
        spark, [dst_gap_time], "timestamp_ntz", period_starts
    ) == {dst_gap_time: (datetime(2024, 3, 10, 2), date(2024, 3, 4), date(2024, 3, 1))}


def test_invalid_json_field_does_not_affect_other_fields(spark):
    expected = {
        '{"seats": 40.5, "food": {"spice": 2, "vegan": "true"}}': (41, "2", True),
        '{"seats": "many", "food": {"spice": "hot", "vegan": null}}': (
            None,
            "hot",
            None,
        ),
        '{"food": "none", "seats": "-2.5"}': (-3, None, None),
        **dict.fromkeys(['{"Seats": 1}', "[]", "{bad", None], (None, None, None)),
    }
    unpacked_df = unpack_json(
        spark.createDataFrame(
            [(text, text) for text in expected], "text string, document string"
        ),
        "document",
        seats=("seats", values.BIGINT),
        spice=("food.spice", values.TEXT),
        vegan=("food.vegan", values.BOOLEAN),
    )
    assert {row[0]: row[1:] for row in collect_rows(unpacked_df)} == expected


def test_json_members_uses_type_of_last_value_for_duplicate_keys(spark):
    document = (
        r'{"a": 1, "A": "1", "é": [], "b\"": {"c": 1}, "": null, "a": true, "n": -1}'
    )
    (members,) = _evaluate_expression(
        spark, [document], "string", json_members(col("input"))
    ).values()
    assert sorted(members) == [
        ("", "json_null"),
        ("A", "string"),
        ("a", "boolean"),
        ('b"', "object"),
        ("n", "number"),
        ("é", "array"),
    ]
