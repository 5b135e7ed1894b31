import base64
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteyard.functions.conversion import parse_comma_decimal, convert, dotted_date
from quoteyard.functions.exact import compare_ratios, sign_of_sum
from quoteyard.functions.json_text import get_json_field, parse_json, quote_numbers
from quoteyard.functions.times import hour_start, timestamp_literal, millis_between
from tests.support import frame, values


def assert_maps(column_fn, cases: dict, input_type: str = "string"):
    df = frame(f"given {input_type}", [{"given": value} for value in cases])
    assert dict(values(df.withColumn("result", column_fn(F.col("given"))))) == cases


def test_parse_json_accepts_only_complete_standard_json():
    valid_cases = {' {"a": 1}\n': ["a"], "{}": [], '{"a": 1, "a": 2}': ["a", "a"]}
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}}',
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid_inputs += ['{"a": ', "[]", '[{"a": 1}]', "5", "null", '""', "", None]
    invalid_inputs += [
        '{"a": 1}],"x":[{}',
        '{"a": 1}],"items":[{}',
        '{"a": 1}],"x":[]}} rest',
    ]
    assert_maps(
        lambda text: F.map_keys(parse_json(text, "map<string,string>")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_get_json_field_ignores_schema_of_other_fields():
    assert_maps(
        lambda text: get_json_field(
            text, F.lit("a.b"), "struct<data:array<array<string>>>"
        )["data"],
        {
            '{"a.b": {"data": [["x", null]]}}': [["x", None]],
            '{"note": 5, "a.b": {"data": [["x"]]}, "c": {"data": 1}}': [["x"]],
            '{"a.b": {"data": [["x"], 7, "[1]", {}, null, []]}}': [
                ["x"],
                None,
                None,
                None,
                None,
                [],
            ],
            '{"a.b": {"data": [["~\\"", true, ["y"]], 7]}, "meta": {"a": 1, "a": 2}}': [
                ['~"', "true", '["y"]'],
                None,
            ],
            '{"a.b": {"data": [["x"]]}}],"x":[1': None,
            '{"a.b": "{\\"data\\": []}"}': None,
            '{"a.b": {"data": []}}': [],
            '{"a.b": {"data": "[]"}}': None,
            '{"a.b": {"data": {}}}': None,
            '{"a.b": [{"data": []}]}': None,
            '{"a": {"b": {"data": []}}}': None,
        },
    )


def test_quote_numbers_preserves_number_formatting_and_strings():
    text = (
        r'{"a1": [-0.50, 1.5E+3, 12345678901234567.891, "7 \" 8, \\", 9, true, null]}'
    )
    df = frame("text string", [{"text": text}]).select(quote_numbers(F.col("text")))
    assert json.loads(df.first()[0]) == json.loads(text, parse_float=str, parse_int=str)


def test_quote_numbers_handles_large_documents():
    text = json.dumps(["word"] * 100_000 + ['"\\' * 100_000, 1.5])
    df = frame("text string", [{"text": text}]).select(quote_numbers(F.col("text")))
    assert df.first()[0] == text.replace("1.5", '"1.5"')


def test_quote_numbers_does_not_repair_invalid_json():
    assert_maps(
        lambda text: parse_json(quote_numbers(text), "map<string,string>").isNull(),
        dict.fromkeys(
            ['{"a": 01}', "{1: 2}", '{"a": 1.}', '{"a": -}', '{"a": 1e}', '{"a": +1}'],
            True,
        ),
    )


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            "int",
            {"+5": 5, "-007": -7},
            ["3.0", "1e2", " 5", "5\n", "2147483648", "", "٥"],
        ),
        ("bigint", {"2147483648": 2147483648}, ["9223372036854775808"]),
        (
            "decimal(38,10)",
            {
                "12345678901234567.891": Decimal("12345678901234567.891"),
                "1.2345678901234567891E+15": Decimal("1234567890123456.7891"),
                "-0.00000000005": Decimal("-0.0000000001"),
                "1e-400": 0,
            },
            ["n/a", "1e28", "NaN", "1,5", " 1", ""],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-01-01T00:00"],
        ),
    ],
)
def test_conversion_is_strict(data_type, accepted, refused):
    assert_maps(
        lambda text: convert(text, data_type), accepted | dict.fromkeys(refused)
    )


def test_dotted_date_parsing():
    invalid_inputs = [
        "31.02.2024",
        " 5.7.2024",
        "5.7.24",
        "2024-07-05",
        "005.7.2024",
        "1.1.0000",
    ]
    assert_maps(
        dotted_date, {"5.7.2024": date(2024, 7, 5)} | dict.fromkeys(invalid_inputs)
    )


def test_parse_comma_decimal_rounds_exactly():
    valid_cases = {
        "1,005": "1.01",
        "-0,125": "-0.13",
        " +33.3\n": "33.30",
        "0,0012": "0.00",
    }
    assert_maps(
        lambda text: parse_comma_decimal(text, "decimal(19,2)"),
        {text: Decimal(value) for text, value in valid_cases.items()}
        | dict.fromkeys(["-", "", "1e3", "1 234", "1,2,3", "1" * 18]),
    )


def test_time_functions_ignore_session_timezone_dst_gap():
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    assert_maps(hour_start, {dst_gap_ts: datetime(2024, 3, 10, 2)}, "timestamp_ntz")
    assert_maps(
        lambda end: millis_between(timestamp_literal(dst_gap_ts), end),
        {
            dst_gap_ts + timedelta(hours=2): 7_200_000,
            dst_gap_ts + timedelta(microseconds=1999): 1,
            dst_gap_ts - timedelta(microseconds=1): -1,
        },
        "timestamp_ntz",
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_ts = datetime(2024, 8, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    assert values(spark.range(1).select(timestamp_literal(aware_ts))) == [
        (datetime(2024, 8, 1),)
    ]


def test_convert_handles_exponents_of_any_length():
    zeros = [
        "1e-9999",
        "1e-10000",
        "-1e-2000000000",
        f"1e-{'9' * 30}",
        "0e50",
        f"0.0e{'9' * 30}",
    ]
    ones = [f"1{'0' * 10_000}e-10000", f"0.{'0' * 9_999}1e10000"]
    overflows = ["1e28", "1e10000", "1e2147483647", f"1e{'9' * 30}"]
    assert_maps(
        lambda text: convert(text, "decimal(38,10)"),
        dict.fromkeys(zeros, 0) | dict.fromkeys(ones, 1) | dict.fromkeys(overflows),
    )


def test_exact_comparisons_match_integer_arithmetic():
    rng, cases = random.Random(1), []
    for digits in list(range(1, 38)) * 6:
        a, b = (rng.randrange(1, 10**digits) for _ in range(2))
        cases.append(
            (a, b, 7 * a + rng.randint(-1, 1), rng.choice([7 * b, 1, 10**38 - 1]))
        )
    df = frame(
        ", ".join(f"{name} decimal(38,10)" for name in "abcd"),
        [
            {name: Decimal(f"{unscaled}e-10") for name, unscaled in zip("abcd", case)}
            for case in cases
        ],
    )
    a, b, c, d = map(F.col, "abcd")
    signs = df.select(
        compare_ratios(a, b, c, d), sign_of_sum((7, a), (-1, c))
    ).collect()
    assert list(map(tuple, signs)) == [
        tuple((n > 0) - (n < 0) for n in (a * d - c * b, 7 * a - c))
        for a, b, c, d in cases
    ]
