"""Tests for lossless JSON serialization of rows and strict payload parsing."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablefeed.functions import payloads
from tablefeed.functions.json_rows import decode_row
from tablefeed.operators.rows import rows_to_json
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.support import create_df, collect_sorted

# Each case is (Spark SQL type, Python value, expected JSON).
JSON_VALUE_CASES = [
    ("string", 'a"é\n\x01', '"a\\"é\\n\\u0001"'),
    ("string", '{"k": 69}', '"{\\"k\\": 69}"'),
    ("string", "", '""'),
    ("bigint", -(2**63), "-9223372036854775808"),
    ("decimal(38,10)", Decimal("9" * 28 + ".0000000001"), "9" * 28 + ".0000000001"),
    ("double", 1e7, "1.0E7"),
    ("double", float("-inf"), '"-Infinity"'),
    ("float", 0.5, "0.5"),
    ("boolean", True, "true"),
    ("binary", b"\x01\x02", '"AQI="'),
    ("binary", bytes(90), '"' + "A" * 120 + '"'),
    ("date", date(1, 1, 1), '"0001-01-01"'),
    (
        "timestamp_ntz",
        datetime(2024, 3, 10, 2, 30, 7, 179575),
        '"2024-03-10 02:30:07.179575"',
    ),
    (
        "timestamp",
        datetime(2024, 11, 3, 4, 0, 0, 1, UTC),
        '"2024-11-03 04:00:00.000001"',
    ),
    ("array<struct<a:int>>", [{"a": 1}], '[{"a":1}]'),
]


@pytest.fixture
def typed(spark):
    schema = ", ".join(
        f"c{i} {data_type}" for i, (data_type, _, _) in enumerate(JSON_VALUE_CASES)
    )
    return create_df(
        spark,
        schema,
        [[value for _, value, _ in JSON_VALUE_CASES], [None] * len(JSON_VALUE_CASES)],
    )


def test_serializes_each_type_and_omits_nulls(typed):
    members = ",".join(
        f'"c{i}":{json_text}' for i, (_, _, json_text) in enumerate(JSON_VALUE_CASES)
    )
    assert collect_sorted(rows_to_json(typed)) == [("{" + members + "}",), ("{}",)]


def test_rows_round_trip_through_json(typed):
    decoded_df = (
        rows_to_json(typed)
        .select(decode_row(F.col("value"), typed.schema).alias("row"))
        .select("row.*")
    )
    assert collect_sorted(decoded_df) == collect_sorted(typed)


def test_preserves_special_column_names(spark):
    df = create_df(spark, "`a.b` int, `c``d` int, value int", [(1, 2, 3)])
    assert collect_sorted(rows_to_json(df, "a.b")) == [
        (1, '{"a.b":1,"c`d":2,"value":3}')
    ]


def parse_strict_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_object_and_integer_parsing_matches_strict_json_parser(spark):
    # Extend the malformed payloads with more synthetic cases.
    texts = [
        *MALFORMED_PAYLOADS,
        '{"scan_id":1,"scan_id":1}',
        '{"scan_id":1,"a":"\t"}',
        '{"scan_id":1}//',
        "﻿{}",
    ]
    parsed_df = payloads.with_parsed_body(
        create_df(spark, "n int, payload string", enumerate(texts))
    )
    actual = collect_sorted(
        parsed_df.select(
            "n", F.col("body").isNotNull(), payloads.integer_member("scan_id")
        )
    )
    for (_, is_object, scan_id), text in zip(actual, texts, strict=True):
        body = parse_strict_json_object(text)
        member = (body or {}).get("scan_id")
        assert is_object == (body is not None), text
        assert scan_id == (
            member if type(member) is int and -(2**63) <= member < 2**63 else None
        ), text


def extract_member_values(spark, member_expr, texts: list[str]) -> list:
    records_df = create_df(
        spark,
        "n int, payload string",
        [(n, f'{{"m":{text}}}') for n, text in enumerate(texts)],
    )
    return [
        value
        for _, value in collect_sorted(
            payloads.with_members(records_df, found=member_expr), "n", "found"
        )
    ]


def test_decimal_member_rounds_half_up_and_rejects_overflow_and_non_numbers(spark):
    valid = {
        "1.0005": "1.001",
        "-2.5E-3": "-0.003",
        "7": "7",
        "999999.9994": "999999.999",
        "1e-400": "0",
    }
    invalid = ["999999.9995", "1e400", '"1.5"', "true", "[1]", "null"]
    actual = extract_member_values(
        spark, payloads.decimal_member("m", DecimalType(9, 3)), [*valid, *invalid]
    )
    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_time_member_requires_valid_timestamp_in_expected_format(spark):
    valid = [
        "2019-04-18 07:00:30",
        "2019-04-18 07:00:30.5",
        "2020-02-29 23:59:59.999999",
        "1582-10-10 00:00:00",
    ]
    invalid = [
        "2019-02-29 00:00:00",
        "2019-04-18 07:00:60",
        "2019-04-18 07:00:30.",
        "2019-04-18",
        "2019-04-18 07:00:30Z",
    ]
    actual = extract_member_values(
        spark,
        payloads.time_member("m"),
        [json.dumps(value) for value in [*valid, *invalid, 1555570830]],
    )
    assert actual == [*map(datetime.fromisoformat, valid), *[None] * (len(invalid) + 1)]
