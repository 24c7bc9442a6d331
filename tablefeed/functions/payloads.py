"""Strict parsing of untrusted JSON payloads from a topic.

``from_json`` is too lenient for auditing: it coerces numbers to strings, accepts single quotes
and ignores trailing content after the first value. Payloads are parsed as variants instead, which
preserve each member's JSON type, and a member is only extracted if it has the requested type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

_JSON_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

# Maps variant type name prefixes to JSON types. Any other variant type is a number.
_JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_parsed_body(records_df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the ``body`` column used by the extractors below. It is null unless the payload is a single JSON object.

    For duplicate keys the last value is used, provided that the session allows them; see
    :func:`tablefeed.session.allow_duplicate_json_keys`. Payloads with more than 1,000 nesting levels or
    a number longer than 1,000 digits exceed Spark's parser limits and are treated as invalid.
    """
    payload = F.col(payload_col)
    # The parser stops after the first value. To detect trailing content, wrap the payload in an
    # array with its own hash as a sentinel, and check that the sentinel is the second element.
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), payload, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.when(
        payload.rlike(_JSON_OBJECT_START_PATTERN), F.try_parse_json(wrapped)
    )
    is_single_object = F.try_variant_get("_parsed", "$[1]", "long") == sentinel
    # Leave the object in the wrapper array, since extracting it would re-encode the whole variant.
    body = F.when(is_single_object, F.col("_parsed"))
    return (
        with_columns_evaluated_once(records_df, _parsed=parsed)
        .withColumn("body", body)
        .drop("_parsed")
    )


def with_members(records_df: DataFrame, **members: Column) -> DataFrame:
    """Add columns extracted from the payload by the ``*_member`` functions."""
    return with_columns_evaluated_once(with_parsed_body(records_df), **members).drop(
        "body"
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark does not re-evaluate them in every filter."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type ('string', 'number', 'boolean', 'null', 'array' or 'object'), or null if missing."""
    type_name = F.schema_of_variant(value)
    cases = [
        F.when(type_name.startswith(prefix), json_type)
        for prefix, json_type in _JSON_KINDS.items()
    ]
    return F.coalesce(*cases, F.when(value.isNotNull(), "number"))


def all_members() -> Column:
    """Return the top-level members of ``body`` as a map of name to variant."""
    return F.variant_get("body", "$[0]", "map<string,variant>")


def has_member(name: str) -> Column:
    """Return whether ``body`` has this member with a value other than JSON null."""
    value = _get_member(name)
    return value.isNotNull() & ~F.is_variant_null(value)


def integer_member(name: str) -> Column:
    """Extract a member if it is a 64-bit integer literal with no quotes, fraction or exponent."""
    value = _get_member(name)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def string_member(name: str) -> Column:
    """Extract a member if it is a JSON string."""
    value = _get_member(name)
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def decimal_member(name: str, data_type: DecimalType) -> Column:
    """Extract a member if it is a JSON number that fits ``data_type`` after rounding half up."""
    value = _get_member(name)
    return F.when(json_kind(value) == "number", value.try_cast(data_type))


def time_member(name: str) -> Column:
    """Extract a member if it is a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to 6 fractional digits."""
    return F.regexp_extract(
        _get_member(name).try_cast("string"), _TIMESTAMP_PATTERN, 0
    ).try_cast("timestamp_ntz")


def typed_member(name: str, data_type: DataType) -> Column:
    """Extract a member of ``body`` as ``data_type``, or null if it is missing or has a different type."""
    if isinstance(data_type, DecimalType):
        return decimal_member(name, data_type)
    extractors = {
        LongType: integer_member,
        StringType: string_member,
        TimestampNTZType: time_member,
    }
    if type(data_type) not in extractors:
        raise TypeError(f"no strict reading is defined for {data_type.simpleString()}")
    return extractors[type(data_type)](name)


def _get_member(name: str) -> Column:
    return F.try_variant_get("body", f'$[0]["{name}"]', "variant")
