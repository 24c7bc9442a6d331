"""Vectorized JSON encoding for columns added to a table while its stream is running.

Spark cannot encode these columns because they are not in the stream's schema. The values match what
:func:`tablefeed.functions.json_rows.encode_row` writes once the stream is restarted.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc

_ESCAPED_CHARS = ["\\", '"', *map(chr, range(32))]
_NON_FINITE_JSON = {"nan": '"NaN"', "inf": '"Infinity"', "-inf": '"-Infinity"'}


def encode_json_objects(columns: Mapping[str, pa.Array]) -> pa.Array:
    """Encode each row as a JSON object of its non-null values, or null if all values are null."""
    members = [
        _concat(f",{json.dumps(name, ensure_ascii=False)}:", _encode_json(values))
        for name, values in columns.items()
    ]
    joined = pc.utf8_slice_codeunits(
        _concat(*(member.fill_null("") for member in members)), 1
    )
    return pc.if_else(pc.equal(joined, ""), None, _concat("{", joined, "}"))


def _encode_json(values: pa.Array) -> pa.Array:
    data_type = values.type
    if pa.types.is_dictionary(data_type):
        return _encode_json(values.dictionary_decode())
    if pa.types.is_struct(data_type):
        objects = encode_json_objects(
            {field.name: child for field, child in zip(data_type, values.flatten())}
        )
        return pc.if_else(values.is_valid(), objects.fill_null("{}"), None)
    if pa.types.is_map(data_type):
        keys = _encode_json(values.keys.cast(pa.string()))
        items = _encode_json(values.items).fill_null("null")
        return _concat("{", _join_list_entries(values, _concat(keys, ":", items)), "}")
    if pa.types.is_nested(data_type):
        lists = values.cast(pa.list_(data_type.value_type))
        return _concat(
            "[",
            _join_list_entries(lists, _encode_json(lists.values).fill_null("null")),
            "]",
        )
    if pa.types.is_floating(data_type):
        strings = values.cast(pa.string())
        for arrow_literal, json_literal in _NON_FINITE_JSON.items():
            strings = pc.if_else(
                pc.equal(strings, arrow_literal), json_literal, strings
            )
        return pc.replace_substring_regex(strings, r"^-?\d+$", r"\0.0")
    if (
        pa.types.is_integer(data_type)
        or pa.types.is_decimal(data_type)
        or pa.types.is_boolean(data_type)
    ):
        return values.cast(pa.string())
    strings = _cast_to_string(values)
    for character in _ESCAPED_CHARS:
        strings = pc.replace_substring(strings, character, json.dumps(character)[1:-1])
    return _concat('"', strings, '"')


def _cast_to_string(values: pa.Array) -> pa.Array:
    """Cast to strings, using Python for base64 and extension types (e.g. UUID), which have no Arrow kernel."""
    data_type = values.type
    if pa.types.is_timestamp(data_type):
        return values.cast(pa.timestamp("us"), safe=False).cast(pa.string())
    if (
        pa.types.is_binary(data_type)
        or pa.types.is_large_binary(data_type)
        or pa.types.is_fixed_size_binary(data_type)
    ):
        return pa.array(
            [value and base64.b64encode(value) for value in values.to_pylist()],
            pa.string(),
        )
    if isinstance(data_type, pa.BaseExtensionType):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.string(),
        )
    return values.cast(pa.string())


def _join_list_entries(lists: pa.ListArray, entries: pa.Array) -> pa.Array:
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, entries), ",")
    return pc.if_else(lists.is_valid(), joined, None)


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
