"""Strict, lossless JSON parsing with built-in Spark expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# A random key, so that crafted input cannot forge the end of the envelope.
_SENTINEL = uuid.uuid4().hex

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NUMBER_PATTERN = rf'(?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; null unless it is exactly one JSON value of that type.

    ``from_json`` alone ignores trailing text and returns partial results for malformed values.
    Wrapping the input in an envelope makes both cases detectable.
    """
    parsed = F.from_json(
        F.concat(
            F.lit('{"envelope":{"items":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
        ),
        f"envelope map<string,array<{data_type}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = F.try_element_at(parsed.envelope, F.lit("items"))
        has_expected_keys = F.map_keys(parsed.envelope) == F.lit(["items", _SENTINEL])
        return F.when(
            has_expected_keys & parsed.damage.isNull() & (F.size(items) == 1),
            F.get(items, 0),
        )

    return F.get(F.transform(F.array(parsed), unwrap_envelope), 0)


def _parse_lenient(prefixed: Column, data_type: DataType) -> Column:
    """Parse JSON recursively, reading each level as strings. Type mismatches become null.

    Every JSON string in the input has a ``~`` prefix to distinguish it from an array or object.
    """
    if isinstance(data_type, ArrayType):
        items = F.when(prefixed.startswith("["), F.from_json(prefixed, "array<string>"))
        return F.transform(
            items, lambda item: _parse_lenient(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        raw_fields = F.from_json(
            prefixed, ", ".join(f"`~{name}` string" for name in data_type.names)
        )
        fields = [
            _parse_lenient(raw_fields[f"~{f.name}"], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(prefixed.startswith("{"), F.struct(*fields))
    unprefixed = F.regexp_replace(prefixed, f'"~({_STRING_BODY_PATTERN})"', '"$1"')
    return F.when(prefixed.startswith("~"), F.substr(prefixed, F.lit(2))).otherwise(
        unprefixed
    )


def get_json_field(text: Column, key: Column, data_type: str) -> Column:
    """Extract ``key`` from a JSON object, with nulls for parts that do not match ``data_type``.

    The type must consist of structs, arrays and strings. A document that does not fully match it is
    reparsed level by level with the same parser, so both paths accept the same documents.
    """
    strict_value = F.try_element_at(parse_json(text, f"map<string,{data_type}>"), key)
    prefixed = F.regexp_replace(
        text, rf'\G([^"]*+)"({_STRING_BODY_PATTERN})"', '$1"~$2"'
    )
    raw_value = F.try_element_at(
        parse_json(prefixed, "map<string,string>"), F.concat(F.lit("~"), key)
    )
    schema = DataType.fromDDL(data_type)
    return F.coalesce(
        strict_value,
        F.get(F.transform(F.array(raw_value), lambda v: _parse_lenient(v, schema)), 0),
    )


def quote_numbers(text: Column) -> Column:
    """Wrap each JSON number in quotes to preserve its exact text.

    Spark's JSON readers parse some numbers as doubles, which loses precision, and normalize
    others, which hides that ``3.0`` is not an integer.
    """
    return F.regexp_replace(
        text, rf"\G({_UP_TO_NUMBER_PATTERN})({_NUMBER_PATTERN})(?!\s*+:)", '$1"$2"'
    )


def build_json_object(**columns: Column) -> Column:
    """Serialize the given columns as a JSON object, omitting null fields."""
    fields = [value.alias(name) for name, value in columns.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
