"""Strict conversion of strings to typed values. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept surrounding whitespace, "2024" as a date and non-ASCII digits.
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
_MANTISSA_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"{_MANTISSA_PATTERN}\z"
_SCIENTIFIC_PATTERN = rf"{_MANTISSA_PATTERN}[eE][+-]?+\d++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_PATTERN_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "date": _ISO_DATE_PATTERN,
}

_DOTTED_DATE_PATTERN = r"\A(\d\d?)\.(\d\d?)\.((?!0000)\d{4})\z"
_PADDED_NUMBER_PATTERN = (
    r"\A\p{IsWhite_Space}*+([+-]?\d++(?:\.\d++)?)\p{IsWhite_Space}*+\z"
)


def convert(text: Column, data_type: str) -> Column:
    """Parse machine-formatted integers, decimals with an optional exponent, and ISO dates."""
    if data_type == "string":
        return text
    pattern = _PATTERN_BY_TYPE.get(data_type.partition("(")[0])
    value = text.try_cast(data_type)
    if pattern != _DECIMAL_PATTERN:
        return F.when(text.rlike(pattern), value) if pattern else value
    # A decimal cast expands the exponent in full, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = F.when(magnitude == 0, F.lit(0).cast(data_type)).when(
        magnitude < 1e39, value
    )
    return F.when(text.rlike(pattern), value).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_value
    )


def dotted_date(text: Column) -> Column:
    """Parse a date in day.month.year format, such as ``5.7.2024``."""
    iso_date = F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DOTTED_DATE_PATTERN), iso_date.try_cast("date"))


def parse_comma_decimal(text: Column, data_type: str) -> Column:
    """Parse a plain number, allowing a decimal comma and surrounding whitespace."""
    normalized = F.regexp_extract(
        F.replace(text, F.lit(","), F.lit(".")), _PADDED_NUMBER_PATTERN, 1
    )
    return normalized.try_cast(data_type)
