"""Exact arithmetic on ``decimal(38,10)`` figures whose sums and products fit no decimal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 10**10
# Once the running total reaches this magnitude, less significant digits cannot change its sign.
_SATURATION_LIMIT = 100 * _BASE


def _split_digits(figure: Column) -> list[Column]:
    """Split a non-negative value into four base-10**10 digits, most significant first."""
    integer_part = F.floor(figure)
    upper_digits = F.call_function("div", integer_part, F.lit(_BASE))
    top_digit = F.call_function("div", upper_digits, F.lit(_BASE))
    digits = [
        top_digit,
        upper_digits % _BASE,
        integer_part % _BASE,
        (figure % 1) * _BASE,
    ]
    return [digit.cast("decimal(10,0)") for digit in digits]


def _sign(digits: Sequence[Column]) -> Column:
    """Return the sign of a number whose digits may be negative or sums of a few digit products."""
    total = F.lit(0)
    for digit in digits:
        total = F.greatest(
            F.least(total * _BASE + digit, F.lit(_SATURATION_LIMIT)),
            F.lit(-_SATURATION_LIMIT),
        )
        total = total.cast("decimal(13,0)")
    return F.signum(total)


def difference(a: Column, b: Column) -> Column:
    """Return the exact ``a - b`` for non-negative values. Spark would round it to nine decimals."""
    high, low = F.greatest(a, b), F.least(a, b)
    borrow = (high % 1 < low % 1).cast("int")
    integer_part = (F.floor(high) - F.floor(low) - borrow).cast("string")
    fraction_digits = ((high % 1 - low % 1 + borrow) * _BASE).cast("bigint")
    text = F.concat(
        F.when(a < b, "-").when(a >= b, ""),
        integer_part,
        F.format_string(".%010d", fraction_digits),
    )
    return text.cast("decimal(38,10)")


def sign_of_sum(*terms: tuple[int, Column]) -> Column:
    """Return the sign of a weighted sum of ``(weight, value)`` terms with small integer weights."""
    weighted_digits = [
        [weight * digit for digit in _split_digits(figure)] for weight, figure in terms
    ]
    return _sign([sum(digits) for digits in zip(*weighted_digits)])


def compare_ratios(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the sign of ``a / b - c / d`` for positive values."""
    a, b, c, d = map(_split_digits, (a, b, c, d))
    digits = [F.lit(0)] * (2 * len(a) - 1)
    for i in range(len(a)):
        for j in range(len(a)):
            digits[i + j] += a[i] * d[j] - c[i] * b[j]
    return _sign(digits)
