"""Tests for dividend gaps and yield-ranked portfolios, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteyard.analytics.income import compute_gap_recoveries
from quoteyard.functions.exact import difference
from quoteyard.plans.backtest import RESULTS, backtest_dividend_portfolios
from quoteyard.schemas import DECIMAL_TYPE
from tests.support import frame, values

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
APRIL = date(2024, 4, 26)


def test_difference_preserves_decimal_precision():
    huge = "9" * 28 + ".0000000001"
    tiny = "0.0000000002"
    operands = [(huge, tiny), (tiny, "0.5"), ("3", "3")]
    records = [{"a": Decimal(a), "b": Decimal(b)} for a, b in operands]
    df = frame(f"a {DECIMAL_TYPE}, b {DECIMAL_TYPE}", [*records, {"a": Decimal(1)}])
    assert values(
        df.select(difference(F.col("a"), F.col("b")).alias("gap")), "gap"
    ) == [
        None,
        Decimal("-0.4999999998"),
        0,
        Decimal("9" * 27 + "8.9999999999"),
    ]
