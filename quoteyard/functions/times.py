"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _to_naive_utc(moment: datetime) -> datetime:
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting a timezone-aware datetime to UTC first."""
    return F.lit(_to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def format_day_partition(moment: datetime) -> str:
    """Return the daily partition value for rows stamped with ``timestamp_literal(moment)``."""
    return _to_naive_utc(moment).date().isoformat()


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``, rounded down."""
    micros = F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))
    return floor_div(micros, 1000)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(moment))
