"""Literals and small column helpers.

Validity columns are ``timestamp_ntz`` at one-second resolution: a superseded
version ends one second before its successor starts, and both ends are
inclusive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-end sentinel and the start given to first versions of an Initial load.
END_OF_TIME = "9999-12-31 00:00:00"
INITIAL_DATE = "1990-01-01 00:00:00"


def ts_text(value) -> str:
    """Render a datetime (or text) as a ``yyyy-MM-dd HH:mm:ss`` literal body."""
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal, free of session time-zone conversion."""
    return F.expr(f"TIMESTAMP_NTZ '{ts_text(value)}'")


def date_lit(value) -> Column:
    text = value.strftime("%Y-%m-%d") if isinstance(value, (_dt.date, _dt.datetime)) else str(value)
    return F.expr(f"DATE '{text[:10]}'")


def minus_one_second(col: Column) -> Column:
    return col - F.expr("INTERVAL 1 SECOND")


def to_second(col: Column) -> Column:
    """Truncate a timestamp_ntz to whole seconds."""
    return F.date_trunc("second", col).cast("timestamp_ntz")


def seconds_since_epoch(col: Column) -> Column:
    """Whole seconds since 1970-01-01 for a timestamp_ntz, with no zone shift."""
    return F.timestamp_diff("SECOND", ts_lit("1970-01-01 00:00:00"), col)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one timestamp_ntz to another, fractions included, with no zone shift."""
    gap = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap).cast("double") for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return days * 24 + hours + minutes / 60 + seconds / 3600
