"""Time expressions used across the operators.

All arithmetic is done on microseconds since the epoch, so results do not depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Bucket widths of the environment series, chosen from the length of the range.
# Each entry is (largest range length, inclusive, bucket width).
SERIES_WIDTHS = [
    (dt.timedelta(hours=48), dt.timedelta(minutes=1)),
    (dt.timedelta(days=4), dt.timedelta(minutes=5)),
    (dt.timedelta(days=8), dt.timedelta(minutes=10)),
    (dt.timedelta(days=15), dt.timedelta(minutes=30)),
]
# The finer ladder of the sparse (in-range rows only) series.
SPARSE_SERIES_WIDTHS = [
    (dt.timedelta(hours=6), dt.timedelta(minutes=1)),
    (dt.timedelta(hours=24), dt.timedelta(minutes=5)),
    (dt.timedelta(days=7), dt.timedelta(minutes=10)),
    (dt.timedelta(days=15), dt.timedelta(minutes=30)),
]
LONGEST_WIDTH = dt.timedelta(hours=1)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(c))


def from_micros(c: str | Column) -> Column:
    return F.timestamp_micros(col_of(c))


def bucket_start(c: str | Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket holding the timestamp (UTC)."""
    us = micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def day_of(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(DAY_US)).cast("int"))


def day_index(c: str | Column) -> Column:
    """Whole UTC days since the epoch, as a bigint."""
    return F.floor(micros(c) / F.lit(DAY_US))


def seconds_between(later: str | Column, earlier: str | Column, scale: int = 6) -> Column:
    """Exact difference in seconds as decimal(20, scale)."""
    diff = (micros(later) - micros(earlier)).cast("decimal(20,0)")
    return (diff / F.lit(SECOND_US)).cast(f"decimal(20,{scale})")


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in seconds as a bigint, rounded towards zero."""
    return ((micros(later) - micros(earlier)) / F.lit(SECOND_US)).cast("bigint")


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round a double for display: first to 15 significant digits (dropping binary
    noise such as 1.0049999999999997), then to ``places`` decimals with halves away
    from zero.

    ``format_string('%.15g')`` gives the 15-digit text; ``try_cast`` keeps NULL
    (which formats as 'null') NULL; rounding a decimal is half-up in Spark.
    """
    x = col_of(c)
    text = F.format_string("%.15g", x)
    exact = text.try_cast("decimal(38,18)")
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.round(exact, places).cast("double"))


def width_for(length: dt.timedelta, ladder=SERIES_WIDTHS) -> dt.timedelta:
    """Bucket width for a range of the given length; limits are inclusive."""
    for limit, width in ladder:
        if length <= limit:
            return width
    return LONGEST_WIDTH


def to_micros(value: dt.datetime) -> int:
    """Microseconds since the epoch of a Python datetime; naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * SECOND_US + delta.microseconds


def utc(value: dt.datetime) -> dt.datetime:
    """The same instant as a UTC-aware datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """Timestamp literal built from epoch microseconds, so no zone conversion happens."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def trunc_minute(value: dt.datetime) -> dt.datetime:
    value = utc(value)
    return value.replace(second=0, microsecond=0)


def trunc_hour(value: dt.datetime) -> dt.datetime:
    value = utc(value)
    return value.replace(minute=0, second=0, microsecond=0)
