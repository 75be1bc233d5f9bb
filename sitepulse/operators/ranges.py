"""Range and device selections, and the small dimension helpers built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.timefn import MINUTE_US, ts_lit, utc
from sitepulse.sources.tables import time_bounds

# Largest dimension (device list, axis table, slot list) joined by broadcast; larger
# ones fall back to a shuffle join.
BROADCAST_ROWS = 200_000
# Rows that one task groups or sorts, about.
TASK_ROWS = 500_000
# For more partitions than this, Spark first gathers and sorts the rows that a task sends.
DIRECT_PARTS = 200

BOUND_RULES = ("closed", "half_open", "from", "lookback")
LOOKBACK = dt.timedelta(minutes=15)


def resolve_range(df: DataFrame, start, end, col: str = "datetime"):
    """Fill missing range ends with the earliest and latest value of ``col``."""
    if start is None or end is None:
        lo, hi = time_bounds(df, col)
        start = lo if start is None else start
        end = hi if end is None else end
    return (utc(start) if start is not None else None, utc(end) if end is not None else None)


def time_range(df: DataFrame, start, end=None, bounds: str = "closed", col: str = "datetime"):
    """Keep rows by one of the bound rules: 'closed' start <= t <= end, 'half_open'
    start <= t < end, 'from' t >= start, 'lookback' t > start - 15 minutes."""
    if bounds not in BOUND_RULES:
        raise ValueError(f"unknown bound rule {bounds!r}; expected one of {BOUND_RULES}")
    # A missing end leaves that side open (defaults of an empty table are missing).
    t = F.col(col)
    if start is not None:
        if bounds == "lookback":
            df = df.filter(t > ts_lit(utc(start) - LOOKBACK))
        else:
            df = df.filter(t >= ts_lit(start))
    if end is not None and bounds in ("closed", "half_open"):
        df = df.filter(t <= ts_lit(end) if bounds == "closed" else t < ts_lit(end))
    return df


def readings_time_range(readings: DataFrame, start=None, end=None, bounds: str = "closed"):
    """Readings of a range; the default range is the middle half of the table's span."""
    if start is None or end is None:
        lo, hi = time_bounds(readings)
        if lo is None:
            return readings.limit(0)
        span = hi - lo
        start = lo + span * 0.25 if start is None else start
        end = lo + span * 0.75 if end is None else end
    return time_range(readings, start, end, bounds)


def device_allowlist(df: DataFrame, antennas: DataFrame, ids: Iterable[int] | None = None):
    """Rows of listed devices only; the default list is the registry.

    A literal list becomes an ``isin`` filter pushed to the scan; the registry default is a
    left-semi join against a broadcast of its ids."""
    if ids is not None:
        return df.filter(F.col("du_id").isin([int(i) for i in ids]))
    kept = df.join(small(antennas.select("du_id").distinct()), "du_id", "left_semi")
    return kept.select(*df.columns)


def select_spectra(spectra: DataFrame, start=None, end=None, at=None, devices=None):
    """Spectra of a closed range or, given ``at``, of ``at`` +/- 1 minute instead."""
    if at is not None:
        at = utc(at)
        lo, hi = at - dt.timedelta(microseconds=MINUTE_US), at + dt.timedelta(microseconds=MINUTE_US)
    else:
        lo, hi = resolve_range(spectra, start, end)
    out = spectra if lo is None else time_range(spectra, lo, hi, "closed")
    if devices is not None:
        out = out.filter(F.col("du_id").isin([int(i) for i in devices]))
    return out


def antenna_positions(antennas: DataFrame) -> DataFrame:
    """Positions of every registered device for the site map."""
    return antennas.select("longitude", "latitude", F.col("du_id").cast("bigint"))


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension whose row count is checked to be at most ``limit``;
    a larger one is returned as is and joins by shuffle."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, rows: int, *keys: str, narrow: bool = False) -> DataFrame:
    """``df`` partitioned by ``keys`` for steps that group or sort ``rows`` rows by them: the
    number of partitions follows the rows, so a task's memory stays the same as tables grow.
    Of ``narrow`` rows a task takes up to four times as many where that avoids sorting them
    before they are sent."""
    parts = rows // TASK_ROWS + 1
    if narrow and parts > DIRECT_PARTS:
        parts = max(DIRECT_PARTS, rows // (4 * TASK_ROWS) + 1)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts), *keys)


def spread_by_range(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` in ranges of ``keys`` for steps that sort and write its ``rows`` rows. The number
    of ranges follows the rows; few rows keep the session's number, which Spark lowers to fit
    them, so a small table is not cut into many files."""
    parts = rows // TASK_ROWS + 1
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(parts, *keys)


def grid(times: DataFrame, devices: DataFrame) -> DataFrame:
    """Every time x every device. The device side is broadcast when its size is checked
    to be small, else Spark runs a distributed cartesian product."""
    return times.crossJoin(small(devices))
