"""Uptime computations over the fleet's reading times ("slots").

A slot is a timestamp at which any device has a row. Runs are computed on the rows
that exist instead of on the slots x devices grid: a device's row continues its run
when the device's previous row sits exactly at the fleet's previous slot. Run starts
are carried forward with a running maximum, and uptime is the distance to the run
start. All ordered steps go through the day-partitioned helpers in
``sitepulse.functions.ordered``; the grid is built only where the output is a grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ordered import with_neighbours, with_running_max
from sitepulse.functions.timefn import HOUR_US, day_of, seconds_between, ts_lit, utc
from sitepulse.operators.ranges import grid, resolve_range, time_range
from sitepulse.sources.store import materialize
from sitepulse.sources.tables import READINGS_COLUMNS, from_epoch_us

# Default start of the streak function.
STREAK_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Seconds credited to a device present at the first slot of an in-range count.
FIRST_SLOT_SECONDS = 60
# A gap credited as running time must be shorter than this.
LONGEST_CREDITED_GAP_US = HOUR_US

DEC = "decimal(20,6)"


def _slots(rows: DataFrame) -> DataFrame:
    return rows.select("datetime").distinct()


def _devices(readings: DataFrame) -> DataFrame:
    return readings.select("du_id").distinct()


def presence_matrix(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Every in-range slot x every device of the whole table, flagged by whether the
    device has a row then (whatever its values)."""
    start, end = resolve_range(readings, start, end)
    rows = time_range(readings, start, end).select("datetime", "du_id")
    cells = grid(_slots(rows), _devices(readings))
    present = rows.withColumn("is_present", F.lit(True))
    return cells.join(present, ["datetime", "du_id"], "left").select(
        "datetime", "du_id", F.coalesce("is_present", F.lit(False)).alias("is_present")
    )


def uptime_series_filled(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Stored uptime on the slots x devices grid of a closed range; 0 where missing."""
    start, end = resolve_range(readings, start, end)
    rows = time_range(readings, start, end).select("datetime", "du_id", "uptime")
    cells = grid(_slots(rows), _devices(readings))
    out = cells.join(rows, ["datetime", "du_id"], "left")
    return out.select(
        F.col("datetime").alias("dt"),
        F.col("du_id").cast("string").alias("du"),
        F.coalesce("uptime", F.lit(0).cast(DEC)).cast(DEC).alias("uptime"),
    )


def uptime_baseline(readings: DataFrame, at=None) -> DataFrame:
    """As-of lookup: each device's latest non-NULL stored uptime at or before ``at``."""
    if at is None:
        _, at = resolve_range(readings, None, None)
    rows = readings.filter(F.col("uptime").isNotNull())
    if at is not None:
        rows = rows.filter(F.col("datetime") <= ts_lit(at))
    return rows.groupBy("du_id").agg(
        F.max("datetime").alias("base_time"),
        F.max_by("uptime", "datetime").alias("base_uptime"),
    )


def observation_span(readings: DataFrame, start=None, end=None) -> DataFrame:
    """First and last reading time in [start, end]; duration = last - first + 60 s."""
    start, end = resolve_range(readings, start, end)
    rows = time_range(readings, start, end) if start is not None else readings
    agg = rows.agg(F.min("datetime").alias("min_time"), F.max("datetime").alias("max_time"))
    duration = seconds_between("max_time", "min_time") + F.lit(FIRST_SLOT_SECONDS)
    return agg.select(duration.cast(DEC).alias("duration"), "min_time", "max_time")


def slot_sequence(rows: DataFrame) -> DataFrame:
    """Distinct slot times of ``rows`` with the previous slot, written once because the
    grid and the run computation both read it (one row per slot, far fewer than rows)."""
    return materialize(with_neighbours(_slots(rows), [], "datetime", prev_col="prev_slot"))


def run_uptime(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Seconds since each row's unbroken run began.

    ``rows`` holds (datetime, du_id) of present device rows, ``slots`` the output of
    ``slot_sequence``. A row continues the run when the device's previous row is at the
    fleet's previous slot; the first slot always starts a run. Adds ``run_start`` and
    ``uptime`` (decimal seconds). The rows with their break marks are written once
    before the running maximum, which reads them twice (rows and day summary)."""
    dev = with_neighbours(rows, ["du_id"], "datetime", prev_col="prev_row")
    dev = dev.join(slots, "datetime", "inner")
    breaks = F.col("prev_slot").isNull() | F.col("prev_row").isNull() | (
        F.col("prev_row") != F.col("prev_slot")
    )
    dev = materialize(dev.select("datetime", "du_id", F.when(breaks, F.col("datetime")).alias("_break_at")))
    dev = with_running_max(dev, ["du_id"], "datetime", "_break_at", "run_start")
    return dev.withColumn("uptime", seconds_between("datetime", "run_start")).drop("_break_at")


def uptime_streaks(readings: DataFrame, start=STREAK_START) -> DataFrame:
    """Seconds since each device's current run began, on the full slots x devices
    grid. Slots are strictly after start - 15 minutes; devices come from the whole
    table; absent cells are 0."""
    rows = time_range(readings, start, bounds="lookback").select("datetime", "du_id")
    slots = slot_sequence(rows)
    runs = run_uptime(rows, slots).select("datetime", "du_id", "uptime")
    cells = grid(slots.select("datetime"), _devices(readings))
    out = cells.join(runs, ["datetime", "du_id"], "left")
    return out.select(
        F.col("datetime").alias("dt"),
        F.col("du_id").alias("du"),
        F.coalesce("uptime", F.lit(0).cast(DEC)).cast(DEC).alias("uptime"),
    )


def present_streaks(readings: DataFrame, start=STREAK_START) -> DataFrame:
    """The present cells of ``uptime_streaks`` only, keyed like readings."""
    rows = time_range(readings, start, bounds="lookback").select("datetime", "du_id")
    return run_uptime(rows, slot_sequence(rows)).select("datetime", "du_id", "uptime")


def uptime_in_range(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Credited running seconds per device over a closed range and their share of the
    observed span. Present means a non-NULL temperature. The first slot earns 60 s; a
    later slot earns its gap when the device was also present at the previous slot and
    the gap is under one hour."""
    start, end = resolve_range(readings, start, end)
    in_range = time_range(readings, start, end)
    slots = slot_sequence(in_range)
    present = in_range.filter(F.col("temperature").isNotNull()).select("datetime", "du_id")
    dev = with_neighbours(present, ["du_id"], "datetime", prev_col="prev_row")
    dev = dev.join(slots, "datetime", "inner")
    gap_us = F.unix_micros("datetime") - F.unix_micros("prev_slot")
    earned = (
        F.when(F.col("prev_slot").isNull(), F.lit(FIRST_SLOT_SECONDS).cast(DEC))
        .when(
            (F.col("prev_row") == F.col("prev_slot")) & (gap_us < LONGEST_CREDITED_GAP_US),
            seconds_between("datetime", "prev_slot"),
        )
        .otherwise(F.lit(0).cast(DEC))
    )
    per_device = dev.groupBy("du_id").agg(F.sum(earned).alias("_sec"))
    # The observed span is that of the in-range slots, read from the written sequence.
    span = slots.agg(
        (seconds_between(F.max("datetime"), F.min("datetime")) + F.lit(FIRST_SLOT_SECONDS)).cast(DEC).alias("duration")
    )
    out = _devices(readings).join(per_device, "du_id", "left").crossJoin(F.broadcast(span))
    sec = F.coalesce("_sec", F.lit(0).cast(DEC)).cast(DEC)
    pct = F.when(
        F.col("duration").isNull() | (F.col("duration") == 0), F.lit(0).cast("decimal(20,2)")
    ).otherwise(F.round(sec * F.lit(100) / F.col("duration"), 2).cast("decimal(20,2)"))
    return out.select(
        F.col("du_id").alias("du"), sec.alias("uptime_seconds"), pct.alias("uptime_percentage")
    )


def uptime_daily(readings: DataFrame) -> DataFrame:
    """Daily availability: per device and UTC day on which it has a reading, the running
    seconds credited with ``uptime_in_range``'s rules applied within the day (the day's
    first slot earns 60 s, a later slot its gap when the device, with a temperature, was
    also at the previous slot and the gap is under an hour), and their share of the
    day's observed span (last - first slot of the day + 60 s), to 2 decimals."""
    day = day_of("datetime")
    slots = slot_sequence(readings)
    present = readings.filter(F.col("temperature").isNotNull()).select("datetime", "du_id")
    dev = with_neighbours(present, ["du_id"], "datetime", prev_col="prev_row").join(slots, "datetime", "inner")
    first_of_day = F.col("prev_slot").isNull() | (day_of("prev_slot") != day)
    gap_us = F.unix_micros("datetime") - F.unix_micros("prev_slot")
    earned = (
        F.when(first_of_day, F.lit(FIRST_SLOT_SECONDS).cast(DEC))
        .when(
            (F.col("prev_row") == F.col("prev_slot")) & (gap_us < LONGEST_CREDITED_GAP_US),
            seconds_between("datetime", "prev_slot"),
        )
        .otherwise(F.lit(0).cast(DEC))
    )
    per_device = dev.groupBy("du_id", day.alias("day")).agg(F.sum(earned).alias("_sec"))
    spans = readings.groupBy(day.alias("day")).agg(
        (seconds_between(F.max("datetime"), F.min("datetime")) + F.lit(FIRST_SLOT_SECONDS)).alias("_span")
    )
    seen = readings.select("du_id", day.alias("day")).distinct()
    out = seen.join(per_device, ["du_id", "day"], "left").join(spans, "day", "left")
    sec = F.coalesce("_sec", F.lit(0).cast(DEC)).cast(DEC)
    pct = F.round(sec * F.lit(100) / F.col("_span"), 2).cast("decimal(20,2)")
    return out.select("du_id", "day", sec.alias("uptime_seconds"), pct.alias("uptime_percentage"))


def time_to_next_reading(readings: DataFrame) -> DataFrame:
    """Seconds from each reading to the same device's next one; 0 for its last."""
    rows = readings.select("datetime", "du_id")
    nxt = with_neighbours(rows, ["du_id"], "datetime", next_col="_next")
    secs = F.when(F.col("_next").isNull(), F.lit(0).cast(DEC)).otherwise(
        seconds_between("_next", "datetime")
    )
    return nxt.select(F.col("datetime").alias("date"), F.col("du_id").alias("du"), secs.alias("uptime_seconds"))


def default_refresh_start(readings: DataFrame):
    """Earliest time of a row whose stored uptime is NULL."""
    row = readings.filter(F.col("uptime").isNull()).agg(
        F.min(F.unix_micros("datetime")).alias("t")
    ).first()
    return from_epoch_us(row["t"])


def refreshed_uptime(
    readings: DataFrame, start, history: DataFrame | None = None, baseline: DataFrame | None = None
) -> DataFrame:
    """New uptime of every row at or after ``start`` (no look-back): runs as in
    ``run_uptime``; the run that begins at the first slot continues from the device's
    latest non-NULL uptime at or before ``start``, looked up in ``history`` (default:
    ``readings``) unless ``baseline`` (du_id, base_uptime) is given. Returns
    (datetime, du_id, uptime)."""
    start = utc(start)
    history = readings if history is None else history
    rows = time_range(readings, start, bounds="from").select("datetime", "du_id")
    slots = slot_sequence(rows)
    first_slot = slots.agg(F.min("datetime").alias("_first_slot"))
    runs = run_uptime(rows, slots)
    base = baseline if baseline is not None else uptime_baseline(history, start)
    base = base.select("du_id", "base_uptime")
    runs = runs.crossJoin(F.broadcast(first_slot)).join(base, "du_id", "left")
    carried = F.when(
        F.col("run_start") == F.col("_first_slot"), F.coalesce("base_uptime", F.lit(0).cast(DEC))
    ).otherwise(F.lit(0).cast(DEC))
    return runs.select("datetime", "du_id", (F.col("uptime") + carried).cast(DEC).alias("uptime"))


def keyed_update(target: DataFrame, updates: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key matches an update row; never inserts
    and leaves other rows untouched."""
    renamed = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(renamed, keys, "left")
    out = [
        (F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        if c in cols
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def uptime_refresh(readings: DataFrame, start=None) -> DataFrame:
    """Every readings row, with uptime recomputed where datetime >= start."""
    if start is None:
        start = default_refresh_start(readings)
    if start is None:
        return readings.select(*READINGS_COLUMNS)
    return keyed_update(readings, refreshed_uptime(readings, start), ["datetime", "du_id"], ["uptime"])
