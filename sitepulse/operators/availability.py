"""Availability percentages, activity counts and bands.

Each percentage is one aggregation over the in-range rows (with map-side combine)
followed by a join to the device list, so a hot device never meets a window.
M is the number of minutes between the range ends, both first truncated to the minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ordered import with_neighbours, with_running_max, with_running_sum
from sitepulse.functions.timefn import (
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    bucket_start,
    to_micros,
    trunc_hour,
    trunc_minute,
)
from sitepulse.operators.ranges import resolve_range, small, time_range

FIVE_MINUTES_US = 5 * MINUTE_US
# Threshold steps of the availability gauges (percent).
PERCENT_STEPS = [50, 80]
# Threshold steps for active-device counts.
DEVICE_COUNT_STEPS = [30, 60]


def _minutes(start: dt.datetime | None, end: dt.datetime | None) -> int:
    if start is None or end is None:
        return 0
    return (to_micros(trunc_minute(end)) - to_micros(trunc_minute(start))) // MINUTE_US


def _registered(antennas: DataFrame) -> DataFrame:
    return small(antennas.select(F.col("du_id").cast("bigint")).distinct())


def _seen(readings: DataFrame) -> DataFrame:
    return readings.select("du_id").distinct()


def uptime_pct_5min(readings: DataFrame, antennas: DataFrame, start=None, end=None):
    """Share of the range covered by five-minute bins in which a registered device
    reported a temperature: 100 * min(5 * bins, M + 1) / (M + 1)."""
    start, end = resolve_range(readings, start, end)
    m1 = _minutes(start, end) + 1 if start is not None else 1
    rows = time_range(readings, start, end).filter(F.col("temperature").isNotNull())
    bins = rows.groupBy("du_id").agg(
        F.count_distinct(bucket_start("datetime", FIVE_MINUTES_US)).alias("_bins")
    )
    n = F.coalesce(F.col("_bins") * 5, F.lit(0))
    pct = F.lit(100.0) * F.least(n, F.lit(m1)) / F.lit(float(m1))
    return _registered(antennas).join(bins, "du_id", "left").select(
        "du_id", pct.cast("double").alias("uptime_percentage")
    )


def data_taking_pct(readings: DataFrame, antennas: DataFrame, start=None, end=None):
    """Reading times with a temperature per minute of range, capped at 100 percent;
    NULL when the range is shorter than a minute."""
    start, end = resolve_range(readings, start, end)
    m = _minutes(start, end) if start is not None else 0
    rows = time_range(readings, start, end).filter(F.col("temperature").isNotNull())
    counts = rows.groupBy("du_id").agg(F.count_distinct("datetime").alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    pct = (
        F.lit(None).cast("double")
        if m == 0
        else F.lit(100.0) * F.least(n, F.lit(m)) / F.lit(float(m))
    )
    return _registered(antennas).join(counts, "du_id", "left").select(
        "du_id", pct.cast("double").alias("uptime_percentage")
    )


def uptime_pct_minute_count(readings: DataFrame, start=None, end=None):
    """Uncapped temperature readings per minute of range, for every seen device; the
    bounds are cut to the minute first."""
    start, end = resolve_range(readings, start, end)
    s = trunc_minute(start) if start is not None else None
    e = trunc_minute(end) if end is not None else None
    m1 = _minutes(start, end) + 1
    rows = time_range(readings, s, e).filter(F.col("temperature").isNotNull())
    counts = rows.groupBy("du_id").agg(F.count("*").alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return _seen(readings).join(counts, "du_id", "left").select(
        "du_id", (F.lit(100.0) * n / F.lit(float(m1))).alias("uptime_percentage")
    )


def uptime_pct_half_open(readings: DataFrame, start=None, end=None):
    """Rows per exact minute of [start, end) for every seen device; 0 for an empty range."""
    start, end = resolve_range(readings, start, end)
    total = (to_micros(end) - to_micros(start)) / MINUTE_US if start is not None else 0.0
    rows = time_range(readings, start, end, "half_open")
    counts = rows.groupBy("du_id").agg(F.count("*").alias("_n"))
    up = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    pct = F.lit(0.0) if total == 0 else F.lit(100.0) * up / F.lit(float(total))
    return _seen(readings).join(counts, "du_id", "left").select(
        "du_id",
        up.alias("up_minutes"),
        F.lit(float(total)).alias("total_minutes"),
        pct.cast("double").alias("uptime_percentage"),
    )


def band(value, steps=PERCENT_STEPS):
    """Number of steps the value reaches (>=); NULL for NULL."""
    v = F.col(value) if isinstance(value, str) else value
    count = sum((F.when(v >= F.lit(s), 1).otherwise(0) for s in steps), F.lit(0))
    return F.when(v.isNull(), F.lit(None).cast("int")).otherwise(count.cast("int"))


def threshold_bands(df: DataFrame, value: str = "uptime_percentage", steps=PERCENT_STEPS):
    """``df`` with a ``band`` column for ``value``: percentages use steps 50/80, device
    counts (``DEVICE_COUNT_STEPS``) 30/60."""
    return df.withColumn("band", band(value, steps))


def _hours(spark, start: dt.datetime, end: dt.datetime) -> DataFrame:
    lo = to_micros(trunc_hour(start))
    n = (to_micros(trunc_hour(end)) - lo) // HOUR_US + 1
    return spark.range(0, max(n, 0)).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * HOUR_US).alias("time")
    )


def active_devices_hourly(readings: DataFrame, start=None, end=None, approximate: bool = False):
    """Distinct devices with an in-range row, for every hour from trunc(start) to
    trunc(end) inclusive; empty hours give 0.

    ``approximate`` uses HyperLogLog sketches (relative standard deviation under 1%), whose
    partial aggregates have a bounded size however many devices report and which count
    small fleets all but exactly."""
    start, end = resolve_range(readings, start, end)
    if start is None:
        return readings.sparkSession.createDataFrame([], "time timestamp, count bigint")
    hours = _hours(readings.sparkSession, start, end)
    rows = time_range(readings, start, end)
    distinct = (
        F.hll_sketch_estimate(F.hll_sketch_agg("du_id", 14)) if approximate else F.count_distinct("du_id")
    )
    counts = rows.groupBy(bucket_start("datetime", HOUR_US).alias("time")).agg(
        distinct.alias("_n")
    )
    return hours.join(counts, "time", "left").select(
        "time", F.coalesce("_n", F.lit(0)).cast("bigint").alias("count")
    )


def array_live_periods(readings: DataFrame, antennas: DataFrame, percent: float = 80, gap_seconds: float = 120) -> DataFrame:
    """Longest periods in which at least ``percent`` of the registered devices ran at once,
    so that the array's data is usable: start, end, length, fewest and most devices running
    and the running time of all devices together.

    A device runs from a reading to its next one if they are at most ``gap_seconds`` apart.
    Starts and ends of running are summed per instant before they are put in order, and the
    order is cut into hours (see ``functions.ordered``), so the fleet's whole history never
    passes through one task."""
    registered = antennas.select(F.col("du_id").cast("bigint")).distinct()
    total = registered.agg(F.count("*").alias("_registered"))
    rows = readings.select("datetime", "du_id").join(small(registered), "du_id", "left_semi")
    rows = with_neighbours(rows, ["du_id"], "datetime", next_col="_next")
    runs = rows.filter(F.unix_micros("_next") - F.unix_micros("datetime") <= int(round(gap_seconds * SECOND_US)))
    ends = runs.selectExpr("stack(2, datetime, 1, _next, -1) as (at, step)")
    steps = ends.groupBy("at").agg(F.sum("step").alias("step")).filter("step != 0")
    running = with_running_sum(with_neighbours(steps, [], "at", next_col="until"), [], "at", "step", "n")

    def live(n):
        return (n >= 1) & (n * 100 >= F.col("_registered") * percent)

    # The table of the number of registered devices has one row.
    running = running.crossJoin(F.broadcast(total)).filter(live(F.col("n")))
    begins = F.when(~live(F.col("n") - F.col("step")), F.col("at"))
    periods = with_running_max(running.withColumn("_begins", begins), [], "at", "_begins", "period_start")
    length = (F.unix_micros("until") - F.unix_micros("at")) / SECOND_US
    found = periods.groupBy("period_start").agg(
        F.max("until").alias("period_end"), F.min("n").alias("min_devices"), F.max("n").alias("max_devices"), F.sum(length * F.col("n")).alias("device_seconds")
    )
    seconds = (F.unix_micros("period_end") - F.unix_micros("period_start")) / SECOND_US
    return found.select("period_start", "period_end", seconds.alias("seconds"), "min_devices", "max_devices", "device_seconds")
