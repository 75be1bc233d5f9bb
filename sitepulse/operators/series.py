"""Bucketed environment series and their reshaping.

The series average a metric per device over epoch-aligned buckets whose width is
chosen from the length of the requested range. The plan aggregates first (one scan,
partial aggregation per bucket and device) and only then joins the small aggregate to
the grid of buckets x registered devices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ordered import with_neighbours
from sitepulse.functions.timefn import (
    SERIES_WIDTHS,
    SPARSE_SERIES_WIDTHS,
    bucket_start,
    round_half_away,
    to_micros,
    width_for,
)
from sitepulse.operators.ranges import grid, resolve_range, time_range


def _width_us(start: dt.datetime, end: dt.datetime, ladder) -> int:
    width = width_for(end - start, ladder)
    return int(width.total_seconds()) * 1_000_000


def metric_series(
    readings: DataFrame,
    antennas: DataFrame,
    metric: str,
    start=None,
    end=None,
) -> DataFrame:
    """Mean of ``metric`` per bucket for every registered device, rounded to 2 places.

    Grid: buckets holding an in-range row of any device x all registered devices. The
    mean covers all of the device's rows in the bucket, also those just outside the
    range, so only the bucket-aligned range is scanned."""
    start, end = resolve_range(readings, start, end)
    if start is None:
        return readings.sparkSession.createDataFrame(
            [], f"time timestamp, du_id bigint, {metric} double"
        )
    w = _width_us(start, end, SERIES_WIDTHS)
    lo_us = to_micros(start) - to_micros(start) % w
    hi_us = to_micros(end) - to_micros(end) % w + w
    t = F.col("datetime")
    scanned = readings.filter(
        (t >= F.timestamp_micros(F.lit(lo_us))) & (t < F.timestamp_micros(F.lit(hi_us)))
    )
    per_bucket = scanned.groupBy(bucket_start("datetime", w).alias("time"), "du_id").agg(
        F.avg(metric).alias("_mean")
    )
    # Buckets holding an in-range row: a one-column pass whose partial aggregation keeps
    # at most one row per bucket and task.
    in_range = time_range(readings, start, end, "closed")
    buckets = in_range.select(bucket_start("datetime", w).alias("time")).distinct()
    devices = antennas.select(F.col("du_id").cast("bigint")).distinct()
    cells = grid(buckets, devices)
    out = cells.join(per_bucket, ["time", "du_id"], "left")
    return out.select("time", "du_id", round_half_away("_mean").alias(metric))


def temperature_series(readings: DataFrame, antennas: DataFrame, start=None, end=None):
    return metric_series(readings, antennas, "temperature", start, end)


def voltage_series(readings: DataFrame, antennas: DataFrame, start=None, end=None):
    return metric_series(readings, antennas, "voltage", start, end)


def sparse_metric_series(readings: DataFrame, metric: str = "temperature", start=None, end=None):
    """Older form: in-range rows only, no grid, no rounding, its own width ladder."""
    start, end = resolve_range(readings, start, end)
    if start is None:
        return readings.sparkSession.createDataFrame(
            [], f"time timestamp, du_id bigint, {metric} double"
        )
    w = _width_us(start, end, SPARSE_SERIES_WIDTHS)
    rows = time_range(readings, start, end, "closed")
    return rows.groupBy(bucket_start("datetime", w).alias("time"), "du_id").agg(
        F.avg(metric).alias(metric)
    )


def series_summary(series: DataFrame, value: str = "temperature") -> DataFrame:
    """Per-device minimum, maximum, mean and last non-NULL value of a series."""
    v = F.col(value)
    return series.groupBy("du_id").agg(
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.max_by(v, F.when(v.isNotNull(), F.col("time"))).alias("last_value"),
    )


def series_gap_breaks(
    readings: DataFrame, value: str = "temperature", threshold_seconds: float = 120
) -> DataFrame:
    """Every point, plus a NULL break point at previous time + threshold wherever two
    consecutive points of a device are more than the threshold apart."""
    th_us = int(round(threshold_seconds * 1_000_000))
    points = readings.select(F.col("datetime").alias("time"), "du_id", F.col(value))
    with_next = with_neighbours(points, ["du_id"], "time", next_col="_next")
    gap = F.unix_micros("_next") - F.unix_micros("time")
    breaks = with_next.filter(gap > th_us).select(
        F.timestamp_micros(F.unix_micros("time") + th_us).alias("time"),
        "du_id",
        F.lit(None).cast("double").alias(value),
        F.lit(True).alias("is_break"),
    )
    return points.withColumn("is_break", F.lit(False)).unionByName(breaks)


def device_ids(antennas: DataFrame, ids: Iterable[int] | None = None) -> list[int]:
    """Pivot column list: the given ids, or the registry's (one small column)."""
    if ids is not None:
        return sorted({int(i) for i in ids})
    return sorted(int(r[0]) for r in antennas.select("du_id").distinct().collect())


def series_matrix(series: DataFrame, value: str, ids: Iterable[int]) -> DataFrame:
    """Long series turned wide: one row per time, one column per listed device."""
    ids = list(ids)
    wide = series.groupBy("time").pivot("du_id", ids).agg(F.first(value))
    return wide.select("time", *[F.col(str(i)) for i in ids])


def gauge_values(percentages: DataFrame, ids: Iterable[int], value: str = "uptime_percentage"):
    """One row, one column per listed device, holding its latest non-NULL percentage."""
    ids = list(ids)
    order = F.col("_order") if "_order" in percentages.columns else F.lit(0)
    df = percentages.withColumn("_order", order)
    wide = df.groupBy().pivot("du_id", ids).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_order")))
    )
    return wide.select(*[F.col(str(i)) for i in ids])


__all__ = [
    "metric_series",
    "temperature_series",
    "voltage_series",
    "sparse_metric_series",
    "series_summary",
    "series_gap_breaks",
    "series_matrix",
    "gauge_values",
    "device_ids",
]
