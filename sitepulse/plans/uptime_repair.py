"""Stored uptime after rows were added in the middle of the history.

A late row changes the uptime of later rows only as long as a run of readings goes on. The
repair therefore recomputes a span of days and looks at its last reading time: where all
devices present there have the uptime that is stored, nothing later can differ, as a device
that is absent there begins anew anyway. Otherwise the span is extended, each time to twice
its length. Only days in which an uptime really changed are written."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.timefn import day_of
from sitepulse.operators.uptime import refreshed_uptime
from sitepulse.plans.loads import refresh_baselines, rewrite_uptime, stage
from sitepulse.sources.store import read_stored
from sitepulse.sources.tables import READINGS, READINGS_COLUMNS, from_epoch_us

DAY = dt.timedelta(days=1)


def changed_spans(batch: DataFrame) -> list[tuple[int, int]]:
    """First and last time (microseconds) of the rows of every run of consecutive days in
    ``batch``. One row per day reaches the driver."""
    at = F.unix_micros("datetime")
    days = batch.groupBy(day_of("datetime").alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    spans, before = [], None
    for r in sorted(days.collect(), key=lambda r: r["day"]):
        if before is not None and r["day"] - before <= DAY:
            spans[-1] = (spans[-1][0], r["last"])
        else:
            spans.append((r["first"], r["last"]))
        before = r["day"]
    return spans


def slot_before(stored: DataFrame, us: int) -> int | None:
    """The latest reading time before ``us``; recent days are searched first."""
    earlier = stored.filter(F.col("datetime") < F.timestamp_micros(F.lit(us)))
    near = earlier.filter(F.col("day") >= F.lit(from_epoch_us(us).date() - DAY))
    for rows in (near, earlier):
        found = rows.agg(F.max(F.unix_micros("datetime"))).first()[0]
        if found is not None:
            return found
    return None


def repair_uptime(spark: SparkSession, readings_path: str, spans: Sequence[tuple[int, int]], staging: str) -> None:
    """Bring stored uptime up to date after rows were added or replaced within ``spans``, which
    are in order."""
    newest = read_stored(spark, readings_path, READINGS).agg(F.max("day")).first()[0]
    waiting = list(spans)
    while waiting:
        first, last = waiting.pop(0)
        stored = read_stored(spark, readings_path, READINGS)
        before = slot_before(stored, first)
        start = from_epoch_us(first if before is None else before)
        length = 1
        while True:
            end = from_epoch_us(last).date() + length * DAY
            while waiting and from_epoch_us(waiting[0][0]).date() <= end:
                last = waiting.pop(0)[1]
                end = max(end, from_epoch_us(last).date() + DAY)
            rows = stored.filter((F.col("day") >= F.lit(start.date())) & (F.col("day") <= F.lit(end))).select(*READINGS_COLUMNS)
            work = f"{staging}/{first}-{end}"
            new = refreshed_uptime(rows, start, baseline=refresh_baselines(stored, rows, start, work))
            new = new.withColumnRenamed("uptime", "_new").join(rows.select("datetime", "du_id", "uptime"), ["datetime", "du_id"])
            changed = stage(new.filter(~F.col("_new").eqNullSafe(F.col("uptime"))).select("datetime", "du_id", F.col("_new").alias("uptime")), f"{work}/changed")
            at = F.max(F.unix_micros("datetime"))
            last_slot, last_change = rows.agg(at).first()[0], changed.agg(at).first()[0]
            if end >= newest or (last_slot > last and last_change != last_slot):
                break
            length *= 2
        if last_change is not None:
            rewrite_uptime(spark, readings_path, changed, f"{work}/write")
