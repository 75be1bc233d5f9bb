"""The whole site in one line a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.timefn import DAY_US, SECOND_US, day_of
from sitepulse.operators.health import fleet_outages
from sitepulse.operators.intake import intake_daily_summary, raw_file_intake
from sitepulse.operators.ranges import small
from sitepulse.operators.spectra import dead_channel_report

MINUTES_A_DAY = 1440
REPORTED_OUTCOMES = ("accepted", "rejected", "unstable")


def calendar(*times: DataFrame) -> DataFrame:
    """Every UTC day from the earliest to the latest value of any one-column table of times."""
    ends = None
    for t in times:
        at = F.col(t.columns[0])
        span = t.agg(F.min(at).alias("first"), F.max(at).alias("last"))
        ends = span if ends is None else ends.unionByName(span)
    ends = ends.agg(day_of(F.min("first")).alias("first"), day_of(F.max("last")).alias("last"))
    return ends.filter(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))


def seconds_by_day(periods: DataFrame, start: str, end: str, name: str = "seconds") -> DataFrame:
    """Seconds of each UTC day that periods cover; a period over midnight counts on both days."""
    first, last = F.unix_micros(start), F.unix_micros(end)
    days = F.sequence(F.floor(first / DAY_US), F.floor(last / DAY_US))
    parts = periods.select(first.alias("_first"), last.alias("_last"), F.explode(days).alias("_day"))
    midnight = F.col("_day") * DAY_US
    inside = F.least(F.col("_last"), midnight + DAY_US) - F.greatest(F.col("_first"), midnight)
    day = F.date_from_unix_date(F.col("_day").cast("int"))
    return parts.groupBy(day.alias("day")).agg((F.sum(inside) / SECOND_US).alias(name))


def site_daily_report(
    readings: DataFrame, antennas: DataFrame, spectra: DataFrame, arrivals: DataFrame, polls: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """One row per UTC day from the first to the last sign of life, days without any
    included: devices that reported, kept silent or are unknown, mean share of the day's
    minutes with a temperature, seconds without any reading of the fleet, channels dead all
    day, and files by outcome.

    Each figure is reduced to a row per day before it meets the others."""
    registry = antennas.select(F.col("du_id").cast("bigint")).distinct()
    with_temperature = F.when(F.col("temperature").isNotNull(), F.col("datetime"))
    devices = readings.groupBy("du_id", day_of("datetime").alias("day")).agg(F.count_distinct(with_temperature).alias("minutes"))
    devices = devices.join(small(registry.withColumn("known", F.lit(True))), "du_id", "left")
    taken = F.least(F.col("minutes"), F.lit(MINUTES_A_DAY)) * 100.0 / MINUTES_A_DAY
    reporting = devices.groupBy("day").agg(
        F.count("known").alias("n_reporting"), F.count(F.when(F.col("known").isNull(), 1)).alias("n_unregistered"), F.sum(F.when(F.col("known"), taken)).alias("taken")
    )
    outages = seconds_by_day(fleet_outages(readings), "outage_start", "outage_end", "outage_seconds")
    dead = dead_channel_report(spectra).filter("dead").groupBy("day").agg(F.count("*").alias("n_dead_channels"))
    files = intake_daily_summary(raw_file_intake(arrivals, polls, processed_files), arrivals)
    files = files.groupBy("day").agg(*[F.sum(F.when(F.col("status") == s, F.col("n_files"))).alias(f"n_{s}") for s in REPORTED_OUTCOMES])

    days = calendar(readings.select("datetime"), spectra.select("datetime"), arrivals.select("seen_at"))
    # One row: the number of registered devices.
    report = days.crossJoin(F.broadcast(registry.agg(F.count("*").alias("registered"))))
    for part in (reporting, outages, dead, files):
        report = report.join(part, "day", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return report.select(
        "day", count("n_reporting").alias("n_reporting"), (F.col("registered") - count("n_reporting")).alias("n_silent"),
        count("n_unregistered").alias("n_unregistered"),
        F.when(F.col("registered") > 0, F.coalesce("taken", F.lit(0.0)) / F.col("registered")).alias("taking_pct"),
        F.coalesce("outage_seconds", F.lit(0.0)).alias("outage_seconds"), count("n_dead_channels").alias("n_dead_channels"),
        *[count(f"n_{s}").alias(f"n_{s}") for s in REPORTED_OUTCOMES],
    )
