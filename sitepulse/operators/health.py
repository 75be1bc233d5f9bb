"""Fleet health reports: status, silence, gaps, outages and daily statistics.

Everything here is a grouped aggregation (partial aggregation first, so a busy device
is combined map-side) or a day-partitioned ordered pass; registry-sized tables are
broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ordered import with_neighbours
from sitepulse.functions.timefn import HOUR_US, bucket_start, day_of, ts_lit, whole_seconds_between
from sitepulse.operators.availability import PERCENT_STEPS, band, data_taking_pct
from sitepulse.operators.ranges import small
from sitepulse.sources.tables import time_bounds

# Default gap threshold of the gap and outage reports, seconds.
GAP_THRESHOLD_SECONDS = 600


def _last_value(value: str, order: str = "datetime"):
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.col(order)))


def fleet_status_report(readings: DataFrame, antennas: DataFrame) -> DataFrame:
    """Per registered device: position, last contact, latest temperature and voltage,
    and the data-taking percentage of the last 24 hours with its band."""
    _, latest = time_bounds(readings)
    per_device = readings.groupBy("du_id").agg(
        F.max("datetime").alias("last_seen"),
        _last_value("temperature").alias("last_temperature"),
        _last_value("voltage").alias("last_voltage"),
    )
    pct = (
        data_taking_pct(readings, antennas, latest - dt.timedelta(hours=24), latest)
        if latest is not None
        else antennas.select("du_id", F.lit(None).cast("double").alias("uptime_percentage"))
    )
    base = antennas.select(F.col("du_id").cast("bigint"), "longitude", "latitude")
    out = base.join(per_device, "du_id", "left").join(pct, "du_id", "left")
    return out.select(
        "du_id",
        "longitude",
        "latitude",
        "last_seen",
        "last_temperature",
        "last_voltage",
        F.col("uptime_percentage").alias("pct_24h"),
        band("uptime_percentage", PERCENT_STEPS).alias("band"),
    )


def silent_devices(readings: DataFrame, antennas: DataFrame, window_minutes: float = 60):
    """Registered devices with no reading after T - window, T the latest reading."""
    _, latest = time_bounds(readings)
    last = readings.groupBy("du_id").agg(F.max("datetime").alias("last_seen"))
    base = antennas.select(F.col("du_id").cast("bigint"))
    out = base.join(last, "du_id", "left")
    if latest is not None:
        cutoff = latest - dt.timedelta(minutes=window_minutes)
        out = out.filter(F.col("last_seen").isNull() | (F.col("last_seen") <= ts_lit(cutoff)))
        silent = whole_seconds_between(ts_lit(latest), "last_seen")
    else:
        silent = F.lit(None).cast("bigint")
    return out.select("du_id", "last_seen", silent.alias("silent_seconds"))


def unregistered_devices(readings: DataFrame, spectra: DataFrame, antennas: DataFrame):
    """Devices sending readings or spectra that the registry lacks."""
    r = readings.groupBy("du_id").agg(
        F.count("*").alias("n_readings"),
        F.min("datetime").alias("_r_first"),
        F.max("datetime").alias("_r_last"),
    )
    s = spectra.groupBy("du_id").agg(
        F.count("*").alias("n_spectra"),
        F.min("datetime").alias("_s_first"),
        F.max("datetime").alias("_s_last"),
    )
    both = r.join(s, "du_id", "full_outer")
    both = both.join(small(antennas.select(F.col("du_id").cast("bigint")).distinct()), "du_id", "left_anti")
    return both.select(
        "du_id",
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        F.coalesce("n_spectra", F.lit(0)).cast("bigint").alias("n_spectra"),
        F.least("_r_first", "_s_first").alias("first_seen"),
        F.greatest("_r_last", "_s_last").alias("last_seen"),
    )


def reading_gaps(readings: DataFrame, threshold_seconds: float = GAP_THRESHOLD_SECONDS):
    """Every gap longer than the threshold between a device's consecutive readings."""
    th_us = int(round(threshold_seconds * 1_000_000))
    rows = with_neighbours(readings.select("datetime", "du_id"), ["du_id"], "datetime", next_col="_next")
    gap = F.unix_micros("_next") - F.unix_micros("datetime")
    return rows.filter(gap > th_us).select(
        "du_id",
        F.col("datetime").alias("gap_start"),
        F.col("_next").alias("gap_end"),
        whole_seconds_between("_next", "datetime").alias("gap_seconds"),
    )


def fleet_outages(readings: DataFrame, threshold_seconds: float = GAP_THRESHOLD_SECONDS):
    """Periods longer than the threshold in which no device reported at all."""
    th_us = int(round(threshold_seconds * 1_000_000))
    slots = readings.select("datetime").distinct()
    rows = with_neighbours(slots, [], "datetime", next_col="_next")
    gap = F.unix_micros("_next") - F.unix_micros("datetime")
    return rows.filter(gap > th_us).select(
        F.col("datetime").alias("outage_start"),
        F.col("_next").alias("outage_end"),
        whole_seconds_between("_next", "datetime").alias("seconds"),
    )


def device_health_daily(readings: DataFrame) -> DataFrame:
    """Daily per-device row counts and temperature and voltage statistics."""
    t, v = F.col("temperature"), F.col("voltage")
    return readings.groupBy("du_id", day_of("datetime").alias("day")).agg(
        F.count("*").alias("n_readings"),
        F.sum(t.isNull().cast("bigint")).alias("n_null_temperature"),
        F.sum(v.isNull().cast("bigint")).alias("n_null_voltage"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg(t).alias("mean_temperature"),
        F.min(v).alias("min_voltage"),
        F.avg(v).alias("mean_voltage"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )


def temperature_quantiles_daily(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile temperature per device and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a busy device-day never sorts in one task."""
    rows = readings.filter(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    agg = rows.groupBy("du_id", day_of("datetime").alias("day")).agg(
        F.count("*").alias("n"), q.alias("_q")
    )
    return agg.select(
        "du_id",
        "day",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def voltage_dropouts(readings: DataFrame) -> DataFrame:
    """Per device and UTC day with a voltage of exactly 0.0: readings with a voltage,
    how many of them read 0.0 (a supply dropout, not a missing value), and the first
    and last dropout time."""
    v = F.col("voltage")
    zero = v == 0.0
    agg = readings.filter(v.isNotNull()).groupBy("du_id", day_of("datetime").alias("day")).agg(
        F.count("*").alias("n_voltage"),
        F.sum(zero.cast("bigint")).alias("n_zero"),
        F.min(F.when(zero, F.col("datetime"))).alias("first_zero"),
        F.max(F.when(zero, F.col("datetime"))).alias("last_zero"),
    )
    return agg.filter(F.col("n_zero") > 0)


def device_anomaly_scores(
    readings: DataFrame, spectra: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Score each device-hour by how far its mean temperature, mean voltage and mean
    total spectral power stray from the device's own normal.

    Normal is each device's mean and standard deviation of the hourly values over the
    whole history; a feature's z-score is (value - mean) / stddev (0 when the device
    shows no spread), and the score is the root mean square of the available
    z-scores. Hourly features come from one aggregation per table; the per-device
    statistics are another aggregation over the much smaller hourly table."""
    from sitepulse.operators.spectra import channel_power_series

    hour = bucket_start("datetime", HOUR_US).alias("hour")
    env = readings.groupBy("du_id", hour).agg(
        F.avg("temperature").alias("mean_temperature"),
        F.avg("voltage").alias("mean_voltage"),
    )
    totals = channel_power_series(spectra, frequencies)
    power = F.aggregate(
        F.filter(F.array(*[F.col(f"total_{k}") for k in range(4)]), lambda x: x.isNotNull()),
        F.lit(0.0),
        lambda a, x: a + x,
    )
    spec = totals.groupBy("du_id", bucket_start("datetime", HOUR_US).alias("hour")).agg(
        F.avg(power).alias("mean_power")
    )
    hourly = env.join(spec, ["du_id", "hour"], "full_outer")
    features = ["mean_temperature", "mean_voltage", "mean_power"]
    stats = hourly.groupBy("du_id").agg(
        *[F.avg(f).alias(f"_mu_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"_sd_{f}") for f in features],
    )
    scored = hourly.join(stats, "du_id", "left")
    zs = []
    for f in features:
        z = F.when(
            F.col(f).isNull(), F.lit(None).cast("double")
        ).when(F.col(f"_sd_{f}") > 0, (F.col(f) - F.col(f"_mu_{f}")) / F.col(f"_sd_{f}")).otherwise(F.lit(0.0))
        zs.append(z.alias(f"z_{f.removeprefix('mean_')}"))
    scored = scored.select("du_id", "hour", *features, *zs)
    zcols = [F.col(f"z_{f.removeprefix('mean_')}") for f in features]
    present = F.filter(F.array(*zcols), lambda x: x.isNotNull())
    sq = F.aggregate(present, F.lit(0.0), lambda a, x: a + x * x)
    score = F.when(F.size(present) > 0, F.sqrt(sq / F.size(present)))
    return scored.withColumn("score", score)
