"""Power spectra: axis attachment, weighted means and spectrum reports.

A spectrum stores four channel arrays aligned by position with the frequency axis of
its ``len``. The axis table is a small dimension and is broadcast (after a size check);
arrays are walked with ``posexplode`` on the axis and ``get`` on the channels, so a
short or NULL channel gives NULL instead of dropping the row.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.timefn import MINUTE_US, SECOND_US, day_of, ts_lit, utc
from sitepulse.operators.ranges import resolve_range, select_spectra, small, spread
from sitepulse.sources.tables import time_bounds

CHANNELS = range(4)
# Frequencies at or below this value (the DC bin) are left out of the means.
MIN_FREQUENCY = 0.1
# Default sample rate used to build a missing frequency axis (unit opaque).
DEFAULT_RATE = 500.0
# Seconds of spectrum choices that are prepared together; a spectrum can be in two such slots.
SLOT_SECONDS = 600


def explode_spectra(
    spectra: DataFrame, frequencies: DataFrame, start=None, end=None, at=None, devices=None
) -> DataFrame:
    """One row per spectrum and axis position: (datetime, du_id, weight, freq, p0..p3).
    Spectra whose ``len`` has no axis are dropped; powers past the axis end too."""
    chosen = select_spectra(spectra, start, end, at, devices)
    return explode_selected(chosen, frequencies)


def explode_selected(chosen: DataFrame, frequencies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """As ``explode_spectra``, over all rows of ``chosen`` and with its columns ``keep``."""
    axes = small(frequencies.select("len", "freq"))
    joined = chosen.join(axes, "len", "inner")
    exploded = joined.select(
        *keep,
        "datetime",
        "du_id",
        "weight",
        *[f"powers_{k}" for k in CHANNELS],
        F.posexplode("freq").alias("_pos", "freq"),
    )
    return exploded.select(
        *keep,
        "datetime",
        "du_id",
        "weight",
        "freq",
        *[F.get(f"powers_{k}", F.col("_pos")).alias(f"p{k}") for k in CHANNELS],
    )


def axis_positions(spectra: DataFrame, frequencies: DataFrame, times=1) -> int:
    """Rows that ``explode_selected`` makes when every spectrum counts ``times`` times."""
    joined = spectra.join(small(frequencies.select("len", "freq")), "len")
    return joined.agg(F.sum(F.size("freq") * times)).first()[0] or 0


def _weighted(k: int):
    p, w = F.col(f"p{k}"), F.col("weight")
    ratio = F.try_divide(F.sum(p * w), F.sum(w))
    return F.when(F.count(p) == 0, F.lit(None).cast("double")).otherwise(ratio).alias(f"chan_{k}")


def weighted_spectrum(
    spectra: DataFrame, frequencies: DataFrame, start=None, end=None, at=None, devices=None
) -> DataFrame:
    """Weighted mean power per device, frequency and channel:
    sum(p * weight) / sum(weight). A NULL power still adds its weight, so a missing
    channel pulls the mean down; a NULL weight counts in neither sum."""
    rows = explode_spectra(spectra, frequencies, start, end, at, devices)
    rows = rows.filter(F.col("freq") > MIN_FREQUENCY)
    return rows.groupBy("du_id", "freq").agg(*[_weighted(k) for k in CHANNELS])


def mean_spectrum(
    spectra: DataFrame, frequencies: DataFrame, start=None, end=None, at=None, devices=None
) -> DataFrame:
    """Unweighted mean of the non-NULL powers per device, frequency and channel."""
    rows = explode_spectra(spectra, frequencies, start, end, at, devices)
    rows = rows.filter(F.col("freq") > MIN_FREQUENCY)
    return rows.groupBy("du_id", "freq").agg(
        *[F.avg(f"p{k}").alias(f"chan_{k}") for k in CHANNELS]
    )


def spectra_devices(spectra: DataFrame, start=None, end=None) -> DataFrame:
    """Devices with a spectrum in the closed range, ascending."""
    chosen = select_spectra(spectra, start, end)
    return chosen.select("du_id").distinct().orderBy("du_id")


def spectra_time_options(spectra: DataFrame, start=None, end=None) -> DataFrame:
    """'All' plus each distinct in-range spectrum time to the second, descending."""
    chosen = select_spectra(spectra, start, end)
    times = chosen.select(F.date_format("datetime", "yyyy-MM-dd HH:mm:ss").alias("time_str"))
    everything = spectra.sparkSession.createDataFrame([("All",)], "time_str string")
    return everything.union(times).distinct().orderBy(F.col("time_str").desc())


def spectrum_snapshots(spectra: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The weighted spectrum behind every choice of ``spectra_time_options``: 'All', and each
    whole second named there with the spectra up to a minute before and after it.

    A table with one row per minute lists the choices that can select a spectrum of that
    minute. Every spectrum meets one such row, however many devices report at once, and
    takes those choices whose interval holds its own time. Spectra move whole, to the slots
    of their choices, and are only there repeated for each choice and frequency."""
    second = F.floor(F.unix_micros("datetime") / SECOND_US)
    minute = F.floor(F.unix_micros("datetime") / MINUTE_US)
    choices = spectra.select(second.alias("_choice")).distinct()
    own = F.floor(F.col("_choice") / 60)
    listed = choices.select("_choice", F.explode(F.sequence(own - 1, own + 1)).alias("_minute"))
    listed = listed.groupBy("_minute").agg(F.collect_list("_choice").alias("_listed"))
    away = lambda choice: F.abs(F.unix_micros("datetime") - choice * SECOND_US)
    slot = lambda choice: F.floor(choice / SLOT_SECONDS)
    near = spectra.withColumn("_minute", minute).join(small(listed), "_minute")
    near = near.withColumn("_choices", F.filter("_listed", lambda c: away(c) <= MINUTE_US)).drop("_listed", "_minute")
    size = axis_positions(near, frequencies, F.size("_choices"))
    slots = near.withColumn("_slot", F.explode(F.array_distinct(F.transform("_choices", slot))))
    slots = spread(slots, size, "du_id", "_slot")
    selected = slots.withColumn("_choice", F.explode(F.filter("_choices", lambda c: slot(c) == F.col("_slot"))))

    def means(chosen: DataFrame, *keys: str) -> DataFrame:
        rows = explode_selected(chosen, frequencies, keep=keys).filter(F.col("freq") > MIN_FREQUENCY)
        return rows.groupBy(*keys, "du_id", "freq").agg(*[_weighted(k) for k in CHANNELS])

    columns = ["du_id", "freq", *[f"chan_{k}" for k in CHANNELS]]
    text = F.date_format(F.timestamp_seconds("_choice"), "yyyy-MM-dd HH:mm:ss")
    everything = means(spectra).select(F.lit("All").alias("time_str"), *columns)
    return everything.union(means(selected, "_slot", "_choice").select(text.alias("time_str"), *columns))


def temperature_corrected_power(
    spectra: DataFrame, frequencies: DataFrame, readings: DataFrame, within_seconds: float = 60
) -> DataFrame:
    """Power of every spectrum's channels in decibels, with and without the effect of the
    device's temperature: its amplifiers drift with it, so a straight line is fitted to
    power over temperature for each device and channel and taken off again.

    A spectrum takes the temperature of the reading nearest in time, at most
    ``within_seconds`` away (the earlier of two equally near). Readings and spectra meet in
    time buckets of that width, so no device's history is held together."""
    width = int(round(within_seconds * SECOND_US))
    bucket = F.floor(F.unix_micros("datetime") / max(width, 1))
    totals = channel_power_series(spectra, frequencies).drop("weight")
    t = F.col("temperature")
    finite = t.isNotNull() & ~F.isnan(t) & (F.abs(t) != float("inf"))
    warm = readings.filter(finite).select("du_id", F.unix_micros("datetime").alias("_read"), "temperature", bucket.alias("_bucket"))
    near = totals.select("du_id", "datetime", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_bucket"))
    away = F.abs(F.unix_micros("datetime") - F.col("_read"))
    near = near.join(warm, ["du_id", "_bucket"]).filter(away <= width)
    nearest = near.groupBy("du_id", "datetime").agg(F.min_by("temperature", F.struct(away, "_read")).alias("temperature"))

    pairs = ", ".join(f"{k}, total_{k}" for k in CHANNELS)
    rows = totals.join(nearest, ["du_id", "datetime"], "left")
    rows = rows.selectExpr("datetime", "du_id", "temperature", f"stack({len(CHANNELS)}, {pairs}) as (channel, total)")
    rows = rows.filter((F.col("total") > 0) & ~F.isnan("total") & (F.col("total") != float("inf")))
    rows = rows.withColumn("power_db", F.log10("total") * 10)
    known = rows.filter(F.col("temperature").isNotNull())
    lines = known.groupBy("du_id", "channel").agg(
        F.when(F.min("temperature") < F.max("temperature"), F.regr_slope("power_db", "temperature")).otherwise(0.0).alias("_slope"),
        F.avg("temperature").alias("_mean"),
    )
    corrected = F.col("power_db") - F.col("_slope") * (F.col("temperature") - F.col("_mean"))
    return rows.join(lines, ["du_id", "channel"], "left").select(
        "datetime", "du_id", F.col("channel").cast("int").alias("channel"), "power_db", "temperature", corrected.alias("corrected_db")
    )


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic; the day is clamped to the target month's length."""
    total = value.year * 12 + (value.month - 1) + months
    year, month = divmod(total, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


def spectrum_hot_cold(
    spectra: DataFrame, frequencies: DataFrame, start=None, end=None, now=None
) -> DataFrame:
    """Mean spectrum of the month before ``now`` ('recent') and of older spectra
    ('older'), kept apart, so a frequency can appear once per half."""
    start, end = resolve_range(spectra, start, end)
    if now is None:
        lo, hi = time_bounds(spectra)
        now = add_months(lo + (hi - lo) / 2, 1) if lo is not None else dt.datetime(1970, 2, 1, tzinfo=dt.timezone.utc)
    split = add_months(utc(now), -1)
    rows = explode_spectra(spectra, frequencies, start, end).filter(F.col("freq") > MIN_FREQUENCY)
    half = F.when(F.col("datetime") >= ts_lit(split), "recent").otherwise("older")
    return rows.groupBy(half.alias("half"), "du_id", F.col("freq").alias("frequency")).agg(
        *[F.avg(f"p{k}").alias(f"chan_{k}") for k in CHANNELS]
    )


def spectrum_daily_profile(spectra: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Weighted mean spectrum per UTC day, device and frequency, with the number of
    spectra behind each value."""
    rows = explode_selected(spectra, frequencies).filter(F.col("freq") > MIN_FREQUENCY)
    return rows.groupBy(day_of("datetime").alias("day"), "du_id", "freq").agg(
        *[_weighted(k) for k in CHANNELS], F.count("*").alias("n_spectra")
    )


def _channel_total(k: int) -> F.Column:
    # Sum of the channel's powers over axis positions above the DC bin that hold a value.
    picked = F.filter(
        F.transform(
            "freq",
            lambda f, i: F.when(f > MIN_FREQUENCY, F.get(F.col(f"powers_{k}"), i)),
        ),
        lambda x: x.isNotNull(),
    )
    total = F.aggregate(picked, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(picked) > 0, total).alias(f"total_{k}")


def channel_power_series(spectra: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Total power per channel of each spectrum over its axis, as a time series."""
    joined = spectra.join(small(frequencies.select("len", "freq")), "len", "inner")
    return joined.select("datetime", "du_id", "weight", *[_channel_total(k) for k in CHANNELS])


def _channels_long(spectra: DataFrame) -> DataFrame:
    pairs = ", ".join(f"{k}, powers_{k}" for k in CHANNELS)
    return spectra.selectExpr("datetime", "du_id", f"stack(4, {pairs}) as (channel, powers)")


def dead_channel_report(spectra: DataFrame) -> DataFrame:
    """Per device, UTC day and channel: spectra count, spectra missing the channel,
    spectra with the channel all zero, and whether it was dead all day."""
    rows = _channels_long(spectra)
    missing = F.col("powers").isNull() | (F.size("powers") == 0)
    zero = (F.size("powers") > 0) & F.forall("powers", lambda x: x == 0)
    agg = rows.groupBy("du_id", day_of("datetime").alias("day"), F.col("channel").cast("int").alias("channel")).agg(
        F.count("*").alias("n_spectra"),
        F.sum(missing.cast("bigint")).alias("n_missing"),
        F.sum(F.coalesce(zero, F.lit(False)).cast("bigint")).alias("n_zero"),
    )
    return agg.withColumn("dead", (F.col("n_missing") + F.col("n_zero")) == F.col("n_spectra"))


def spectrum_peak_frequencies(weighted: DataFrame) -> DataFrame:
    """Frequency of the largest weighted mean power per device and channel; the lowest
    frequency wins a tie."""
    pairs = ", ".join(f"{k}, chan_{k}" for k in CHANNELS)
    rows = weighted.selectExpr("du_id", "freq", f"stack(4, {pairs}) as (channel, power)")
    rows = rows.filter(F.col("power").isNotNull())
    best = rows.groupBy("du_id", F.col("channel").cast("int").alias("channel")).agg(
        F.max(F.struct("power", (-F.col("freq")).alias("neg_freq"))).alias("_best")
    )
    return best.select(
        "du_id",
        "channel",
        (-F.col("_best.neg_freq")).alias("peak_freq"),
        F.col("_best.power").alias("peak_power"),
    )


def frequency_axes(spectra: DataFrame, frequencies: DataFrame, rate: float = DEFAULT_RATE):
    """A frequency axis i * rate / len, i = 0 .. len / 2, for every spectrum length
    that has none."""
    lens = spectra.select("len").distinct().join(frequencies.select("len"), "len", "left_anti")
    n = F.col("len")
    freq = F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor(n / 2).cast("int"), F.lit(0))),
        lambda i: F.try_divide(i.cast("double") * F.lit(rate), n.cast("double")),
    )
    return lens.select("len", freq.alias("freq"))
