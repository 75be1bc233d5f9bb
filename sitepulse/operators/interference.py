"""Radio interference: frequencies at which many devices see raised power together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.quantiles import exact_medians
from sitepulse.functions.timefn import HOUR_US, bucket_start
from sitepulse.operators.ranges import spread
from sitepulse.operators.spectra import CHANNELS, MIN_FREQUENCY, axis_positions, explode_selected


def channel_powers(spectra: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(datetime, du_id, channel, freq, power) for every power above the DC bin that holds a
    number."""
    rows = explode_selected(spectra, frequencies).filter(F.col("freq") > MIN_FREQUENCY)
    pairs = ", ".join(f"{k}, p{k}" for k in CHANNELS)
    rows = rows.selectExpr("datetime", "du_id", "freq", f"stack({len(CHANNELS)}, {pairs}) as (channel, power)")
    return rows.filter(F.col("power").isNotNull() & ~F.isnan("power"))


def interference_survey(spectra: DataFrame, frequencies: DataFrame, factor: float = 2, share: float = 0.5) -> DataFrame:
    """Per UTC hour, channel and frequency: devices with a power there, those raised above
    ``factor`` times their own usual (median) power, and whether that is interference: at
    least two devices and at least ``share`` of them.

    One device with raised power is a fault of that device; the same frequency raised on
    many devices in one hour comes from outside."""
    place = ["du_id", "channel", "freq"]
    rows = len(CHANNELS) * axis_positions(spectra, frequencies)
    # The medians and the hourly maxima both group by place, so powers move there once.
    # Spark deals doubles out again for each grouping and join, but not their exact text.
    powers = channel_powers(spectra, frequencies).withColumn("freq", F.col("freq").cast("string"))
    powers = spread(powers, rows, *place)
    usual = exact_medians(powers, place, "power", "usual", rows)
    hourly = powers.groupBy(bucket_start("datetime", HOUR_US).alias("hour"), *place).agg(F.max("power").alias("highest"))
    raised = (F.col("highest") > F.col("usual") * factor).cast("bigint")
    found = hourly.join(usual, place).groupBy("hour", "channel", "freq").agg(F.count("*").alias("n_devices"), F.sum(raised).alias("n_raised"))
    many = (F.col("n_raised") >= 2) & (F.col("n_raised") >= F.col("n_devices") * share)
    return found.select("hour", F.col("channel").cast("int").alias("channel"), F.col("freq").cast("double").alias("freq"), "n_devices", "n_raised", many.alias("interference"))
