"""Reports on the loading of raw files: samples that never arrived, and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.quantiles import exact_quantiles, share_rank
from sitepulse.functions.text import RAW_FILE_PATTERN, base_name
from sitepulse.functions.timefn import HOUR_US, SECOND_US, day_of
from sitepulse.operators.intake import file_route, file_stability
from sitepulse.operators.ranges import small


def _hour(us):
    return F.floor(us / HOUR_US)


def listed_samples(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Distinct (du_id, us) in the sample lists of readings, for the given (du_id, hour) only.

    Lists are compared by their hours first; only those with a wanted hour are taken apart,
    and only for that hour."""
    lists = readings.select("du_id", "ts_list", F.explode(F.array_distinct(F.transform("ts_list", _hour))).alias("hour"))
    matching = lists.join(small(hours), ["du_id", "hour"], "left_semi")
    return matching.select("du_id", F.explode(F.filter("ts_list", lambda us: _hour(us) == F.col("hour"))).alias("us")).distinct()


def file_load_audit(file_samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Per raw file: its distinct samples, those that stored readings list, the records that
    could not be decoded, the time span of the missing samples and a state: 'damaged',
    'complete', 'missing' or 'partial'.

    A sample can be listed by any reading of its device, whatever that reading's own time."""
    records = file_samples.groupBy("path", "du_id", F.unix_micros("ts").alias("us")).agg(F.count("*").alias("n"))
    decoded = F.col("us").isNotNull() & F.col("du_id").isNotNull()
    samples = records.filter(decoded).select("path", "du_id", "us")

    hours = samples.select("du_id", _hour(F.col("us")).alias("hour")).distinct()
    stored = listed_samples(readings, hours)
    found = samples.join(stored.withColumn("stored", F.lit(True)), ["du_id", "us"], "left")
    found = found.select("path", "us", F.coalesce("stored", F.lit(False)).alias("stored"), F.lit(0).cast("bigint").alias("undecoded"))
    broken = records.filter(~decoded).select("path", F.lit(None).cast("bigint").alias("us"), F.lit(None).cast("boolean").alias("stored"), F.col("n").alias("undecoded"))
    missing = F.when(~F.col("stored"), F.col("us"))
    files = found.unionByName(broken).groupBy("path").agg(
        F.count("us").alias("n_samples"), F.count(F.when(F.col("stored"), 1)).alias("n_stored"), F.sum("undecoded").alias("n_undecoded"),
        F.timestamp_micros(F.min(missing)).alias("missing_from"), F.timestamp_micros(F.max(missing)).alias("missing_to"),
    )
    state = (
        F.when(F.col("n_undecoded") > 0, "damaged").when(F.col("n_stored") == F.col("n_samples"), "complete")
        .when(F.col("n_stored") == 0, "missing").otherwise("partial")
    )
    return files.withColumn("state", state)


def intake_latency_daily(arrivals: DataFrame, polls: DataFrame, load_log: DataFrame, pattern: str = RAW_FILE_PATTERN) -> DataFrame:
    """Per UTC day of arrival, over the files with an accepted name: how many there are, how
    many were loaded and how many were tried in vain, the median delay until their size was
    stable, and the median, 95 % quantile and maximum of the delay until they were loaded.

    A file is loaded at its first success at or after its arrival. A quantile is the smallest
    delay that the given share of the delays doesn't exceed."""
    named = arrivals.withColumn("filename", base_name("path")).filter(file_route("filename", pattern) == "accepted")
    arrived = named.groupBy("path").agg(F.min("seen_at").alias("arrived"))
    loaded = arrived.join(load_log, "path").groupBy("path").agg(
        F.min(F.when(F.col("ok") & (F.col("finished_at") >= F.col("arrived")), F.col("finished_at"))).alias("loaded"), F.lit(True).alias("tried")
    )
    stable = file_stability(polls).filter("status = 'stable'").select("path", F.col("decided_at").alias("stable"))
    since = lambda c: F.unix_micros(c) - F.unix_micros("arrived")
    files = arrived.join(loaded, "path", "left").join(stable, "path", "left").select(
        day_of("arrived").alias("day"), since("stable").alias("stable_us"), since("loaded").alias("load_us"), "tried"
    )
    days = files.groupBy("day").agg(
        F.count("*").alias("n_files"), F.count("load_us").alias("n_loaded"),
        F.count(F.when(F.col("load_us").isNull() & F.col("tried"), 1)).alias("n_failed"), F.max("load_us").alias("max_load"),
    )
    until_stable = exact_quantiles(files, ["day"], "stable_us", {"median_stable": share_rank(50)})
    until_loaded = exact_quantiles(files, ["day"], "load_us", {"median_load": share_rank(50), "p95_load": share_rank(95)})
    delays = [(F.col(c) / SECOND_US).alias(f"{c}_seconds") for c in ("median_stable", "median_load", "p95_load", "max_load")]
    return days.join(until_stable, "day", "left").join(until_loaded, "day", "left").select("day", "n_files", "n_loaded", "n_failed", *delays)
