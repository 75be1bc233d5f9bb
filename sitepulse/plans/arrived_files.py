"""Taking arrived raw files all the way into stored readings.

A run judges the arrived files, loads the samples of the accepted ones and then records what
happened. A file counts as a whole: if one of its records could not be decoded, none of its
samples is loaded, and it is tried again by later runs.

The ledger is written last. A run that breaks off earlier leaves its files out of it, so the
next run takes them again, and merging samples that are stored already changes nothing. The
new content of the days is written aside before the days are replaced; if replacing them
breaks off, the next run puts back the days that got lost."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.text import RAW_FILE_PATTERN, iso_second_utc
from sitepulse.functions.timefn import day_of, ts_lit
from sitepulse.operators.intake import CONVERTED_DIR, audit_entries, cleanup_manifest, raw_file_intake
from sitepulse.operators.loader import merge_readings, rollup_readings
from sitepulse.plans.loads import KEY, MANIFEST, append_to_ledger, day_list, merged_days, stage, write_audit
from sitepulse.sources.store import read_stored, write_by_day
from sitepulse.sources.tables import PROCESSED_FILES, READINGS, READINGS_COLUMNS

NO_SAMPLES = "no samples"
NOT_DECODED = "records without time or device"

#: Replacements of days: each is listed when its new content is ready and when it is in place.
REPLACEMENTS = T.StructType([T.StructField("staged", T.StringType()), T.StructField("done", T.BooleanType())])


def judge_decoded(accepted: DataFrame, file_samples: DataFrame) -> DataFrame:
    """``accepted`` with ``error``: why a file cannot be loaded, or NULL if it can."""
    bad = F.col("ts").isNull() | F.col("du_id").isNull()
    found = file_samples.groupBy("path").agg(F.count(F.when(bad, 1)).alias("_bad"))
    n = F.col("_bad")
    error = F.when(n.isNull(), NO_SAMPLES).when(n > 0, F.concat(n.cast("string"), F.lit(f" {NOT_DECODED}")))
    return accepted.join(found, "path", "left").withColumn("error", error).drop("_bad")


def failure_entries(failed: DataFrame, now: dt.datetime) -> DataFrame:
    """Audit entries of files with an ``error``."""
    at = ts_lit(now)
    line = F.concat_ws(" | ", iso_second_utc(at), "path", "error")
    return failed.select(at.alias("logged_at"), "path", F.lit("failed").alias("status"), F.col("error").alias("message"), line.alias("line"))


def replace_days(spark: SparkSession, folder: str, samples: DataFrame, staging: str) -> None:
    """Merge the rollups of ``samples`` into the readings in ``folder``, day by day."""
    merged = merged_days(spark, f"{folder}/readings", rollup_readings(samples), merge_readings, READINGS_COLUMNS, staging)
    note = lambda done: spark.createDataFrame([(f"{staging}/merged", done)], REPLACEMENTS).write.mode("append").parquet(f"{folder}/replacements")
    note(False)
    write_by_day(merged, f"{folder}/readings", KEY, what="readings")
    note(True)


def restore_lost_days(spark: SparkSession, folder: str) -> None:
    """Finish replacements that broke off: days that were removed and not yet written again
    come back with their new content. Days still in place are left alone, whether old or new."""
    noted = read_stored(spark, f"{folder}/replacements", REPLACEMENTS, by_day=False)
    # At most the last run can have broken off, as each run begins here.
    broken = [r["staged"] for r in noted.groupBy("staged").agg(F.max("done").alias("done")).filter("NOT done").collect()]
    for staged in broken:
        merged = read_stored(spark, staged, READINGS, by_day=False)
        days = day_list(merged.select(day_of("datetime").alias("day")))
        present = read_stored(spark, f"{folder}/readings", READINGS).filter(F.col("day").isin(days))
        lost = sorted(set(days) - set(day_list(present)))
        if lost:
            write_by_day(merged.filter(day_of("datetime").isin(lost)), f"{folder}/readings", KEY, what="readings")
        spark.createDataFrame([(staged, True)], REPLACEMENTS).write.mode("append").parquet(f"{folder}/replacements")


def load_arrived_files(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame,
    polls: DataFrame,
    file_samples: DataFrame,
    now: dt.datetime,
    pattern: str = RAW_FILE_PATTERN,
    out_dir: str = CONVERTED_DIR,
) -> DataFrame:
    """One run over the tables in ``folder``: readings (by day), ledger, audit and manifest.

    Returns each arrived path with its ``status`` (that of ``raw_file_intake``, 'loaded' or
    'failed' instead of 'accepted') and ``error``. Two accepted paths with one file name are
    loaded both; as the ledger knows names only, a failed one isn't tried again then."""
    restore_lost_days(spark, folder)
    staging = f"{folder}/staging/{uuid.uuid4().hex}"
    ledger = read_stored(spark, f"{folder}/ledger", PROCESSED_FILES, by_day=False)
    outcomes = stage(raw_file_intake(arrivals, polls, ledger, pattern), f"{staging}/outcomes")
    accepted = outcomes.filter("status = 'accepted'")
    records = file_samples.join(accepted.select("path"), "path", "left_semi")
    judged = stage(judge_decoded(accepted, records), f"{staging}/judged")
    loaded, failed = judged.filter("error IS NULL"), judged.filter("error IS NOT NULL")

    samples = records.join(loaded.select("path"), "path", "left_semi")
    replace_days(spark, folder, samples.withColumnRenamed("path", "file_name"), staging)

    write_audit(spark, f"{folder}/audit", audit_entries(outcomes).unionByName(failure_entries(failed, now)))
    listed = read_stored(spark, f"{folder}/manifest", MANIFEST, by_day=False)
    removable = cleanup_manifest(loaded, out_dir).join(listed, "raw_path", "left_anti").select(*MANIFEST.names)
    stage(removable, f"{staging}/manifest").write.mode("append").parquet(f"{folder}/manifest")
    append_to_ledger(spark, f"{folder}/ledger", loaded, now)

    others = outcomes.filter("status != 'accepted'").select("path", "status", F.lit(None).cast("string").alias("error"))
    status = F.when(F.col("error").isNull(), "loaded").otherwise("failed")
    return others.unionByName(judged.select("path", status.alias("status"), "error"))
