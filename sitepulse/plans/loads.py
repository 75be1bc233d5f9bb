"""Jobs that change stored tables: loads, uptime write-back, registry and ledger.

Stored series are day-partitioned Parquet folders (``sitepulse.sources.store``). A job
computes the new content of the affected days, writes it to a staging folder (which
also cuts the lineage, so a lost executor recomputes from the staged files and not
from the start), and then overwrites exactly those day folders. Re-running a load is
harmless: merges skip rows whose sample times are already stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.timefn import day_of, utc
from sitepulse.operators.intake import audit_entries, cleanup_manifest, ledger_import
from sitepulse.operators.loader import merge_readings, merge_spectra, rollup_readings, trace_power_spectra
from sitepulse.operators.ranges import small, spread, time_range
from sitepulse.operators.spectra import frequency_axes
from sitepulse.operators.uptime import (
    default_refresh_start,
    keyed_update,
    present_streaks,
    refreshed_uptime,
    uptime_baseline,
)
from sitepulse.sources import raw_files
from sitepulse.sources.store import read_stored, write_by_day
from sitepulse.sources.tables import (
    ANTENNAS,
    FREQUENCIES,
    PROCESSED_FILES,
    READINGS,
    READINGS_COLUMNS,
    SPECTRA,
    SPECTRA_COLUMNS,
)

KEY = ["datetime", "du_id"]


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder and continue from the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _schema_of(columns: list[str]):
    return SPECTRA if columns == SPECTRA_COLUMNS else READINGS


def _stored_days(spark: SparkSession, table_path: str, days: DataFrame, columns=READINGS_COLUMNS) -> DataFrame:
    """Stored rows of the given days. The distinct days are few (one per UTC day the
    change touches), so they become a literal partition filter and every other day
    folder is pruned before listing."""
    stored = read_stored(spark, table_path, _schema_of(columns))
    return stored.filter(F.col("day").isin(day_list(days)))


def day_list(days: DataFrame) -> list:
    """The distinct UTC days of a ``day`` column (one value per day touched)."""
    return sorted({r["day"] for r in days.select("day").distinct().collect()})


def merged_days(
    spark: SparkSession, table_path: str, incoming: DataFrame, merge, columns: list[str], staging: str
) -> DataFrame:
    """``incoming`` merged into the stored rows of its days: the whole new content of those
    days, written to ``staging``/merged. The stored table is not changed."""
    incoming = stage(incoming, f"{staging}/incoming")
    days = incoming.select(day_of("datetime").alias("day"))
    stored = _stored_days(spark, table_path, days, columns).select(*columns)
    # Both sides are written tables, so counting them reads no rows.
    rows = stored.count() + incoming.count()
    merged = merge(spread(stored, rows, *KEY), spread(incoming, rows, *KEY))
    return stage(merged.select(*columns), f"{staging}/merged")


def upsert_days(
    spark: SparkSession,
    table_path: str,
    incoming: DataFrame,
    merge,
    columns: list[str],
    staging: str,
    what: str,
) -> None:
    """Merge ``incoming`` into the stored rows of its days and rewrite only those days."""
    write_by_day(merged_days(spark, table_path, incoming, merge, columns, staging), table_path, KEY, what=what)


def load_environment(spark: SparkSession, readings_path: str, samples: DataFrame, staging: str) -> None:
    """Roll decoded samples up per device and minute and upsert them into readings."""
    upsert_days(
        spark, readings_path, rollup_readings(samples), merge_readings, READINGS_COLUMNS, staging, "readings"
    )


def load_spectra(
    spark: SparkSession,
    spectra_path: str,
    frequencies_path: str,
    traces: DataFrame,
    staging: str,
    rate: float = 500.0,
) -> None:
    """Turn raw traces into per-minute spectra, upsert them, and append a frequency
    axis for every new spectrum length."""
    upsert_days(
        spark, spectra_path, trace_power_spectra(traces), merge_spectra, SPECTRA_COLUMNS, staging, "spectra"
    )
    spectra = read_stored(spark, spectra_path, SPECTRA)
    axes = read_stored(spark, frequencies_path, FREQUENCIES, by_day=False)
    new_axes = stage(frequency_axes(spectra, axes, rate), f"{staging}/new_axes")
    new_axes.write.mode("append").parquet(frequencies_path)


def rewrite_uptime(spark: SparkSession, readings_path: str, new_uptime: DataFrame, staging: str) -> None:
    """Write new uptime values into the stored readings of the affected days only;
    rows without a matching key are not inserted."""
    new_uptime = stage(new_uptime, f"{staging}/updates")
    days = new_uptime.select(day_of("datetime").alias("day"))
    stored = _stored_days(spark, readings_path, days).select(*READINGS_COLUMNS)
    updated = stage(keyed_update(stored, new_uptime, KEY, ["uptime"]), f"{staging}/updated")
    write_by_day(updated, readings_path, KEY, what="readings")


def refresh_uptime(spark: SparkSession, readings_path: str, staging: str, start=None) -> None:
    """Recompute stored uptime from ``start`` (default: the first row with none)."""
    stored = read_stored(spark, readings_path, READINGS)
    if start is None:
        start = default_refresh_start(stored)
    if start is None:
        return
    # Day predicates prune folders: the runs read only days from the start on.
    day0 = utc(start).date()
    recent = stored.filter(F.col("day") >= F.lit(day0)).select(*READINGS_COLUMNS)
    baseline = refresh_baselines(stored, recent, start, staging)
    if baseline is None:
        return
    rewrite_uptime(spark, readings_path, refreshed_uptime(recent, start, baseline=baseline), staging)


# Days looked back for a baseline before searching the older history.
BASELINE_LOOKBACK_DAYS = 7


def refresh_baselines(stored: DataFrame, recent: DataFrame, start, staging: str) -> DataFrame | None:
    """Baselines (du_id, base_uptime) for a refresh from ``start``.

    Only devices present at the first slot at or after ``start`` continue an earlier
    run. Their latest non-NULL uptime is looked up in the last few days first; only
    devices not found there are searched in the older days (a semi join on those few
    devices, whose files are sorted by device, so row groups of others are skipped).
    Returns None when no row is at or after ``start``."""
    day0 = utc(start).date()
    first_us = time_range(recent, start, bounds="from").agg(F.min(F.unix_micros("datetime"))).first()[0]
    if first_us is None:
        return None
    at_first = recent.filter(F.col("datetime") == F.timestamp_micros(F.lit(first_us))).select("du_id").distinct()
    at_first = stage(at_first, f"{staging}/first_slot_devices")
    lookback = F.lit(day0 - dt.timedelta(days=BASELINE_LOOKBACK_DAYS))
    near = stored.filter((F.col("day") >= lookback) & (F.col("day") <= F.lit(day0))).select(*READINGS_COLUMNS)
    found = uptime_baseline(near.join(small(at_first), "du_id", "left_semi"), start).select("du_id", "base_uptime")
    found = stage(found, f"{staging}/baselines_near")
    missing = at_first.join(found.select("du_id"), "du_id", "left_anti")
    if missing.limit(1).count() == 0:
        return found
    older = stored.filter(F.col("day") < lookback).select(*READINGS_COLUMNS)
    far = uptime_baseline(older.join(small(missing), "du_id", "left_semi"), start).select("du_id", "base_uptime")
    return stage(found.unionByName(far), f"{staging}/baselines")


def update_uptime_from_streaks(spark: SparkSession, readings_path: str, staging: str, start=None) -> None:
    """Overwrite stored uptime with the streak values of the present cells."""
    readings = read_stored(spark, readings_path, READINGS).select(*READINGS_COLUMNS)
    args = {} if start is None else {"start": start}
    rewrite_uptime(spark, readings_path, present_streaks(readings, **args), staging)


# Valid coordinate ranges of the registry.
LONGITUDE_RANGE = (-180.0, 180.0)
LATITUDE_RANGE = (-90.0, 90.0)


def registry_check(antennas: DataFrame) -> DataFrame:
    """Each input row with the first registry rule it breaks (NULL if valid)."""
    counts = antennas.groupBy("du_id").agg(F.count("*").alias("_n"))
    rows = antennas.join(counts, "du_id", "left")
    lon, lat = F.col("longitude"), F.col("latitude")
    rule = (
        F.when(F.col("du_id").isNull(), "du_id_null")
        .when(lon.isNull(), "longitude_null")
        .when(lat.isNull(), "latitude_null")
        .when(~lon.between(*LONGITUDE_RANGE), "longitude_range")
        .when(~lat.between(*LATITUDE_RANGE), "latitude_range")
        .when(F.col("_n") > 1, "du_id_repeated")
    )
    return rows.select(
        F.col("du_id").cast("bigint").alias("du_id"), "longitude", "latitude", "altitude", rule.alias("rule")
    )


def load_registry(spark: SparkSession, antennas: DataFrame, folder: str) -> DataFrame:
    """Write valid registry rows to ``folder``/antennas and refused ones, with the rule
    they broke, to ``folder``/refused; returns the stored registry."""
    checked = stage(registry_check(antennas), f"{folder}/checked")
    checked.filter(F.col("rule").isNotNull()).write.mode("overwrite").parquet(f"{folder}/refused")
    valid = checked.filter(F.col("rule").isNull()).drop("rule")
    valid.write.mode("overwrite").parquet(f"{folder}/antennas")
    return read_stored(spark, f"{folder}/antennas", ANTENNAS, by_day=False)


def read_text_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A ledger kept as a text file (one name per line) as rows of ``value``, ready for
    ``import_ledger``; trimming and blank lines are handled there."""
    return spark.read.text(path)


def import_ledger(
    spark: SparkSession, ledger_path: str, ledger_lines: DataFrame, staging: str, imported_at: dt.datetime
) -> DataFrame:
    """Append names of a text ledger that the ledger table lacks; returns those names.
    A second import of the same lines appends nothing."""
    ledger = read_stored(spark, ledger_path, PROCESSED_FILES, by_day=False)
    names = stage(ledger_import(ledger_lines, ledger), f"{staging}/names")
    append_to_ledger(spark, ledger_path, names, imported_at)
    return names


def append_to_ledger(spark: SparkSession, ledger_path: str, names: DataFrame, recorded_at: dt.datetime) -> None:
    """Append each name once, skipping names the ledger already holds."""
    ledger = read_stored(spark, ledger_path, PROCESSED_FILES, by_day=False)
    fresh = names.select("filename").distinct().join(ledger.select("filename"), "filename", "left_anti")
    stamp = F.timestamp_micros(F.lit(int(utc(recorded_at).timestamp() * 1_000_000)))
    fresh = stage(fresh.select("filename", stamp.alias("date_record")), f"{ledger_path}_staging/{uuid.uuid4().hex}")
    fresh.write.mode("append").parquet(ledger_path)


def record_intake(
    spark: SparkSession,
    outcomes: DataFrame,
    folder: str,
    recorded_at: dt.datetime,
    out_dir: str = "/data/converted",
    readings_path: str | None = None,
    reader=raw_files.read_sample_csv,
) -> DataFrame:
    """Side effects of an intake pass: stage the outcomes, append accepted names to the
    ledger (once), add audit entries for rejected and unstable files (once per path and
    status) and add newly accepted files to the cleanup manifest, which keeps the entries of
    earlier passes. Returns the staged outcomes.

    With ``readings_path``, accepted files are first decoded by ``reader`` and loaded into that
    readings table. A file that fails stays out of the ledger and the manifest, so that a later
    pass tries it again."""
    staged = stage(outcomes, f"{folder}/outcomes/{uuid.uuid4().hex}")
    accepted = staged.filter(F.col("status") == "accepted")
    if readings_path is not None:
        accepted = load_accepted(spark, accepted, folder, readings_path, f"{folder}/load_staging/{uuid.uuid4().hex}", recorded_at, reader)
    append_to_ledger(spark, f"{folder}/ledger", accepted, recorded_at)
    write_audit(spark, f"{folder}/audit", audit_entries(staged))
    listed = read_stored(spark, f"{folder}/manifest", MANIFEST, by_day=False)
    new = cleanup_manifest(accepted, out_dir).join(listed.select("raw_path"), "raw_path", "left_anti")
    new = stage(new.select(*MANIFEST.names), f"{folder}/manifest_staging/{uuid.uuid4().hex}")
    new.write.mode("append").parquet(f"{folder}/manifest")
    return staged


def load_accepted(
    spark: SparkSession, accepted: DataFrame, folder: str, readings_path: str, staging: str, now: dt.datetime, reader=None
) -> DataFrame:
    """Decode the accepted files that the ledger in ``folder`` lacks and load their samples into
    the readings table. Files that fail are audited as 'failed' and do not stop the others.
    Returns the accepted files without those that failed."""
    ledger = read_stored(spark, f"{folder}/ledger", PROCESSED_FILES, by_day=False)
    new = accepted.join(ledger.select("filename"), "filename", "left_anti")
    decoded = stage(raw_files.decode_files(new, reader or raw_files.read_sample_csv), f"{staging}/decoded")
    load_environment(spark, readings_path, raw_files.samples_of(decoded), f"{staging}/load")
    failed = stage(raw_files.failures_of(decoded), f"{staging}/failed")
    at = utc(now)
    entries = failed.select(
        F.timestamp_micros(F.lit(int(at.timestamp() * 1_000_000))).alias("logged_at"),
        "path",
        F.lit("failed").alias("status"),
        F.col("error").alias("message"),
        F.concat_ws(" | ", F.lit(at.strftime("%Y-%m-%dT%H:%M:%S+00:00")), "path", "error").alias("line"),
    )
    write_audit(spark, f"{folder}/audit", entries)
    return accepted.join(failed.select("path"), "path", "left_anti")


MANIFEST = T.StructType([T.StructField(c, T.StringType()) for c in ("filename", "raw_path", "converted_path")])


AUDIT_COLUMNS = ["logged_at", "path", "status", "message", "line"]
# Stored audit log; ``status`` is the partition column.
AUDIT = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def write_audit(spark: SparkSession, audit_path: str, entries: DataFrame) -> None:
    """Append audit entries partitioned by status, skipping (path, status) pairs that
    are already recorded."""
    existing = read_stored(spark, audit_path, AUDIT, by_day=False).select("path", "status")
    entries = entries.join(existing, ["path", "status"], "left_anti")
    staged = stage(entries.select(*AUDIT_COLUMNS), f"{audit_path}_staging/{uuid.uuid4().hex}")
    staged.write.mode("append").partitionBy("status").parquet(audit_path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    return read_stored(spark, audit_path, AUDIT, by_day=False).select(*AUDIT_COLUMNS)
