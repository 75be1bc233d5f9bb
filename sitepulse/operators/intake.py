"""Raw file intake as table work.

Files arriving in a raw data directory are taken in once each: the intake waits until
a file stops growing, checks its name, loads it and records it in a ledger of
processed names. Each step is a DataFrame operation over tables of events
(``arrivals``), size observations (``polls``) and the ledger (``processed_files``).
Order of checks: hidden, already processed, stability, name pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.text import (
    RAW_FILE_PATTERN,
    base_name,
    iso_second_utc,
    matches_glob,
    replace_extension,
    strip_blanks,
)
from sitepulse.functions.timefn import SECOND_US, day_of

# A file is stable once its size was seen this many times in a row (one + 3 repeats).
STABLE_POLLS = 4
# A file still undecided this many seconds after its first poll is unstable.
STABILITY_TIMEOUT_SECONDS = 300
# Audit messages.
REJECTED_MESSAGE = "does not match pattern"
UNSTABLE_MESSAGE = "Unstable/timeout"
# Default folder of converted files.
CONVERTED_DIR = "/data/converted"


def file_route(filename: str, pattern: str = RAW_FILE_PATTERN) -> Column:
    """'hidden', 'accepted' or 'rejected' by a base name."""
    hidden = F.col(filename).startswith(".")
    return F.when(hidden, "hidden").when(matches_glob(filename, pattern), "accepted").otherwise("rejected")


def route_files(arrivals: DataFrame, pattern: str = RAW_FILE_PATTERN) -> DataFrame:
    """Route each distinct path to 'hidden', 'accepted' or 'rejected' by its base name."""
    paths = arrivals.select("path").distinct().withColumn("filename", base_name("path"))
    return paths.select("path", "filename", file_route("filename", pattern).alias("route"))


def unprocessed_files(arrivals: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Collapse repeated arrivals of visible files and drop names already processed."""
    events = arrivals.withColumn("filename", base_name("path")).filter(
        ~F.col("filename").startswith(".")
    )
    events = events.join(processed_files.select("filename"), "filename", "left_anti")
    first = F.min(F.struct("seen_at", "path"))
    return events.groupBy("filename").agg(first.alias("_first"), F.count("*").alias("n_events")).select(
        "filename",
        F.col("_first.path").alias("path"),
        F.col("_first.seen_at").alias("first_seen_at"),
        "n_events",
    )


def file_stability(
    polls: DataFrame,
    stable_polls: int = STABLE_POLLS,
    timeout_seconds: float = STABILITY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Decide per path when the file stopped growing, or that it timed out.

    A NULL size (file missing) neither counts nor resets. Equal consecutive sizes
    extend a run; the file is 'stable' at the first poll within t0 + timeout that
    brings the run to ``stable_polls``; else 'unstable' at the first poll after
    t0 + timeout; else 'pending'.

    Only the polls inside a path's timeout window need an ordered pass, and polls come
    a second apart, so the window per path is bounded however long a path keeps being
    polled; everything after the window is reduced by grouped aggregations."""
    timeout_us = int(round(timeout_seconds * SECOND_US))
    size = F.col("size")
    p = polls.select("path", "polled_at", "size")
    firsts = p.groupBy("path").agg(F.min("polled_at").alias("_t0"))
    p = p.join(firsts, "path")
    limit = F.timestamp_micros(F.unix_micros("_t0") + F.lit(timeout_us))
    inside = p.filter(F.col("polled_at") <= limit)
    w = Window.partitionBy("path").orderBy("polled_at")
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = w.rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_prev_size", F.last("size", ignorenulls=True).over(upto_prev))
    starts = size.isNotNull() & (F.col("_prev_size").isNull() | (size != F.col("_prev_size")))
    inside = inside.withColumn("_run_id", F.sum(starts.cast("int")).over(upto_here))
    run_w = Window.partitionBy("path", "_run_id").orderBy("polled_at").rowsBetween(
        Window.unboundedPreceding, 0
    )
    inside = inside.withColumn("_run_len", F.count("size").over(run_w))
    stable_here = size.isNotNull() & (F.col("_run_len") == stable_polls)
    in_window = inside.groupBy("path").agg(
        F.min(F.when(stable_here, F.col("polled_at"))).alias("_stable_at"),
        F.min_by("size", F.when(stable_here, F.col("polled_at"))).alias("_stable_size"),
        F.max_by("size", F.when(size.isNotNull(), F.col("polled_at"))).alias("_window_size"),
    )
    late = F.col("polled_at") > limit
    overall = p.groupBy("path").agg(
        F.min(F.when(late, F.col("polled_at"))).alias("_late_at"),
        F.min_by("size", F.when(late, F.col("polled_at"))).alias("_late_poll_size"),
        F.max_by("size", F.when(size.isNotNull(), F.col("polled_at"))).alias("_final_size"),
    )
    agg = overall.join(in_window, "path", "left")
    status = (
        F.when(F.col("_stable_at").isNotNull(), "stable")
        .when(F.col("_late_at").isNotNull(), "unstable")
        .otherwise("pending")
    )
    decided = F.when(F.col("_stable_at").isNotNull(), F.col("_stable_at")).when(
        F.col("_late_at").isNotNull(), F.col("_late_at")
    )
    sized = (
        F.when(F.col("_stable_at").isNotNull(), F.col("_stable_size"))
        .when(F.col("_late_at").isNotNull(), F.coalesce("_late_poll_size", "_window_size"))
        .otherwise(F.col("_final_size"))
    )
    return agg.select("path", status.alias("status"), decided.alias("decided_at"), sized.alias("size"))


def intake_status(
    arrivals: DataFrame,
    stability: DataFrame,
    processed_files: DataFrame,
    pattern: str = RAW_FILE_PATTERN,
) -> DataFrame:
    """Outcome per distinct arrived path from a stability table:
    hidden, done_before, pending, unstable, rejected or accepted."""
    paths = arrivals.select("path").distinct().withColumn("filename", base_name("path"))
    ledger = processed_files.select("filename").distinct().withColumn("_done", F.lit(True))
    joined = paths.join(ledger, "filename", "left").join(
        stability.select("path", F.col("status").alias("_stab"), F.col("decided_at").alias("_decided")),
        "path",
        "left",
    )
    name = F.col("filename")
    status = (
        F.when(name.startswith("."), "hidden")
        .when(F.col("_done").isNotNull(), "done_before")
        .when(F.col("_stab").isNull() | (F.col("_stab") == "pending"), "pending")
        .when(F.col("_stab") == "unstable", "unstable")
        .when(~matches_glob(name, pattern), "rejected")
        .otherwise("accepted")
    )
    joined = joined.withColumn("status", status)
    decided = F.when(F.col("status").isin("unstable", "rejected", "accepted"), F.col("_decided"))
    converted = F.when(F.col("status") == "accepted", replace_extension(name))
    return joined.select(
        "path",
        "filename",
        "status",
        decided.alias("decided_at"),
        converted.alias("converted_name"),
    )


def raw_file_intake(
    arrivals: DataFrame, polls: DataFrame, processed_files: DataFrame, pattern: str = RAW_FILE_PATTERN
) -> DataFrame:
    """Outcome of every file seen in the raw directory (no side effects)."""
    return intake_status(arrivals, file_stability(polls), processed_files, pattern)


def ledger_import(ledger_lines: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Names of a text ledger, trimmed and with blank lines skipped, that the ledger
    table does not hold yet."""
    names = ledger_lines.select(strip_blanks("value").alias("filename")).filter(
        F.col("filename") != ""
    )
    return names.distinct().join(processed_files.select("filename"), "filename", "left_anti")


def audit_entries(outcomes: DataFrame) -> DataFrame:
    """Audit rows for rejected and unstable files, with their log line."""
    bad = outcomes.filter(F.col("status").isin("rejected", "unstable"))
    message = F.when(F.col("status") == "rejected", REJECTED_MESSAGE).otherwise(UNSTABLE_MESSAGE)
    detail = F.when(F.col("status") == "rejected", F.col("filename")).otherwise(
        F.concat(F.col("path"), F.lit(" | " + UNSTABLE_MESSAGE))
    )
    line = F.concat(iso_second_utc("decided_at"), F.lit(" | "), detail)
    return bad.select(
        F.col("decided_at").alias("logged_at"),
        "path",
        "status",
        message.alias("message"),
        line.alias("line"),
    )


def cleanup_manifest(outcomes: DataFrame, out_dir: str = CONVERTED_DIR) -> DataFrame:
    """Raw and converted paths of accepted files, removable once loaded."""
    ok = outcomes.filter(F.col("status") == "accepted")
    return ok.select(
        "filename",
        F.col("path").alias("raw_path"),
        F.concat(F.lit(out_dir.rstrip("/") + "/"), replace_extension("filename")).alias("converted_path"),
    )


def intake_daily_summary(outcomes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Files per UTC day of first arrival and intake outcome."""
    first = arrivals.groupBy("path").agg(F.min("seen_at").alias("_first"))
    joined = outcomes.join(first, "path", "left")
    return joined.groupBy(day_of("_first").alias("day"), "status").agg(
        F.count("*").alias("n_files")
    )


def sample_quality_report(samples: DataFrame) -> DataFrame:
    """Per raw file: rows, distinct rows, repeated rows, NULL and NaN temperatures,
    late rows (over an hour before the file's latest sample) and devices.

    Identical rows are combined first (one grouped aggregation), so repeated files
    shrink before the per-file pass."""
    cols = samples.columns
    grouped = samples.groupBy(*cols).agg(F.count("*").alias("_c"))
    latest = samples.groupBy("file_name").agg(F.max("ts").alias("_latest"))
    joined = grouped.join(latest, "file_name", "left")
    c = F.col("_c")
    t = F.col("temperature")
    late = F.unix_micros("ts") < F.unix_micros("_latest") - F.lit(3600 * SECOND_US)
    agg = joined.groupBy("file_name").agg(
        F.sum(c).alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.sum(F.when(t.isNull(), c).otherwise(0)).alias("n_null_temperature"),
        F.sum(F.when(F.isnan(t), c).otherwise(0)).alias("n_nan_temperature"),
        F.sum(F.when(late, c).otherwise(0)).alias("n_late"),
        F.count_distinct("du_id").alias("n_devices"),
    )
    return agg.select(
        "file_name",
        F.col("n_rows").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
        F.col("n_null_temperature").cast("bigint"),
        F.col("n_nan_temperature").cast("bigint"),
        F.col("n_late").cast("bigint"),
        F.col("n_devices").cast("bigint"),
    )


def constraint_violations(df: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """Repeated keys (identical rows included) and NULLs in required columns.

    Rows: ('duplicate_key', key values, NULL, n) per repeated key and
    ('null_required', NULL key, column, n) per required column holding NULLs."""
    dup = (
        df.groupBy(*key)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("rule"), *key, F.lit(None).cast("string").alias("column"), "n")
    )
    counts = df.agg(*[F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in required])
    pairs = ", ".join(f"'{c}', `{c}`" for c in required)
    nulls = counts.selectExpr(f"stack({len(required)}, {pairs}) as (column, n)").filter("n > 0")
    key_nulls = [F.lit(None).cast(df.schema[k].dataType).alias(k) for k in key]
    nulls = nulls.select(F.lit("null_required").alias("rule"), *key_nulls, "column", F.col("n").cast("bigint"))
    return dup.select("rule", *key, "column", F.col("n").cast("bigint")).unionByName(nulls)
