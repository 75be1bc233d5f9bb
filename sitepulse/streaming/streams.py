"""Streaming operators and the batch functions they run per micro-batch."""

from __future__ import annotations

import datetime as dt
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sitepulse.functions.text import RAW_FILE_PATTERN, base_name
from sitepulse.functions.timefn import HOUR_US, MINUTE_US, SECOND_US, bucket_start, day_of, ts_lit
from sitepulse.operators.intake import (
    STABILITY_TIMEOUT_SECONDS,
    STABLE_POLLS,
    audit_entries,
    cleanup_manifest,
    intake_status,
)
from sitepulse.operators.loader import merge_readings, rollup_readings
from sitepulse.plans import loads
from sitepulse.plans.uptime_repair import changed_spans, repair_uptime
from sitepulse.sources.store import read_stored, write_by_day
from sitepulse.sources.tables import PROCESSED_FILES, READINGS, READINGS_COLUMNS, SAMPLES, SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["datetime", "du_id"]


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(path) and files.getFileStatus(path).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, files: str | None = None, files_per_batch: int | None = None):
    """Stream the Parquet files of table ``name`` in ``folder``: those of the folder
    ``<name>.parquet``, or that file itself where the table is a single file. ``files`` is
    another glob, for files directly in ``folder``. Files already present are the backlog
    and are processed first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{folder}/{name}.parquet"
    if files is None and _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", files or f"{name}.parquet").parquet(folder)


def _append_changelog(df: DataFrame, batch_id: int, path: str) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def latest_per_key(changelog: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Latest changelog row per key (highest batch id)."""
    latest = F.max_by(F.struct(*cols), "batch_id")
    return changelog.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


# ---- hourly active devices -------------------------------------------------------


def active_device_hours(readings: DataFrame) -> DataFrame:
    """Distinct (time, du_id, day): the UTC hours in which each device has readings."""
    hours = readings.select(bucket_start("datetime", HOUR_US).alias("time"), "du_id").distinct()
    return hours.withColumn("day", day_of("time"))


def run_active_devices(readings_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep a table of the hours in which each device reported, by UTC day.

    A batch adds the pairs that the table lacks. The stream itself keeps no state, so rows
    count however late they arrive, and a replayed batch adds nothing."""
    spark = readings_stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        found = active_device_hours(batch)
        days = loads.day_list(found.select("day").distinct())
        known = read_stored(spark, out, ACTIVE_HOURS).filter(F.col("day").isin(days))
        found.join(known, ["time", "du_id"], "left_anti").write.mode("append").partitionBy("day").parquet(out)

    q = (
        readings_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


ACTIVE_HOURS = T.StructType([T.StructField("time", T.TimestampType()), T.StructField("du_id", T.LongType())])
ARRIVALS_LOG = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
STABILITY_LOG = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("size", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
OUTCOMES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("converted_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_active_devices(spark: SparkSession, out: str) -> DataFrame:
    hours = read_stored(spark, out, ACTIVE_HOURS).select("time", "du_id").distinct()
    return hours.groupBy("time").agg(F.count("*").alias("count"))


# ---- file arrivals -----------------------------------------------------------------


COUNTED_REASONS = ["created", "moved"]


def file_arrivals(arrivals_stream: DataFrame) -> DataFrame:
    """Per path with a 'created' or 'moved' event: first time seen and events so far."""
    counted = arrivals_stream.filter(F.col("reason").isin(COUNTED_REASONS))
    return counted.groupBy("path").agg(
        F.min("seen_at").alias("first_seen_at"), F.count("*").alias("n_events")
    )


def new_files(arrivals_stream: DataFrame) -> DataFrame:
    """Each new or renamed-in path emitted once, across restarts (state in checkpoint)."""
    counted = arrivals_stream.filter(F.col("reason").isin(COUNTED_REASONS))
    return counted.dropDuplicates(["path"]).select("path", "seen_at")


def run_file_arrivals(arrivals_stream: DataFrame, out: str, checkpoint: str) -> None:
    q = (
        file_arrivals(arrivals_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _append_changelog(df, batch_id, out))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_new_files(arrivals_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each new path once to a Parquet folder. The file sink commits through its
    own log, so a restart neither repeats nor loses a path."""
    q = (
        new_files(arrivals_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    q.awaitTermination()


def read_file_arrivals(spark: SparkSession, out: str) -> DataFrame:
    log = read_stored(spark, out, ARRIVALS_LOG, by_day=False)
    return latest_per_key(log, ["path"], ["first_seen_at", "n_events"]).select(
        "path", "first_seen_at", F.col("n_events").cast("bigint")
    )


# ---- file stability ----------------------------------------------------------------


def decide_stability(
    times: list[int], sizes: list, stable_polls: int = STABLE_POLLS, timeout_us: int = STABILITY_TIMEOUT_SECONDS * SECOND_US
):
    """Stability decision of one file from its polls (epoch microseconds, sizes with
    None for a missing file); same rules as the batch ``file_stability``."""
    order = sorted(range(len(times)), key=lambda k: times[k])
    if not order:
        return "pending", None, None
    t0 = times[order[0]]
    limit = t0 + timeout_us
    prev = None
    run = 0
    last = None
    for k in order:
        t, s = times[k], sizes[k]
        if s is not None:
            run = run + 1 if prev is not None and s == prev else 1
            prev = s
            last = s
            if run == stable_polls and t <= limit:
                return "stable", t, s
        if t > limit:
            return "unstable", t, last
    return "pending", None, last


STABILITY_OUT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("decided_at_us", T.LongType()),
        T.StructField("size", T.LongType()),
    ]
)
STABILITY_STATE = T.StructType(
    [
        T.StructField("times", T.ArrayType(T.LongType())),
        T.StructField("sizes", T.ArrayType(T.LongType())),
    ]
)


def bounded_polls(times: list[int], sizes: list) -> tuple[list[int], list]:
    """The polls in order, up to the first one past the timeout. Later ones cannot change the
    decision, not even when an earlier first poll arrives late."""
    polls = sorted(zip(times, sizes), key=lambda poll: poll[0])
    if polls:
        limit = polls[0][0] + STABILITY_TIMEOUT_SECONDS * SECOND_US
        polls = polls[: sum(t <= limit for t, _ in polls) + 1]
    return [t for t, _ in polls], [size for _, size in polls]


def _stability_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # The decision is recomputed from the path's polls, so it does not depend on how they
    # were split into batches or ordered.
    times, sizes = ([], [])
    if state.exists:
        old = state.get
        times, sizes = list(old[0]), list(old[1])
    seen = set(times)
    for pdf in batches:
        for t, s in zip(pdf["polled_us"].tolist(), pdf["size"].tolist()):
            t = int(t)
            if t in seen:
                continue
            seen.add(t)
            times.append(t)
            sizes.append(None if s is None or pd.isna(s) else int(s))
    times, sizes = bounded_polls(times, sizes)
    state.update((times, sizes))
    status, at, size = decide_stability(times, sizes)
    yield pd.DataFrame({"path": [key[0]], "status": [status], "decided_at_us": [at], "size": [size]}).astype(
        {"decided_at_us": "Int64", "size": "Int64"}
    )


def file_stability_stream(polls_stream: DataFrame) -> DataFrame:
    """Streaming stability decisions per path, judged on poll times (event time). State holds
    a path's polls up to its timeout, so a decision stays and no late poll is refused."""
    polls = polls_stream.select("path", F.unix_micros("polled_at").alias("polled_us"), "size")
    out = polls.groupBy("path").applyInPandasWithState(
        _stability_update, STABILITY_OUT, STABILITY_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return out.select("path", "status", F.timestamp_micros("decided_at_us").alias("decided_at"), "size")


def run_file_stability(polls_stream: DataFrame, out: str, checkpoint: str) -> None:
    q = (
        file_stability_stream(polls_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _append_changelog(df, batch_id, out))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_file_stability(spark: SparkSession, out: str) -> DataFrame:
    log = read_stored(spark, out, STABILITY_LOG, by_day=False)
    return latest_per_key(log, ["path"], ["status", "decided_at", "size"])


# ---- readings rollup ---------------------------------------------------------------


# A key's stored row before the stream touched it; ``_stored`` is false where there was none.
FIRST_TOUCHED = T.StructType([*READINGS.fields, T.StructField("_stored", T.BooleanType())])

class ReadingsRollup:
    """Upserts each micro-batch of decoded samples into a day-partitioned readings table.

    Folders under ``folder``: ``readings`` (the table), ``samples`` (every sample
    received, by UTC day), ``base`` (for each key the stream touched, the stored row as
    it was before, or a mark that there was none). For the (minute, device) keys of a batch, the rollup is
    recomputed from all samples of those keys and merged into the base rows, so a
    key's row never counts a sample twice, whatever batch carried it or how late."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.readings = f"{folder}/readings"
        self.samples = f"{folder}/samples"
        self.base = f"{folder}/base"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        staging = f"{self.folder}/staging/{batch_id}-{uuid.uuid4().hex}"
        batch = batch.withColumn("day", day_of(bucket_start("ts", MINUTE_US)))
        keys = loads.stage(
            batch.select(bucket_start("ts", MINUTE_US).alias("datetime"), "du_id", "day").distinct(),
            f"{staging}/keys",
        )
        days = keys.select("day").distinct()
        day_values = loads.day_list(days)
        if not day_values:
            return
        batch.write.mode("append").partitionBy("day").parquet(self.samples)
        samples = read_stored(spark, self.samples, SAMPLES).filter(F.col("day").isin(day_values))
        samples = samples.withColumn("datetime", bucket_start("ts", MINUTE_US)).join(
            keys.select(*KEY), KEY, "left_semi"
        )
        rollup = rollup_readings(samples.select("ts", "du_id", "temperature", "voltage", "file_name"))
        stored = loads._stored_days(spark, self.readings, days).select(*READINGS_COLUMNS)
        # Keys touched for the first time: remember their stored row, or that they had
        # none, so rows this stream wrote are never taken for original ones.
        # The base folder is partitioned by day like the table, so only the batch's days
        # are read.
        known = read_stored(spark, self.base, FIRST_TOUCHED).filter(F.col("day").isin(day_values)).select(*KEY)
        first_touch = keys.select(*KEY, "day").join(known, KEY, "left_anti")
        originals = stored.withColumn("_stored", F.lit(True))
        new_base = first_touch.join(originals, KEY, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
        loads.stage(new_base, f"{staging}/new_base").write.mode("append").partitionBy("day").parquet(self.base)
        base_rows = (
            read_stored(spark, self.base, FIRST_TOUCHED)
            .filter(F.col("day").isin(day_values))
            .filter("_stored")
            .join(keys.select(*KEY), KEY, "left_semi")
        )
        merged = loads.stage(merge_readings(base_rows.select(*READINGS_COLUMNS), rollup), f"{staging}/merged")
        rest = stored.join(keys.select(*KEY), KEY, "left_anti")
        new_days = loads.stage(rest.unionByName(merged.select(*READINGS_COLUMNS)), f"{staging}/days")
        write_by_day(new_days, self.readings, KEY, what="readings")


def run_readings_rollup(samples_stream: DataFrame, folder: str, checkpoint: str) -> None:
    spark = samples_stream.sparkSession
    q = (
        samples_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ReadingsRollup(spark, folder))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---- uptime kept current -----------------------------------------------------------


class UptimeRefresh:
    """Upserts each batch of readings into the stored table and repairs stored uptime from the
    last slot before every added row, as far as the change reaches (see
    ``plans.uptime_repair``)."""

    def __init__(self, spark: SparkSession, readings_path: str, folder: str):
        self.spark = spark
        self.readings = readings_path
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        staging = f"{self.folder}/staging/{batch_id}-{uuid.uuid4().hex}"
        batch = loads.stage(batch.select(*READINGS_COLUMNS).dropDuplicates(KEY), f"{staging}/batch")
        spans = changed_spans(batch)
        if not spans:
            return
        current = loads._stored_days(spark, self.readings, batch.select(day_of("datetime").alias("day"))).select(*READINGS_COLUMNS)
        kept = current.join(batch.select(*KEY), KEY, "left_anti")
        upserted = loads.stage(kept.unionByName(batch), f"{staging}/upserted")
        write_by_day(upserted, self.readings, KEY, what="readings")
        repair_uptime(spark, self.readings, spans, f"{staging}/repair")


def run_uptime_refresh(readings_stream: DataFrame, readings_path: str, folder: str, checkpoint: str) -> None:
    spark = readings_stream.sparkSession
    q = (
        readings_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(UptimeRefresh(spark, readings_path, folder))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---- file intake ---------------------------------------------------------------------


def intake_events(arrivals_stream: DataFrame, polls_stream: DataFrame) -> DataFrame:
    """Arrival events and size polls as one stream of (kind, path, ...) rows."""
    a = arrivals_stream.select(
        F.lit("arrival").alias("kind"),
        "path",
        "reason",
        "seen_at",
        F.lit(None).cast("timestamp").alias("polled_at"),
        F.lit(None).cast("bigint").alias("size"),
    )
    p = polls_stream.select(
        F.lit("poll").alias("kind"),
        "path",
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("timestamp").alias("seen_at"),
        "polled_at",
        "size",
    )
    return a.unionByName(p)


# Per file name: its paths with their polls (as in STABILITY_STATE), whether each has arrived,
# and what was told of it last.
INTAKE_STATE = T.StructType(
    [
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("times", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("sizes", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("arrived", T.ArrayType(T.BooleanType())),
        T.StructField("told", T.ArrayType(T.StringType())),
    ]
)
DECISIONS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("decided_at_us", T.LongType()),
        # True for the first path of the name that became stable.
        T.StructField("first_stable", T.BooleanType()),
    ]
)


def _intake_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    files = {}
    if state.exists:
        files = {path: [list(times), list(sizes), arrived, told] for path, times, sizes, arrived, told in zip(*state.get)}
    for rows in batches:
        for path, kind, t, size in zip(rows["path"], rows["kind"], rows["polled_us"].tolist(), rows["size"].tolist()):
            file = files.setdefault(path, [[], [], False, ""])
            if kind == "arrival":
                file[2] = True
            elif int(t) not in file[0]:
                file[0].append(int(t))
                file[1].append(None if pd.isna(size) else int(size))
    known = any(file[3].startswith("stable") for file in files.values())
    out = []
    for path in sorted(files):
        times, sizes, arrived, told = file = files[path]
        file[0], file[1] = bounded_polls(times, sizes)
        status, at, _ = decide_stability(*file[:2])
        if arrived and told != f"{status} {at}":
            first = status == "stable" and not known
            known, file[3] = known or first, f"{status} {at}"
            out.append((path, key[0], status, at, first))
    state.update((list(files), *map(list, zip(*files.values()))))
    yield pd.DataFrame(out, columns=DECISIONS.names).astype({"decided_at_us": "Int64"})


def file_decisions(events: DataFrame) -> DataFrame:
    """New stability decisions of arrived files. State is kept per file name and holds the polls
    up to each path's timeout, so a batch costs as much as the files it is about, however many
    came before."""
    rows = events.select(base_name("path").alias("filename"), "path", "kind", F.unix_micros("polled_at").alias("polled_us"), "size")
    out = rows.groupBy("filename").applyInPandasWithState(_intake_update, DECISIONS, INTAKE_STATE, "update", GroupStateTimeout.NoTimeout)
    return out.withColumn("decided_at", F.timestamp_micros("decided_at_us")).drop("decided_at_us")


class FileIntake:
    """Records the files on which a micro-batch brought a decision: their outcomes in a
    changelog, newly accepted names in the ledger once, audit entries of rejected and unstable
    files, and the cleanup manifest. Outcomes judge 'done_before' against the ledger as it was
    at start.

    The stream tells each decision once, so earlier records are not read again. Only a batch
    that is repeated after a failure compares with them.

    With ``readings_path``, newly accepted files are also decoded on the executors
    (``reader``, default CSV samples) and loaded into that readings table; a file that fails
    to decode is audited as 'failed', kept on disk and left out of the ledger."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str = RAW_FILE_PATTERN,
        readings_path: str | None = None,
        reader=None,
    ):
        self.spark = spark
        self.folder = folder
        self.pattern = pattern
        self.readings_path = readings_path
        self.reader = reader

    def __call__(self, decisions: DataFrame, batch_id: int) -> None:
        spark, folder = self.spark, self.folder
        begun = f"{folder}/begun/{batch_id}"
        repeated = _is_folder(spark, begun)
        staging = f"{folder}/staging/{batch_id}-{uuid.uuid4().hex}"
        decisions = loads.stage(decisions, f"{staging}/decisions")
        loads.stage(decisions.select("path").limit(0), begun)
        ledger_at_start = read_stored(spark, f"{folder}/ledger_at_start", PROCESSED_FILES, by_day=False)
        fresh = loads.stage(intake_status(decisions, decisions, ledger_at_start, self.pattern), f"{staging}/fresh")
        _append_changelog(fresh, batch_id, f"{folder}/outcomes")

        now = dt.datetime.now(dt.timezone.utc)
        accepted = fresh.filter("status = 'accepted'")
        if self.readings_path is not None:
            accepted = loads.load_accepted(spark, accepted, folder, self.readings_path, staging, now, self.reader)
        names = accepted.join(decisions.filter("first_stable").select("path"), "path", "left_semi")
        entries, removable = audit_entries(fresh), cleanup_manifest(accepted)
        if repeated:
            loads.append_to_ledger(spark, f"{folder}/ledger", names, now)
            loads.write_audit(spark, f"{folder}/audit", entries)
            listed = read_stored(spark, f"{folder}/manifest", loads.MANIFEST, by_day=False)
            removable = loads.stage(removable.join(listed, "raw_path", "left_anti").select(*loads.MANIFEST.names), f"{staging}/manifest")
        else:
            names.select("filename", ts_lit(now).alias("date_record")).write.mode("append").parquet(f"{folder}/ledger")
            entries.write.mode("append").partitionBy("status").parquet(f"{folder}/audit")
        removable.write.mode("append").parquet(f"{folder}/manifest")


def run_file_intake(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    pattern: str = RAW_FILE_PATTERN,
    readings_path: str | None = None,
    reader=None,
) -> None:
    spark = events.sparkSession
    q = (
        file_decisions(events).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(FileIntake(spark, folder, pattern, readings_path, reader))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    log = read_stored(spark, f"{folder}/outcomes", OUTCOMES, by_day=False)
    return latest_per_key(log, ["path"], ["filename", "status", "decided_at", "converted_name"])
