"""Streams over tables split into several files, run in several batches with restarts,
end where the batch operators end."""

import datetime as dt
import pathlib
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import compare, sql_for
from sitepulse.operators import intake
from sitepulse.sources.tables import read_table
from sitepulse.streaming import streams


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def split_table(spark, tables, name, parts, folder, order=None):
    """Write the table as ``parts`` files (rows shuffled by a hash, so late rows land in
    later batches) under ``folder``."""
    df = read_table(spark, tables, name)
    key = F.abs(F.xxhash64(*df.columns)) % parts if order is None else order
    df = df.withColumn("_part", key)
    for k in range(parts):
        df.filter(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/source_{name}")
    return f"{folder}/source_{name}"


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/" + uuid.uuid4().hex


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


def test_active_devices_in_batches_with_restart(spark, tables):
    folder = scratch()
    src = split_table(spark, tables, "readings", 4, folder)
    for _ in range(2):  # second run resumes from the checkpoint and adds nothing
        source = streams.table_stream(spark, src, "readings", files="part-*", files_per_batch=1)
        streams.run_active_devices(source, f"{folder}/out", f"{folder}/cp")
    compare(streams.read_active_devices(spark, f"{folder}/out"), tables, sql_for("stream_active_devices"))


def test_file_arrivals_in_batches(spark, tables):
    folder = scratch()
    src = split_table(spark, tables, "arrivals", 3, folder)
    source = streams.table_stream(spark, src, "arrivals", files="part-*", files_per_batch=1)
    streams.run_file_arrivals(source, f"{folder}/out", f"{folder}/cp")
    compare(streams.read_file_arrivals(spark, f"{folder}/out"), tables, sql_for("stream_file_arrivals"))


def test_file_stability_any_batch_split(spark, tables):
    folder = scratch()
    src = split_table(spark, tables, "polls", 5, folder)
    source = streams.table_stream(spark, src, "polls", files="part-*", files_per_batch=2)
    streams.run_file_stability(source, f"{folder}/out", f"{folder}/cp")
    got = streams.read_file_stability(spark, f"{folder}/out")
    want = intake.file_stability(read_table(spark, tables, "polls"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_readings_rollup_with_replay(spark, tables):
    folder = scratch()
    src = split_table(spark, tables, "samples", 3, folder)
    read_table(spark, tables, "readings").withColumn("day", F.to_date("datetime")).write.partitionBy("day").parquet(
        f"{folder}/readings"
    )
    source = streams.table_stream(spark, src, "samples", files="part-*", files_per_batch=1)
    streams.run_readings_rollup(source, folder, f"{folder}/cp")
    # a replay of every file under a fresh checkpoint changes nothing
    source = streams.table_stream(spark, src, "samples", files="part-*", files_per_batch=2)
    streams.run_readings_rollup(source, folder, f"{folder}/cp2")
    out = spark.read.parquet(f"{folder}/readings").drop("day")
    compare(out, tables, sql_for("environment_load"))


def test_uptime_stream_matches_full_recompute(spark, tables):
    from sitepulse.operators.uptime import refreshed_uptime
    from sitepulse.sources.tables import READINGS_COLUMNS

    folder = scratch()
    src = split_table(spark, tables, "readings", 3, folder)
    source = streams.table_stream(spark, src, "readings", files="part-*", files_per_batch=1)
    streams.run_uptime_refresh(source, f"{folder}/readings", folder, f"{folder}/cp")
    got = spark.read.parquet(f"{folder}/readings").select("datetime", "du_id", "uptime")
    # The stored uptime at the first slot is the baseline the stream continues from.
    readings = read_table(spark, tables, "readings")
    first = readings.agg(F.min("datetime")).first()[0]
    want = refreshed_uptime(readings.select(*READINGS_COLUMNS), first)
    assert got.count() == readings.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_late_row_rewrites_only_days_whose_uptime_changes(spark):
    from sitepulse.operators.uptime import refreshed_uptime
    from sitepulse.sources.tables import READINGS, READINGS_COLUMNS

    folder, day = scratch(), dt.timedelta(days=1)
    row = lambda t, device: (t, device, 20.0, 12.0, 1, None, None)
    hours = [h for h in range(9 * 24) if h != 90]  # a reading each hour; device 1 pauses on the fifth day
    rows = [row(T0 + dt.timedelta(hours=h), d) for h in hours for d in (1, 2) if d == 2 or h != 100 and h != 30]
    files = lambda: {p.name: sorted(f.name for f in p.iterdir()) for p in pathlib.Path(f"{folder}/readings").glob("day=*")}
    written = []
    # First a late row fills device 1's pause on the second day. Then one comes at a time of its own, which is a break for both.
    for batch in (rows, [row(T0 + dt.timedelta(hours=30), 1)], [row(T0 + dt.timedelta(hours=150, minutes=30), 1)]):
        before = files() if written else {}
        write_batches(spark, f"{folder}/source", READINGS, [batch])
        source = streams.table_stream(spark, f"{folder}/source", "readings", files="part-*")
        streams.run_uptime_refresh(source, f"{folder}/readings", folder, f"{folder}/cp")
        written.append({int(d[-2:]) for d, names in files().items() if names != before.get(d)})
        stored = spark.read.parquet(f"{folder}/readings").select(*READINGS_COLUMNS)
        want = {(r.datetime, r.du_id): r.uptime for r in refreshed_uptime(stored.withColumn("uptime", F.lit(None).cast("decimal(20,6)")), T0).collect()}
        assert {(r.datetime, r.du_id): r.uptime for r in stored.collect()} == want
    assert written == [set(range(1, 10)), {2, 3, 4, 5}, {7, 8, 9}]


def test_repeated_intake_batch_records_nothing_twice(spark):
    from sitepulse.sources.tables import PROCESSED_FILES

    folder = scratch()
    spark.createDataFrame([], PROCESSED_FILES).write.parquet(f"{folder}/ledger_at_start")
    rows = [(f"/raw/{n}", n, "stable", True, T0) for n in ("GP80_x_MD_a-10s-1.bin", "b.txt")] + [("/raw/c.txt", "c.txt", "unstable", False, T0)]
    decisions = spark.createDataFrame(rows, "path string, filename string, status string, first_stable boolean, decided_at timestamp")
    for _ in range(2):
        streams.FileIntake(spark, folder)(decisions, 0)
        assert [spark.read.parquet(f"{folder}/{t}").count() for t in ("ledger", "manifest", "audit")] == [1, 1, 2]
        assert {r.filename[0]: r.status for r in streams.read_outcomes(spark, folder).collect()} == {"G": "accepted", "b": "rejected", "c": "unstable"}


def test_one_name_in_two_folders_is_recorded_once(spark):
    from sitepulse.sources.tables import ARRIVALS, POLLS, PROCESSED_FILES

    folder, name = scratch(), "GP80_x_MD_a-10s-1.bin"
    for ledger in ("ledger_at_start", "ledger"):
        spark.createDataFrame([], PROCESSED_FILES).write.parquet(f"{folder}/{ledger}")
    polls = lambda path: [(path, T0 + dt.timedelta(seconds=s), 5) for s in range(4)]
    write_batches(spark, f"{folder}/a", ARRIVALS, [[(f"/{d}/{name}", "created", T0)] for d in "xy"])
    write_batches(spark, f"{folder}/p", POLLS, [polls(f"/{d}/{name}") for d in "xyz"])  # nothing arrived in folder z
    events = streams.intake_events(*[streams.table_stream(spark, f"{folder}/{t[0]}", t, files="part-*", files_per_batch=1) for t in ("arrivals", "polls")])
    streams.run_file_intake(events, folder, f"{folder}/cp")
    assert sorted((r.path[1], r.status) for r in streams.read_outcomes(spark, folder).collect()) == [("x", "accepted"), ("y", "accepted")]
    assert spark.read.parquet(f"{folder}/ledger").count() == 1 and spark.read.parquet(f"{folder}/manifest").count() == 2


def write_batches(spark, folder, schema, batches):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_decided_file_keeps_its_decision(spark):
    from sitepulse.sources.tables import POLLS

    folder = scratch()
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    # made-up polls: /raw/a is stable at 3 s and polled again long after; /raw/b times out
    stable = [("/raw/a", at(s), 100) for s in range(4)]
    write_batches(spark, f"{folder}/polls", POLLS, [
        [*stable, ("/raw/b", at(10), 1)], [("/raw/a", at(920), 100), ("/raw/b", at(400), 2)], [("/raw/a", at(90_000), 7), ("/raw/b", at(500), 2)], [("/raw/b", at(5), 1)],
    ])
    source = streams.table_stream(spark, f"{folder}/polls", "polls", files="part-*", files_per_batch=1)
    streams.run_file_stability(source, f"{folder}/out", f"{folder}/cp")
    got = streams.read_file_stability(spark, f"{folder}/out")
    want = intake.file_stability(spark.read.parquet(f"{folder}/polls")).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.path: r.status for r in got.collect()} == {"/raw/a": "stable", "/raw/b": "unstable"}


def test_directory_events_emit_each_file_once(spark):
    from sitepulse.sources.raw_directory import directory_events

    folder = scratch()
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k in range(3):
        with open(f"{raw}/GP80_20240101_MD_UD5-10s-{k}.bin", "w") as fh:
            fh.write("x" * (k + 1))
    for _ in range(2):  # the second run resumes and finds nothing new
        streams.run_file_arrivals(directory_events(spark, raw), f"{folder}/out", f"{folder}/cp")
    with open(f"{raw}/GP80_20240101_MD_UD5-10s-9.bin", "w") as fh:
        fh.write("late")
    streams.run_file_arrivals(directory_events(spark, raw), f"{folder}/out", f"{folder}/cp")
    got = {r["path"].rsplit("/", 1)[1]: r["n_events"] for r in streams.read_file_arrivals(spark, f"{folder}/out").collect()}
    assert got == {f"GP80_20240101_MD_UD5-10s-{k}.bin": 1 for k in (0, 1, 2, 9)}


def test_new_files_emitted_once_across_restarts(spark, tables):
    folder = scratch()
    src = split_table(spark, tables, "arrivals", 3, folder)
    for per_batch in (1, 2):  # a restart with another batch size resumes from the checkpoint
        source = streams.table_stream(spark, src, "arrivals", files="part-*", files_per_batch=per_batch)
        streams.run_new_files(source, f"{folder}/emitted", f"{folder}/cp")
    emitted = spark.read.parquet(f"{folder}/emitted")
    want = read_table(spark, tables, "arrivals").filter(F.col("reason").isin("created", "moved")).select("path").distinct()
    assert emitted.count() == want.count()
    assert emitted.select("path").exceptAll(want).count() == 0


def test_active_devices_count_once_and_however_late(spark):
    folder = scratch()
    rows = lambda *found: [(T0 + dt.timedelta(minutes=m), du) for m, du in found]
    # device 1 reports in every batch of the first hour; device 2's row of that hour is days late
    write_batches(spark, f"{folder}/readings", "datetime timestamp, du_id bigint", [
        rows((0, 1)), rows((20, 1)), rows((50, 1), (59, 1)), rows((7000, 1)), rows((30, 2)),
    ])
    source = streams.table_stream(spark, f"{folder}/readings", "readings", files="part-*", files_per_batch=1)
    streams.run_active_devices(source, f"{folder}/out", f"{folder}/cp")
    got = streams.read_active_devices(spark, f"{folder}/out").orderBy("time").collect()
    assert [r["count"] for r in got] == [2, 1]
