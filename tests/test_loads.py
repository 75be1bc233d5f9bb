"""Loads and write-backs: repeat loads change nothing, repeated keys are refused, and
only the affected day folders are rewritten."""

import datetime as dt
import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oracle import compare, sql_for
from sitepulse.operators import uptime
from sitepulse.plans import loads
from sitepulse.sources import store
from sitepulse.sources.tables import READINGS_COLUMNS, SPECTRA_COLUMNS, read_table

KEY = ["datetime", "du_id"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/" + uuid.uuid4().hex


def day_files(path):
    return {p.name: {f.name: f.stat().st_mtime_ns for f in p.iterdir()} for p in Path(path).iterdir() if p.name.startswith("day=")}


def test_environment_load_twice_changes_nothing(spark, tables):
    base = folder()
    store.write_by_day(read_table(spark, tables, "readings"), f"{base}/readings", KEY)
    samples = read_table(spark, tables, "samples")
    loads.load_environment(spark, f"{base}/readings", samples, f"{base}/s1")
    first = spark.read.parquet(f"{base}/readings").select(*READINGS_COLUMNS)
    compare(first, tables, sql_for("environment_load"))
    before = day_files(f"{base}/readings")
    loads.load_environment(spark, f"{base}/readings", samples, f"{base}/s2")
    second = spark.read.parquet(f"{base}/readings").select(*READINGS_COLUMNS)
    compare(second, tables, sql_for("environment_load"))
    assert set(day_files(f"{base}/readings")) == set(before)


def test_only_affected_days_rewritten(spark, tables):
    base = folder()
    readings = read_table(spark, tables, "readings")
    store.write_by_day(readings, f"{base}/readings", KEY)
    before = day_files(f"{base}/readings")
    last_day = readings.select(F.max(F.to_date("datetime"))).first()[0]
    late = read_table(spark, tables, "samples").filter(F.to_date("ts") == F.lit(last_day))
    loads.load_environment(spark, f"{base}/readings", late, f"{base}/s")
    after = day_files(f"{base}/readings")
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed <= {f"day={last_day}"}
    assert len(before) == 1 or changed != set(before)


def test_repeated_key_is_refused(spark, tables):
    readings = read_table(spark, tables, "readings")
    twice = readings.unionByName(readings.limit(1))
    with pytest.raises(store.RepeatedKeyError):
        store.write_by_day(twice, f"{folder()}/readings", KEY)


def test_spectra_load_twice_changes_nothing(spark, tables):
    base = folder()
    store.write_by_day(read_table(spark, tables, "spectra"), f"{base}/spectra", KEY)
    read_table(spark, tables, "frequencies").write.parquet(f"{base}/frequencies")
    traces = read_table(spark, tables, "traces")
    loads.load_spectra(spark, f"{base}/spectra", f"{base}/frequencies", traces, f"{base}/s1")
    spark.read.parquet(f"{base}/spectra").select(*SPECTRA_COLUMNS).write.parquet(f"{base}/once")
    once = spark.read.parquet(f"{base}/once")
    axes_once = spark.read.parquet(f"{base}/frequencies").count()
    loads.load_spectra(spark, f"{base}/spectra", f"{base}/frequencies", traces, f"{base}/s2")
    twice = spark.read.parquet(f"{base}/spectra").select(*SPECTRA_COLUMNS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert spark.read.parquet(f"{base}/frequencies").count() == axes_once
    assert twice.groupBy(*KEY).count().filter("count > 1").count() == 0
    lens = twice.select("len").distinct().join(spark.read.parquet(f"{base}/frequencies"), "len", "left_anti")
    assert lens.count() == 0


def test_ledger_import_twice_appends_nothing(spark, tables):
    base = folder()
    ledger = read_table(spark, tables, "processed_files")
    ledger.write.parquet(f"{base}/ledger")
    lines = read_table(spark, tables, "ledger_lines")
    import datetime as dt

    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    names = loads.import_ledger(spark, f"{base}/ledger", lines, f"{base}/s1", now)
    compare(names, tables, sql_for("processed_ledger"))
    n = spark.read.parquet(f"{base}/ledger").count()
    assert n == ledger.count() + names.count()
    assert loads.import_ledger(spark, f"{base}/ledger", lines, f"{base}/s2", now).count() == 0
    assert spark.read.parquet(f"{base}/ledger").count() == n


def test_uptime_refresh_writes_only_from_start(spark, tables):
    base = folder()
    readings = read_table(spark, tables, "readings")
    store.write_by_day(readings, f"{base}/readings", KEY)
    loads.refresh_uptime(spark, f"{base}/readings", f"{base}/s")
    out = spark.read.parquet(f"{base}/readings").select(*READINGS_COLUMNS)
    expected = uptime.uptime_refresh(readings).select(*READINGS_COLUMNS)
    assert out.exceptAll(expected).isEmpty() and expected.exceptAll(out).isEmpty()
    assert out.count() == readings.count()


def test_registry_refusals_are_reported(spark, tables):
    base = folder()
    antennas = read_table(spark, tables, "antennas")
    # made-up bad rows: a repeated id and an impossible latitude
    first = antennas.limit(1)
    bad = spark.createDataFrame([(999999, 10.0, 95.0, None)], antennas.schema)
    stored = loads.load_registry(spark, antennas.unionByName(first).unionByName(bad), base)
    refused = {r["rule"] for r in spark.read.parquet(f"{base}/refused").collect()}
    assert refused == {"du_id_repeated", "latitude_range"}
    assert stored.count() == antennas.count() - 1


def test_refresh_finds_old_baselines(spark):
    import datetime as dt
    from decimal import Decimal

    from sitepulse.sources.tables import READINGS

    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [
        # device 1 last reported 10 days before the refresh start, device 2 the day before
        (t0, 1, 20.0, 12.0, 1, Decimal("500"), None),
        (t0 + dt.timedelta(days=9), 2, 20.0, 12.0, 1, Decimal("70"), None),
    ]
    start = t0 + dt.timedelta(days=10)
    for k in range(3):
        for d in (1, 2):
            rows.append((start + dt.timedelta(minutes=k), d, 21.0, 12.0, 1, None, None))
    base = folder()
    store.write_by_day(spark.createDataFrame(rows, READINGS), f"{base}/readings", KEY)
    loads.refresh_uptime(spark, f"{base}/readings", f"{base}/s", start)
    out = spark.read.parquet(f"{base}/readings").filter(F.col("datetime") >= F.lit(start)).collect()
    got = sorted((r["du_id"], r["datetime"], float(r["uptime"])) for r in out)
    want = sorted(
        (d, (start + dt.timedelta(minutes=k)).replace(tzinfo=None), base_up + 60.0 * k)
        for d, base_up in ((1, 500.0), (2, 70.0))
        for k in range(3)
    )
    assert got == want


def test_text_ledger_file_import(spark, tables):
    import datetime as dt

    base = folder()
    text = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/processed.txt"
    # made-up ledger lines: padding, CRLF endings, blank lines and a repeat
    with open(text, "w", newline="") as fh:
        fh.write("  GP80_a_MD_x-10s-1.bin\r\n\n\tGP80_a_MD_x-10s-2.bin \r\nGP80_a_MD_x-10s-1.bin\n   \n")
    read_table(spark, tables, "processed_files").limit(0).write.parquet(f"{base}/ledger")
    lines = loads.read_text_ledger(spark, text)
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    names = {r["filename"] for r in loads.import_ledger(spark, f"{base}/ledger", lines, f"{base}/s", now).collect()}
    assert names == {"GP80_a_MD_x-10s-1.bin", "GP80_a_MD_x-10s-2.bin"}


def test_manifest_keeps_earlier_entries(spark):
    base, now = folder(), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    schema = "path string, filename string, status string, decided_at timestamp, converted_name string"
    first = spark.createDataFrame([("/raw/a.bin", "a.bin", "accepted", now, "a.root"), ("/raw/b.bin", "b.bin", "unstable", now, None)], schema)
    second = spark.createDataFrame([("/raw/a.bin", "a.bin", "done_before", now, None), ("/raw/c.bin", "c.bin", "accepted", now, "c.root")], schema)
    for outcomes in (first, second, second):
        loads.record_intake(spark, outcomes, base, now)
    assert sorted(r.filename for r in spark.read.parquet(f"{base}/manifest").collect()) == ["a.bin", "c.bin"]


def test_intake_loads_files_and_retries_failed_ones(spark, tmp_path):
    base, now = folder(), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    header = "ts,du_id,temperature,voltage\n"
    # made-up raw files: one with a sample, one that cannot be decoded at first
    (tmp_path / "good.bin").write_text(header + "2024-01-01T00:00:10Z,5,20.0,12.5\n")
    (tmp_path / "bad.bin").write_text("no samples\n")
    schema = "path string, filename string, status string, decided_at timestamp, converted_name string"
    outcomes = spark.createDataFrame([(f"{tmp_path}/{n}.bin", f"{n}.bin", "accepted", now, f"{n}.root") for n in ("good", "bad")], schema)
    names = lambda table: sorted(r.filename for r in spark.read.parquet(f"{base}/{table}").collect())
    for _ in range(2):
        loads.record_intake(spark, outcomes, base, now, readings_path=f"{base}/readings")
        assert names("ledger") == names("manifest") == ["good.bin"]
        assert [(r.path, r.status) for r in loads.read_audit(spark, f"{base}/audit").collect()] == [(f"{tmp_path}/bad.bin", "failed")]
    (tmp_path / "bad.bin").write_text(header + "2024-01-01T00:01:10Z,5,21.0,12.5\n")
    loads.record_intake(spark, outcomes, base, now, readings_path=f"{base}/readings")
    assert names("ledger") == names("manifest") == ["bad.bin", "good.bin"]
    assert sorted((r.temperature, r.weight) for r in spark.read.parquet(f"{base}/readings").collect()) == [(20.0, 1), (21.0, 1)]


def test_raw_files_are_decoded_by_several_tasks(spark, tmp_path):
    from sitepulse.sources.raw_files import decode_files

    paths = []
    for k in range(40):
        (tmp_path / f"{k}.bin").write_text(f"ts,du_id,temperature,voltage\n2024-01-01T00:00:10Z,{k},20.0,12.5\n")
        paths.append((f"{'file:' if k % 2 else ''}{tmp_path}/{k}.bin",))
    decoded = decode_files(spark.createDataFrame(paths, "path string")).withColumn("task", F.spark_partition_id())
    rows = decoded.collect()
    assert sorted(r.du_id for r in rows) == list(range(40)) and not any(r.error for r in rows)
    assert len({r.task for r in rows}) > 1
