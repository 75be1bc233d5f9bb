"""Physical plans: filters and column pruning reach the scan, dimensions are broadcast,
day partitions are pruned, and no window holds a device's whole history."""

import contextlib
import datetime as dt
import io
import re
import tempfile
import uuid

import fixtures as fx
from sitepulse import jobs
from sitepulse.operators import interference, ranges, spectra
from sitepulse.sources import store
from sitepulse.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def test_series_scan_is_pruned_and_filtered(spark, sf):
    text = plan(jobs.temperature_series(spark, sf))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "readings" in line]
    assert scans
    for line in scans:
        assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in line
        assert "voltage" not in line and "ts_list" not in line and "uptime" not in line
    assert "BroadcastNestedLoopJoin" in text or "BroadcastExchange" in text


def test_spectra_axis_is_broadcast(spark, sf):
    text = plan(jobs.weighted_spectrum(spark, sf))
    assert "BroadcastHashJoin" in text and "frequencies" in text


def test_range_read_prunes_days(spark, sf):
    readings = read_table(spark, sf, "readings")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + f"/{uuid.uuid4().hex}"
    store.write_by_day(readings, path, ["datetime", "du_id"])
    start = dt.datetime(2025, 3, 3, 6, tzinfo=dt.timezone.utc)
    text = plan(store.read_range(spark, path, start, start + dt.timedelta(hours=2)))
    assert re.search(r"PartitionFilters: \[.*day", text)


def test_device_windows_are_split_by_day(spark, sf):
    for job in (jobs.uptime_streaks, jobs.time_to_next_reading, jobs.reading_gaps, jobs.series_gap_breaks):
        text = plan(job(spark, sf))
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
        assert specs
        for spec in specs:
            assert "_sp_day" in spec, spec


def test_broadcast_only_below_checked_size(spark):
    from sitepulse.operators.ranges import small

    devices = spark.range(0, 50).withColumnRenamed("id", "du_id")
    facts = spark.range(0, 1000).selectExpr("id % 50 AS du_id", "id AS v")
    assert "BroadcastExchange" in plan(facts.join(small(devices, limit=100), "du_id"))
    # above the limit the frame comes back unhinted and the planner picks the join
    assert small(devices, limit=10) is devices


# ---- partitions follow the rows ---------------------------------------------------------


def _spectra(spark, n):
    return spark.range(n).selectExpr(
        "timestamp_seconds(id * 40) AS datetime", "id % 2 AS du_id", "4 AS len", *[f"array(1D, 2D + id, 3D) AS powers_{k}" for k in range(4)], "1 AS weight", "CAST(NULL AS array<bigint>) AS ts_list"
    )


def test_spectra_are_repeated_for_choices_only_after_they_moved(spark, monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 10)
    found = spectra.spectrum_snapshots(_spectra(spark, 60), fx.frequencies(spark))
    text = plan(found)
    assert re.search(r"hashpartitioning\(du_id#\d+L?, _slot#", text) and not re.search(r"hashpartitioning\([^)]*_choice[^)]*freq", text)
    # Choices at the ends have one neighbour within a minute, all others two.
    assert found.filter("freq = 10 AND time_str <> 'All'").count() == 2 * 60


def test_interference_deals_powers_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(ranges, "TASK_ROWS", 10)
    text = plan(interference.interference_survey(_spectra(spark, 60), fx.frequencies(spark)))
    positions = len(fx.frequencies(spark).filter("len = 4").first().freq)
    assert re.search(rf"hashpartitioning\(du_id#\d+L?, channel#\d+, freq#\d+, {60 * 4 * positions // 10 + 1}\)", text)
