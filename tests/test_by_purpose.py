"""Queries whose output is approximate or shaped for display, checked by purpose:
error bounds against exact answers, round trips, and planted anomalies."""

import datetime as dt

from pyspark.sql import functions as F

import fixtures as fx
from sitepulse import jobs
from sitepulse.operators import health
from sitepulse.sources.tables import READINGS, read_table


def test_approx_hourly_counts_within_bound(spark, sf):
    exact = {r["time"]: r["count"] for r in jobs.active_devices_hourly(spark, sf).collect()}
    approx = {r["time"]: r["count"] for r in jobs.active_devices_hourly_approx(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for t, n in exact.items():
        assert (approx[t] == 0) if n == 0 else abs(approx[t] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf):
    readings = read_table(spark, sf, "readings").filter(F.col("temperature").isNotNull())
    values = {}
    for r in readings.select("du_id", F.to_date("datetime").alias("day"), "temperature").collect():
        values.setdefault((r["du_id"], r["day"]), []).append(r["temperature"])
    out = jobs.temperature_quantiles_daily(spark, sf).collect()
    assert len(out) == len(values)
    for r in out:
        xs = sorted(values[(r["du_id"], r["day"])])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_series_matrix_round_trip(spark, sf):
    long = jobs.temperature_series(spark, sf)
    wide = jobs.series_matrix(spark, sf)
    ids = [c for c in wide.columns if c != "time"]
    back = wide.select("time", F.explode(F.map_from_arrays(
        F.array(*[F.lit(int(i)) for i in ids]), F.array(*[F.col(f"`{i}`") for i in ids])
    )).alias("du_id", "temperature"))
    assert back.exceptAll(long.select("time", "du_id", "temperature")).count() == 0
    assert long.select("time", "du_id", "temperature").exceptAll(back).count() == 0


def test_gauge_row_holds_each_device_percentage(spark, sf):
    row = jobs.gauge_values(spark, sf).collect()
    pct = {str(r["du_id"]): r["uptime_percentage"] for r in jobs.data_taking_pct(spark, sf).collect()}
    assert len(row) == 1 and row[0].asDict() == pct


def test_planted_anomaly_scores_highest(spark):
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(48):
        for m in range(0, 60, 10):
            t = base + dt.timedelta(hours=h, minutes=m)
            # made-up readings: a steady device with one overheated hour
            temp = 60.0 if h == 30 else 20.0 + 0.1 * (m % 20)
            rows.append((t, 5, temp, 12.0, 1, None, None))
    readings = spark.createDataFrame(rows, READINGS)
    scores = health.device_anomaly_scores(readings, fx.spectra(spark).limit(0), fx.frequencies(spark))
    top = scores.orderBy(F.col("score").desc()).first()
    assert top["hour"].replace(tzinfo=dt.timezone.utc) == base + dt.timedelta(hours=30)
    assert scores.filter(F.col("score") < 0).count() == 0


def test_gap_breaks_never_collide_with_points(spark, sf):
    out = jobs.series_gap_breaks(spark, sf)
    assert out.groupBy("time", "du_id").count().filter("count > 1").count() == 0
