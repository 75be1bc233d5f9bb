"""Hand-worked cases: each expected value was derived by hand from the rules."""

import datetime as dt
from decimal import Decimal

import pytest

import fixtures as fx
from fixtures import at
from sitepulse.functions.timefn import round_half_away
from sitepulse.operators import availability, intake, series, spectra, uptime

START, END = at(0, 0), at(2, 0)


def by_device(rows, key="du", value="uptime"):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return {k: [x[value] for x in sorted(v, key=lambda x: x[0])] for k, v in out.items()}


def test_streaks_on_full_grid(spark):
    got = by_device(uptime.uptime_streaks(fx.readings(spark)).collect())
    assert got[1] == [fx.dec(x) for x in (0, 60, 120, 180, 360, 3960)]
    assert got[2] == [fx.dec(x) for x in (0, 0, 0, 60, 0, 0)]
    assert got[9] == [fx.dec(x) for x in (0, 0, 0, 0, 0, 3600)]
    assert 3 not in got


def test_uptime_in_range(spark):
    rows = {r["du"]: r for r in uptime.uptime_in_range(fx.readings(spark), START, END).collect()}
    assert (rows[1]["uptime_seconds"], rows[1]["uptime_percentage"]) == (fx.dec(300), Decimal("7.46"))
    assert (rows[2]["uptime_seconds"], rows[2]["uptime_percentage"]) == (fx.dec(120), Decimal("2.99"))
    assert (rows[9]["uptime_seconds"], rows[9]["uptime_percentage"]) == (fx.dec(0), Decimal("0.00"))
    assert set(rows) == {1, 2, 9}


def test_time_to_next_reading(spark):
    rows = uptime.time_to_next_reading(fx.readings(spark)).collect()
    got = by_device(rows, value="uptime_seconds")
    assert got[1] == [fx.dec(x) for x in (60, 60, 60, 180, 3600, 0)]
    assert got[2] == [fx.dec(x) for x in (120, 60, 0)]
    assert got[9] == [fx.dec(x) for x in (3600, 0)]


def pct(df):
    return {r["du_id"]: r["uptime_percentage"] for r in df.collect()}


def test_availability_percentages(spark):
    r, a = fx.readings(spark), fx.antennas(spark)
    assert pct(availability.uptime_pct_5min(r, a, START, END)) == pytest.approx({1: 1500 / 121, 2: 500 / 121, 3: 0.0})
    assert pct(availability.data_taking_pct(r, a, START, END)) == pytest.approx({1: 500 / 120, 2: 300 / 120, 3: 0.0})
    assert pct(availability.uptime_pct_minute_count(r, START, END)) == pytest.approx(
        {1: 500 / 121, 2: 300 / 121, 9: 200 / 121}
    )
    assert pct(availability.uptime_pct_half_open(r, START, END)) == pytest.approx(
        {1: 600 / 120, 2: 300 / 120, 9: 200 / 120}
    )


def test_zero_length_ranges(spark):
    r, a = fx.readings(spark), fx.antennas(spark)
    assert set(pct(availability.data_taking_pct(r, a, at(0, 1), at(0, 1, 30))).values()) == {None}
    assert set(pct(availability.uptime_pct_half_open(r, at(0, 1), at(0, 1))).values()) == {0.0}


def test_active_devices_and_span(spark):
    rows = availability.active_devices_hourly(fx.readings(spark), START, END).orderBy("time").collect()
    assert [x["count"] for x in rows] == [3, 2, 0]
    span = uptime.observation_span(fx.readings(spark), START, END).first()
    assert span["duration"] == fx.dec(4020)


def test_temperature_series_five_minute_buckets(spark):
    out = series.temperature_series(fx.readings(spark), fx.antennas(spark), at(0, 2, 30), at(72, 0))
    rows = {(r["du_id"], r["time"].strftime("%H:%M")): r["temperature"] for r in out.collect()}
    assert len(rows) == 9
    assert rows[(1, "00:00")] == 20.0 and rows[(1, "00:05")] == 40.0 and rows[(1, "01:05")] == 50.0
    assert rows[(2, "00:00")] == 2.0 and rows[(2, "00:05")] is None and rows[(2, "01:05")] is None
    assert all(rows[(3, t)] is None for t in ("00:00", "00:05", "01:05"))


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0049999999999997,), (-2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    assert got == [1.01, -2.68, None]


def test_refresh_continues_from_stored_uptime(spark):
    streak = {(r["du"], r["dt"]): r["uptime"] for r in uptime.uptime_streaks(fx.readings(spark)).collect()}
    r = fx.readings(spark, uptime_until=at(0, 1), uptimes={(d, t.replace(tzinfo=dt.timezone.utc)): u for (d, t), u in streak.items()})
    from_0001 = uptime.uptime_refresh(r, at(0, 1)).filter("du_id = 1").orderBy("datetime").collect()
    assert [x["uptime"] for x in from_0001] == [fx.dec(x) for x in (0, 60, 120, 180, 360, 3960)]
    from_0002 = uptime.uptime_refresh(r, at(0, 2)).filter("du_id = 1").orderBy("datetime").collect()
    assert [x["uptime"] for x in from_0002][2:] == [fx.dec(x) for x in (60, 120, 300, 3900)]


def test_gap_breaks(spark):
    out = series.series_gap_breaks(fx.readings(spark)).filter("du_id = 1 AND is_break").collect()
    assert sorted(r["time"].strftime("%H:%M") for r in out) == ["00:05", "00:08"]
    assert all(r["temperature"] is None for r in out)


def chan(df):
    return {(r["du_id"], r["freq"]): (r["chan_0"], r["chan_1"]) for r in df.collect()}


def test_weighted_and_mean_spectra(spark):
    s, f = fx.spectra(spark), fx.frequencies(spark)
    assert chan(spectra.weighted_spectrum(s, f)) == {(1, 10.0): (5.0, 2.0), (1, 20.0): (1.0, 2.0)}
    assert chan(spectra.weighted_spectrum(s, f, at=at(0, 1))) == {(1, 10.0): (2.0, 8.0), (1, 20.0): (4.0, 8.0)}
    assert chan(spectra.mean_spectrum(s, f)) == {(1, 10.0): (4.0, 8.0), (1, 20.0): (4.0, 8.0)}
    assert [r["du_id"] for r in spectra.spectra_devices(s).collect()] == [1, 2]
    assert [r[0] for r in spectra.spectra_time_options(s).collect()] == [
        "All",
        "2024-01-01 00:05:00",
        "2024-01-01 00:00:00",
    ]


def test_route_files(spark):
    names = {
        "/raw/GP80_a_MD_x-10s-1.bin": "accepted",
        "/raw/GP80_a_MD_x-10s-1.bin.part": "accepted",
        "/raw/.GP80_a_MD_x-10s-1.bin": "hidden",
        "/raw/gp80_a_MD_x-10s-1.bin": "rejected",
        "/raw/other.bin": "rejected",
        # made-up names with regex and glob metacharacters
        "/raw/GP80(x)_MD_[y]-10s-$.bin": "accepted",
        "/raw/GP80_MD_-10s\\E.bin": "rejected",
    }
    arrivals = spark.createDataFrame([(p, "created", fx.at(0, 0)) for p in names], "path string, reason string, seen_at timestamp")
    got = {r["path"]: r["route"] for r in intake.route_files(arrivals).collect()}
    assert got == names
    manifest = intake.cleanup_manifest(
        spark.createDataFrame([("/raw/GP80_a_MD_x-10s-1.bin", "GP80_a_MD_x-10s-1.bin", "accepted")], "path string, filename string, status string")
    ).first()
    assert manifest["converted_path"] == "/data/converted/GP80_a_MD_x-10s-1.root"


def test_file_stability(spark):
    cases = {
        "a": [5, 5, 5, 5],
        "b": [1, 2, 2, 2, 2],
        "c": [5, None, 5, 5, 5],
        "d": [0, 0, 0, 0],
        "e": [1, 2, 2, 2],
    }
    got = {r["path"]: r for r in intake.file_stability(fx.polls(spark, cases)).collect()}
    assert (got["a"]["status"], got["a"]["decided_at"]) == ("stable", at(0, 0, 3).replace(tzinfo=None))
    assert (got["b"]["status"], got["b"]["decided_at"]) == ("stable", at(0, 0, 4).replace(tzinfo=None))
    assert (got["c"]["status"], got["c"]["decided_at"]) == ("stable", at(0, 0, 4).replace(tzinfo=None))
    assert (got["d"]["status"], got["d"]["size"]) == ("stable", 0)
    assert (got["e"]["status"], got["e"]["decided_at"], got["e"]["size"]) == ("pending", None, 2)


def test_file_stability_timeout(spark):
    growing = {"g": list(range(310))}
    got = intake.file_stability(fx.polls(spark, growing)).first()
    assert got["status"] == "unstable" and got["decided_at"] == at(0, 5, 1).replace(tzinfo=None) and got["size"] == 301
