"""Reports on the array, its files and its spectra: boundaries, ties and hand-worked cases.
All rows are made up for the tests."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from fixtures import at
from sitepulse.functions.quantiles import exact_medians, exact_quantiles, share_rank
from sitepulse.operators import availability, file_loads, interference, neighbours, site_report, spectra
from sitepulse.sources.tables import ANTENNAS, ARRIVALS, FILE_SAMPLES, LOAD_LOG, POLLS, PROCESSED_FILES, READINGS, SPECTRA


def us(t):
    return int(t.timestamp() * 1_000_000)


def readings(spark, rows):
    """Rows of (time, device, temperature), or with a fourth value: the listed sample times."""
    return spark.createDataFrame([(r[0], r[1], r[2], 12.0, 1, None, r[3] if len(r) > 3 else None) for r in rows], READINGS)


def naive(t):
    return t.replace(tzinfo=None)


# ---- quantiles ------------------------------------------------------------------------


def test_exact_medians_and_quantiles(spark):
    rng = random.Random(4)
    groups = {
        "odd": [rng.gauss(0, 5) for _ in range(1001)], "even": [10 ** rng.uniform(-300, 300) for _ in range(1000)], "ties": [7.5] * 500 + [8.0] * 500,
        "one": [-3.0], "two": [-0.0, 4.0], "close": [20 + rng.random() * 1e-9 for _ in range(300)], "endless": [math.inf, 1.0, -math.inf],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("odd", None), ("odd", math.nan), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: r.median for r in exact_medians(df, ["k"], "v").collect()}
    assert got == {k: statistics.median(v) for k, v in groups.items()}
    for percent in (1, 50, 95, 100):
        got = {r.k: r.q for r in exact_quantiles(df, ["k"], "v", {"q": share_rank(percent)}).collect()}
        assert got == {k: sorted(v)[-(-len(v) * percent // 100) - 1] for k, v in groups.items()}


# ---- interference ---------------------------------------------------------------------


def test_interference_needs_several_raised_devices(spark):
    usual, rows = [1.0, 2.0, 3.0], []
    for device in (1, 2, 3):
        rows += [(at(h, 0), device, 4, [0.0, v, v], None, [math.nan] * 3, [], 1, None) for h, v in enumerate(usual)]
    rows += [(at(5, d), d, 4, [99.0, 8.0, 4.0 if d == 1 else 5.0], None, None, None, None, None) for d in (1, 2)]
    got = {(r.hour, r.freq): r for r in interference.interference_survey(spark.createDataFrame(rows, SPECTRA), fx.frequencies(spark)).collect()}
    # With four powers the usual one is 2.5 for devices 1 and 2, and 2 for device 3.
    assert {r.channel for r in got.values()} == {0} and len(got) == 8
    hour = naive(at(5, 0))
    assert (got[hour, 10.0].n_devices, got[hour, 10.0].n_raised, got[hour, 10.0].interference) == (2, 2, True)
    assert (got[hour, 20.0].n_raised, got[hour, 20.0].interference) == (0, False)  # exactly twice is not more
    assert got[naive(at(0, 0)), 10.0].n_devices == 3


# ---- neighbours -----------------------------------------------------------------------


def metres(a, b):
    turn = math.radians((b[1] - a[1] + 180) % 360 - 180)
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2
    return round(2 * neighbours.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h))), 3)


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_devices_match_all_pairs(spark, k):
    rng = random.Random(9)
    places = [(121.4 + rng.random() / 10, 36.1 + rng.random() / 10) for _ in range(60)]  # an array
    places += [(121.45, 36.15)] * 12  # one place
    places += [(180 - rng.random() / 50, 5.0) for _ in range(8)] + [(-180 + rng.random() / 50, 5.0) for _ in range(8)]  # date line
    places += [(rng.uniform(-180, 180), s * (90 - rng.random() / 100)) for s in (1, -1) for _ in range(8)] + [(0.0, 90.0), (77.0, 90.0)]  # poles
    places += [(rng.uniform(-180, 180), rng.uniform(-80, 80)) for _ in range(10)]  # far from all others
    places += [(10.0 + x / 1000, 0.0) for x in range(-2, 3)] + [(10.0, y / 1000) for y in (-2, -1, 1, 2)]  # equal distances
    ids = rng.sample(range(1000), len(places))
    rows = [(i, *p, None) for i, p in zip(ids, places)]
    got = {}
    for r in neighbours.nearest_devices(spark.createDataFrame(rows, ANTENNAS), k).collect():
        got.setdefault(r.du_id, []).append(r.neighbour)
    distances = {a[0]: sorted((metres(a, b), b[0]) for b in rows if b[0] != a[0]) for a in rows}
    for device, near in distances.items():
        last = near[k - 1][0]
        # Two ways to compute a distance can differ by a millimetre; ties within it are open.
        sure = {i for m, i in near if m < last - 0.002}
        assert len(got[device]) == k and sure <= set(got[device])
        assert all(metres(*[next(r for r in rows if r[0] == i) for i in (device, other)]) <= last + 0.002 for other in got[device])


def test_nearest_devices_of_a_small_array(spark):
    few = spark.createDataFrame([(3, 0.0, 0.0, None), (1, 0.0, 1.0, None), (2, 0.0, -1.0, None)], ANTENNAS)
    got = sorted((r.du_id, r.neighbour) for r in neighbours.nearest_devices(few).collect())
    assert got == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert {(r.du_id, r.neighbour) for r in neighbours.nearest_devices(few, 1).collect()} == {(1, 3), (2, 3), (3, 1)}  # 1 and 2 are equally near
    assert neighbours.nearest_devices(few.filter("du_id = 3")).count() == 0


def test_temperature_bias_is_the_median_over_hours(spark):
    antennas = spark.createDataFrame([(i, i / 1000, 0.0, None) for i in (1, 2, 3)], ANTENNAS)
    rows = [(at(h, m), d, 10.0 + h + (d == 1) * (4 + h)) for h in range(4) for m in (0, 30) for d in (1, 2, 3)]
    rows += [(at(9, 0), 1, 50.0), (at(9, 5), 2, None), (at(9, 5), 3, math.nan), (at(0, 1), 8, 99.0)]
    got = {r.du_id: r for r in neighbours.neighbour_temperature_bias(readings(spark, rows), antennas).collect()}
    assert (got[1].n_hours, got[1].bias) == (4, 5.5)
    assert got[2].n_hours == 4 and got[2].bias == pytest.approx(-2.75) and 8 not in got


# ---- spectra --------------------------------------------------------------------------


def test_a_spectrum_counts_in_every_choice_within_a_minute(spark):
    offsets = {1: 0.0, 2: 60.0, 3: 60.4, 4: 120.4, 5: 121.0}
    rows = [(at(1, 0) + dt.timedelta(seconds=s), d, 4, [0.0, 10.0 * d, 1.0], None, None, None, 1, None) for d, s in offsets.items()]
    result = spectra.spectrum_snapshots(spark.createDataFrame(rows, SPECTRA), fx.frequencies(spark))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and "Join Inner, (" in plan
    got = {}
    for r in result.filter("freq = 10").collect():
        got.setdefault(r.time_str, set()).add(r.du_id)
    expected = {"All": set(offsets)}
    for s in {int(x) for x in offsets.values()}:
        expected[(at(1, 0) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")] = {d for d, x in offsets.items() if abs(x - s) <= 60}
    assert got == expected and len(got) == 5  # devices 2 and 3 share a second


def test_corrected_power_ignores_the_scale_of_temperature(spark):
    rng = random.Random(2)
    rows, temperatures = [], []
    for i in range(40):
        t, temp = at(i // 2, 30 * (i % 2)), rng.uniform(-5, 40)
        rows.append((t, 1, 4, [0.0, 10 ** (temp / 50), 0.0], [0.0, 3.0, 4.0], [0.0] * 3, None, 1, None))
        temperatures += [(t - dt.timedelta(seconds=60), 1, temp), (t + dt.timedelta(seconds=60), 1, -99.0), (t + dt.timedelta(seconds=61), 1, 77.0)]
    rows.append((at(23, 0), 2, 4, [0.0, 1.0, 1.0], None, None, None, 1, None))
    table = spark.createDataFrame(rows, SPECTRA)
    for shift in (0, 1000):
        warm = readings(spark, [(t, d, x + shift) for t, d, x in temperatures])
        got = spectra.temperature_corrected_power(table, fx.frequencies(spark), warm).collect()
        first = [r for r in got if (r.du_id, r.channel) == (1, 0)]
        # The earlier of two equally near readings counts, so all of the drift is explained.
        assert len(first) == 40 and max(r.corrected_db for r in first) - min(r.corrected_db for r in first) < 1e-6
        assert all(r.corrected_db == pytest.approx(r.power_db) for r in got if r.channel == 1)
        assert [(r.temperature, r.corrected_db) for r in got if r.du_id == 2] == [(None, None)]
        assert {r.channel for r in got} == {0, 1}


# ---- files ----------------------------------------------------------------------------


def test_load_audit_finds_samples_in_any_reading(spark):
    t = [at(3, 0, s) for s in range(5)]
    rows = [("a", t[0], 1), ("a", t[0], 1), ("a", t[1], 1), ("b", t[2], 1), ("b", t[3], 1), ("c", t[4], 1), ("c", t[0], 2)]
    rows += [("d", t[0], 1), ("d", None, 1), ("d", None, 1), ("e", None, None)]
    files = spark.createDataFrame([(*r, 1.0, 1.0) for r in rows], FILE_SAMPLES)
    stored = readings(spark, [(at(9, 0), 1, 1.0, [us(t[1]), us(t[2]), us(t[0]), us(at(7, 0))]), (at(3, 0), 2, 1.0, None), (at(4, 0), 2, 1.0, [us(at(4, 0))])])
    got = {r.path: tuple(r)[1:] for r in file_loads.file_load_audit(files, stored).collect()}
    assert got == {
        "a": (2, 2, 0, None, None, "complete"), "b": (2, 1, 0, naive(t[3]), naive(t[3]), "partial"), "c": (2, 0, 0, naive(t[0]), naive(t[4]), "missing"),
        "d": (1, 1, 2, None, None, "damaged"), "e": (0, 0, 1, None, None, "damaged"),
    }


def test_only_hours_with_file_samples_are_taken_apart(spark):
    stored = readings(spark, [(at(1, 0), 1, 1.0, [us(at(1, 0)), us(at(2, 0))]), (at(1, 0), 2, 1.0, [us(at(1, 0))])])
    hours = spark.createDataFrame([(1, us(at(1, 0)) // 3_600_000_000)], "du_id long, hour long")
    assert [tuple(r) for r in file_loads.listed_samples(stored, hours).collect()] == [(1, us(at(1, 0)))]


def test_latency_counts_the_first_success_after_arrival(spark):
    name = lambda i: f"/raw/GP80_x_MD_y-10s-{i}.bin"
    day2 = dt.timedelta(days=1)
    arrived = [(name(i), "created", at(1, 0)) for i in range(4)] + [(name(0), "moved", at(2, 0)), ("/raw/other.txt", "created", at(1, 0)), (name(9), None, at(1, 0) + day2)]
    log = [
        (name(0), at(0, 59), True), (name(0), at(1, 0), True), (name(0), at(1, 1), True),  # before, at and after its arrival
        (name(1), at(1, 5), False), (name(1), at(1, 10), True), (name(2), at(1, 5), None), (name(2), at(0, 1), True), ("/raw/other.txt", at(1, 1), True),
    ]
    polls = spark.createDataFrame([(name(1), at(1, 0, s), 5) for s in range(1, 6)], POLLS)
    result = file_loads.intake_latency_daily(spark.createDataFrame(arrived, ARRIVALS), polls, spark.createDataFrame(log, LOAD_LOG))
    got = {str(r.day): tuple(r)[1:] for r in result.collect()}
    assert got == {"2024-01-01": (4, 2, 1, 4.0, 0.0, 600.0, 600.0), "2024-01-02": (1, 0, 0, None, None, None, None)}


# ---- site -----------------------------------------------------------------------------


def test_an_outage_over_several_days_adds_up(spark):
    end = at(7, 30) + dt.timedelta(days=3)
    rows = readings(spark, [(at(23, 0), 1, 20.0), (end, 1, None), (end, 9, 20.0), (end + dt.timedelta(seconds=600), 1, 1.0)])
    nothing = [spark.createDataFrame([], s) for s in (SPECTRA, ARRIVALS, POLLS, PROCESSED_FILES)]
    got = site_report.site_daily_report(rows, fx.antennas(spark, (1, 2)), *nothing).orderBy("day").collect()
    assert [r.outage_seconds for r in got] == [3600.0, 86400.0, 86400.0, 27000.0]
    assert sum(r.outage_seconds for r in got) == (end - at(23, 0)).total_seconds()
    assert [(r.n_reporting, r.n_silent, r.n_unregistered) for r in got] == [(1, 1, 0), (0, 2, 0), (0, 2, 0), (1, 1, 1)]
    assert [r.taking_pct for r in got] == pytest.approx([100 / 1440 / 2, 0, 0, 100 / 1440 / 2])


def test_live_periods(spark):
    minutes = {1: [*range(58, 70), 90, 91], 2: [*range(60, 64), *range(65, 72)], 3: [], 4: [60, 62, 64, 66]}
    rows = readings(spark, [(at(0, 0) + dt.timedelta(minutes=m), d, None) for d, ms in minutes.items() for m in ms] + [(at(1, 0), 99, 1.0), (at(1, 1), 99, 1.0)])
    span = lambda r: (r.period_start, r.period_end, r.seconds, r.min_devices, r.max_devices, r.device_seconds)
    clock = lambda m: naive(at(0, 0) + dt.timedelta(minutes=m))
    live = lambda percent, gap=120: sorted(span(r) for r in availability.array_live_periods(rows, fx.antennas(spark, (1, 2, 3, 4)), percent, gap).collect())
    assert live(75) == [(clock(60), clock(66), 360.0, 3, 3, 1080.0)]
    assert live(50) == [(clock(60), clock(69), 540.0, 2, 3, 1440.0)]
    assert live(50, gap=60) == [(clock(60), clock(63), 180.0, 2, 2, 360.0), (clock(65), clock(69), 240.0, 2, 2, 480.0)]
    assert live(0)[-1] == (clock(90), clock(91), 60.0, 1, 1, 60.0) and live(100) == []
