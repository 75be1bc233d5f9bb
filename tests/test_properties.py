"""Random fleets spanning several UTC days (runs crossing midnight, gaps, outages,
late starts, NULL temperatures) against brute-force grid computations in Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from sitepulse.operators import availability, health, uptime
from sitepulse.sources.tables import READINGS

BASE = dt.datetime(2024, 3, 1, 22, 0, tzinfo=dt.timezone.utc)


def random_readings(seed):
    rng = random.Random(seed)
    rows = []
    for du in range(1, 5):
        t = BASE + dt.timedelta(minutes=rng.randrange(0, 30))
        while t < BASE + dt.timedelta(hours=52):
            temp = None if rng.random() < 0.1 else round(rng.uniform(-10, 40), 2)
            rows.append((t, du, temp, 12.0, 1, None, None))
            step = rng.choice([1, 1, 1, 1, 2, 3, 7, 45, 61, 200])
            t += dt.timedelta(minutes=step, seconds=rng.choice([0, 0, 0, 17]))
    # a fleet-wide silence: drop every row in one stretch
    lo, hi = BASE + dt.timedelta(hours=20), BASE + dt.timedelta(hours=21, minutes=30)
    return [r for r in rows if not lo <= r[0] < hi]


def as_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_streaks(rows, start):
    cutoff = start - dt.timedelta(minutes=15)
    present = {(r[0], r[1]) for r in rows if r[0] > cutoff}
    slots = sorted({t for t, _ in present})
    devices = sorted({r[1] for r in rows})
    out = {}
    for d in devices:
        prev_up, prev_present, prev_t = None, False, None
        for t in slots:
            here = (t, d) in present
            if not here:
                up = 0
            elif prev_t is None or not prev_present:
                up = 0
            else:
                up = prev_up + (t - prev_t).total_seconds()
            out[(as_naive(t), d)] = up
            prev_up, prev_present, prev_t = up, here, t
    return out


def brute_in_range(rows):
    slots = sorted({r[0] for r in rows})
    present = {(r[0], r[1]) for r in rows if r[2] is not None}
    span = (slots[-1] - slots[0]).total_seconds() + 60
    out = {}
    for d in sorted({r[1] for r in rows}):
        total = 0.0
        for k, t in enumerate(slots):
            if (t, d) not in present:
                continue
            if k == 0:
                total += 60
            elif (slots[k - 1], d) in present and (t - slots[k - 1]).total_seconds() < 3600:
                total += (t - slots[k - 1]).total_seconds()
        out[d] = (total, round(Decimal(repr(total * 100 / span)), 2))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_streaks_match_grid(spark, seed):
    rows = random_readings(seed)
    got = {
        (r["dt"], r["du"]): float(r["uptime"])
        for r in uptime.uptime_streaks(spark.createDataFrame(rows, READINGS), BASE).collect()
    }
    assert got == brute_streaks(rows, BASE)


@pytest.mark.parametrize("seed", [1, 2])
def test_in_range_matches_grid(spark, seed):
    rows = random_readings(seed)
    got = {
        r["du"]: (float(r["uptime_seconds"]), r["uptime_percentage"])
        for r in uptime.uptime_in_range(spark.createDataFrame(rows, READINGS)).collect()
    }
    want = brute_in_range(rows)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for k in want:
        assert abs(got[k][1] - want[k][1]) <= Decimal("0.01")


@pytest.mark.parametrize("seed", [4])
def test_next_reading_and_gaps(spark, seed):
    rows = random_readings(seed)
    df = spark.createDataFrame(rows, READINGS)
    nxt = {(r["date"], r["du"]): float(r["uptime_seconds"]) for r in uptime.time_to_next_reading(df).collect()}
    gaps = {(r["du_id"], r["gap_start"]): r["gap_seconds"] for r in health.reading_gaps(df).collect()}
    want_next, want_gaps = {}, {}
    for d in sorted({r[1] for r in rows}):
        ts = sorted(r[0] for r in rows if r[1] == d)
        for a, b in zip(ts, ts[1:] + [None]):
            want_next[(as_naive(a), d)] = (b - a).total_seconds() if b else 0.0
            if b and (b - a).total_seconds() > 600:
                want_gaps[(d, as_naive(a))] = int((b - a).total_seconds())
    assert nxt == want_next and gaps == want_gaps


@pytest.mark.parametrize("seed", [5])
def test_percentages_stay_in_bounds(spark, seed):
    rows = random_readings(seed)
    df = spark.createDataFrame(rows, READINGS)
    antennas = spark.createDataFrame([(d, 0.0, 0.0, None) for d in range(1, 7)], "du_id bigint, longitude double, latitude double, altitude double")
    for out in (availability.uptime_pct_5min(df, antennas), availability.data_taking_pct(df, antennas)):
        values = [r["uptime_percentage"] for r in out.collect()]
        assert values and all(0 <= v <= 100 for v in values)
