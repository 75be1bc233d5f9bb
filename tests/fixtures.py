"""Small hand-made tables with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sitepulse.sources.tables import ANTENNAS, FREQUENCIES, POLLS, READINGS, SPECTRA, TRACES

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hh, minutes=mm, seconds=ss)


# Temperatures of devices 1, 2 and 9 (9 is unregistered; 3 is registered but silent).
CELLS = {
    1: {(0, 0): 10.0, (0, 1): 20.0, (0, 2): None, (0, 3): 30.0, (0, 6): 40.0, (1, 6): 50.0},
    2: {(0, 0): 1.0, (0, 2): 2.0, (0, 3): 3.0},
    9: {(0, 6): 7.0, (1, 6): 8.0},
}


def readings(spark, uptime_until=None, uptimes=None):
    rows = []
    for du, cells in CELLS.items():
        for (hh, mm), temp in cells.items():
            t = at(hh, mm)
            up = None
            if uptimes and uptime_until is not None and t <= uptime_until:
                up = uptimes.get((du, t))
            rows.append((t, du, temp, 12.0, 1, up, None))
    return spark.createDataFrame(rows, READINGS)


def antennas(spark, ids=(1, 2, 3)):
    return spark.createDataFrame([(i, 93.9 + i / 1000, 40.9 + i / 1000, None) for i in ids], ANTENNAS)


def spectra(spark):
    rows = [
        (at(0, 0), 1, 4, [9.0, 2.0, 4.0], [1.0, 8.0, 8.0], None, None, 1, None),
        (at(0, 5), 1, 4, [9.0, 6.0], None, None, None, 3, None),
        (at(0, 5), 2, 99, [1.0, 1.0, 1.0], [1.0, 1.0, 1.0], None, None, 1, None),
    ]
    return spark.createDataFrame(rows, SPECTRA)


def frequencies(spark):
    return spark.createDataFrame([(4, [0.0, 10.0, 20.0])], FREQUENCIES)


def traces(spark):
    wave = [1.0, 0.0, -1.0, 0.0, 1.0, 0.0, -1.0, 0.0]
    return spark.createDataFrame([(at(0, 0, 5), 1, 0, wave)], TRACES)


def polls(spark, cases: dict[str, list]):
    rows = []
    for path, sizes in cases.items():
        for k, size in enumerate(sizes):
            rows.append((path, at(0, 0, k), size))
    return spark.createDataFrame(rows, POLLS)


def dec(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.000001"))
