"""The SQL table functions return what the DataFrame operators return."""

import re

from sitepulse.operators import uptime
from sitepulse.plans.sql_functions import register_uptime_functions
from sitepulse.sources.tables import read_table, time_bounds


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_functions_match_operators(spark, data_dir):
    readings = read_table(spark, str(data_dir / "sf0.001"), "readings")
    register_uptime_functions(spark, readings, view="readings_for_functions")
    lo, hi = time_bounds(readings)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    args = f"TIMESTAMP'{lo:%Y-%m-%d %H:%M:%S}', TIMESTAMP'{hi:%Y-%m-%d %H:%M:%S}'"
    assert same(spark.sql("SELECT * FROM compute_uptime_series()"), uptime.uptime_streaks(readings))
    assert same(
        spark.sql(f"SELECT * FROM compute_uptime_series(TIMESTAMP'{lo:%Y-%m-%d %H:%M:%S}')"),
        uptime.uptime_streaks(readings, lo),
    )
    assert same(spark.sql("SELECT * FROM devices_uptime()"), uptime.time_to_next_reading(readings))
    assert same(
        spark.sql(f"SELECT * FROM device_uptime_in_range_all({args})"), uptime.uptime_in_range(readings, lo, hi)
    )
    assert same(spark.sql(f"SELECT * FROM get_uptimes_series({args})"), uptime.uptime_series_filled(readings, lo, hi))


def test_windows_hold_slices_only(spark, data_dir):
    readings = read_table(spark, str(data_dir / "sf0.001"), "readings")
    register_uptime_functions(spark, readings, view="readings_in_slices")
    calls = ["compute_uptime_series()", "devices_uptime()", "device_uptime_in_range_all(TIMESTAMP'2025-01-01', TIMESTAMP'2026-01-01')"]
    for call in calls:
        plan = spark.sql(f"SELECT * FROM {call}")._jdf.queryExecution().optimizedPlan().toString()
        windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
        # Each is cut into slices, or orders the summary with one row per slice.
        assert windows and all("day#" in w or "hour#" in w for w in windows)
