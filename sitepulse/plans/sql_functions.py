"""The uptime computations as SQL table functions.

``register_uptime_functions`` exposes a readings DataFrame as a temporary view and
creates four temporary SQL table functions over it, so analysts can write
``SELECT * FROM compute_uptime_series()`` in Spark SQL:

- ``compute_uptime_series(start)``: seconds since each device's run began, on the
  slots x devices grid (default start 2024-01-01 00:00 UTC);
- ``device_uptime_in_range_all(start, end)``: credited seconds and share per device;
- ``devices_uptime()``: seconds to each device's next reading;
- ``get_uptimes_series(start, end)``: stored uptime on the grid, 0 where missing.

No window holds a device's whole history: rows are put in order within slices of a day (of an
hour for the fleet's reading times), and a summary with one row per slice links the slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.functions.ordered import KEYED_SLICE_US, UNKEYED_SLICE_US

SECONDS = "CAST(CAST(unix_micros({a}) - unix_micros({b}) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(20,6))"

# {out} is {rows} with {name}: the previous (LAG) or next (LEAD) datetime of the same {key}.
NEIGHBOUR = """
{out}_in AS (
    SELECT *, {way}(datetime) OVER (PARTITION BY {key}{slice} ORDER BY datetime) AS {name}_in FROM {rows}),
{out}_slices AS (
    SELECT {key}{slice} AS slice_no, {way}({edge}(datetime)) OVER ({by_key}ORDER BY {slice}) AS {name}_over
    FROM {rows} GROUP BY {key}{slice}),
{out} AS (
    SELECT i.*, COALESCE({name}_in, {name}_over) AS {name}
    FROM {out}_in i JOIN {out}_slices s ON {same_key}i.{slice} = s.slice_no)"""


def neighbour(rows: str, out: str, name: str, way: str = "LAG", key: str = "") -> str:
    """Common table expressions that add the previous or next datetime to ``rows``, which
    have the column ``day`` (with ``key``) or ``hour``."""
    return NEIGHBOUR.format(
        rows=rows, out=out, name=name, way=way, edge="MAX" if way == "LAG" else "MIN", slice="day" if key else "hour",
        key=f"{key}, " if key else "", by_key=f"PARTITION BY {key} " if key else "", same_key=f"i.{key} = s.{key} AND " if key else "",
    )


SLICES = f"unix_micros(datetime) DIV {KEYED_SLICE_US} AS day, unix_micros(datetime) DIV {UNKEYED_SLICE_US} AS hour"

COMPUTE_UPTIME_SERIES = """
CREATE OR REPLACE TEMPORARY FUNCTION compute_uptime_series(
    start TIMESTAMP DEFAULT TIMESTAMP'2024-01-01 00:00:00')
RETURNS TABLE (dt TIMESTAMP, du BIGINT, uptime DECIMAL(20,6))
RETURN
WITH rows AS (
    SELECT datetime, du_id, """ + SLICES + """ FROM {view} WHERE datetime > start - INTERVAL 15 MINUTES),
times AS (SELECT DISTINCT datetime, hour FROM rows),""" + neighbour("times", "slots", "prev_slot") + "," + neighbour(
    "rows", "dev", "prev_row", key="du_id"
) + """,
marked AS (
    SELECT r.datetime, r.du_id, r.day,
           CASE WHEN s.prev_slot IS NULL OR r.prev_row IS NULL OR r.prev_row <> s.prev_slot THEN r.datetime END AS fresh
    FROM dev r JOIN slots s ON r.datetime = s.datetime),
started AS (
    SELECT du_id, day, MAX(MAX(fresh)) OVER (PARTITION BY du_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM marked GROUP BY du_id, day),
in_day AS (
    SELECT datetime, du_id, day,
           MAX(fresh) OVER (PARTITION BY du_id, day ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
    FROM marked),
runs AS (
    SELECT i.datetime, i.du_id, COALESCE(i.latest, b.before) AS run_start
    FROM in_day i JOIN started b ON i.du_id = b.du_id AND i.day = b.day),
devices AS (SELECT DISTINCT du_id FROM {view})
SELECT s.datetime AS dt, d.du_id AS du,
       COALESCE(""" + SECONDS.format(a="r.datetime", b="r.run_start") + """, CAST(0 AS DECIMAL(20,6))) AS uptime
FROM times s CROSS JOIN devices d
LEFT JOIN runs r ON r.datetime = s.datetime AND r.du_id = d.du_id
"""

DEVICE_UPTIME_IN_RANGE_ALL = """
CREATE OR REPLACE TEMPORARY FUNCTION device_uptime_in_range_all(start TIMESTAMP, `end` TIMESTAMP)
RETURNS TABLE (du BIGINT, uptime_seconds DECIMAL(20,6), uptime_percentage DECIMAL(20,2))
RETURN
WITH rows AS (SELECT datetime, du_id, temperature, """ + SLICES + """ FROM {view} WHERE datetime BETWEEN start AND `end`),
times AS (SELECT DISTINCT datetime, hour FROM rows),""" + neighbour("times", "slots", "prev_slot") + """,
measured AS (SELECT datetime, du_id, day FROM rows WHERE temperature IS NOT NULL),""" + neighbour(
    "measured", "present", "prev_row", key="du_id"
) + """,
earned AS (
    SELECT p.du_id,
           CASE WHEN s.prev_slot IS NULL THEN CAST(60 AS DECIMAL(20,6))
                WHEN p.prev_row = s.prev_slot
                     AND unix_micros(p.datetime) - unix_micros(s.prev_slot) < 3600000000
                THEN """ + SECONDS.format(a="p.datetime", b="s.prev_slot") + """
                ELSE CAST(0 AS DECIMAL(20,6)) END AS sec
    FROM present p JOIN slots s ON p.datetime = s.datetime),
span AS (
    SELECT """ + SECONDS.format(a="MAX(datetime)", b="MIN(datetime)") + """ + 60 AS duration FROM rows),
per_device AS (SELECT du_id, SUM(sec) AS sec FROM earned GROUP BY du_id),
devices AS (SELECT DISTINCT du_id FROM {view})
SELECT d.du_id AS du,
       CAST(COALESCE(p.sec, 0) AS DECIMAL(20,6)) AS uptime_seconds,
       CASE WHEN sp.duration IS NULL OR sp.duration = 0 THEN CAST(0 AS DECIMAL(20,2))
            ELSE CAST(ROUND(CAST(COALESCE(p.sec, 0) AS DECIMAL(20,6)) * 100 / sp.duration, 2) AS DECIMAL(20,2))
       END AS uptime_percentage
FROM devices d LEFT JOIN per_device p ON p.du_id = d.du_id CROSS JOIN span sp
"""

DEVICES_UPTIME = """
CREATE OR REPLACE TEMPORARY FUNCTION devices_uptime()
RETURNS TABLE (date TIMESTAMP, du BIGINT, uptime_seconds DECIMAL(20,6))
RETURN
WITH rows AS (SELECT datetime, du_id, """ + SLICES + " FROM {view})," + neighbour("rows", "dev", "next_row", "LEAD", "du_id") + """
SELECT datetime AS date, du_id AS du,
       COALESCE(""" + SECONDS.format(a="next_row", b="datetime") + """, CAST(0 AS DECIMAL(20,6))) AS uptime_seconds
FROM dev
"""

GET_UPTIMES_SERIES = """
CREATE OR REPLACE TEMPORARY FUNCTION get_uptimes_series(start TIMESTAMP, `end` TIMESTAMP)
RETURNS TABLE (dt TIMESTAMP, du STRING, uptime DECIMAL(20,6))
RETURN
WITH rows AS (SELECT datetime, du_id, uptime FROM {view} WHERE datetime BETWEEN start AND `end`),
slots AS (SELECT DISTINCT datetime FROM rows),
devices AS (SELECT DISTINCT du_id FROM {view})
SELECT s.datetime AS dt, CAST(d.du_id AS STRING) AS du,
       CAST(COALESCE(r.uptime, 0) AS DECIMAL(20,6)) AS uptime
FROM slots s CROSS JOIN devices d
LEFT JOIN rows r ON r.datetime = s.datetime AND r.du_id = d.du_id
"""

FUNCTIONS = [COMPUTE_UPTIME_SERIES, DEVICE_UPTIME_IN_RANGE_ALL, DEVICES_UPTIME, GET_UPTIMES_SERIES]


def register_uptime_functions(spark: SparkSession, readings: DataFrame, view: str = "readings") -> None:
    """Register ``readings`` as a temporary view and the four table functions over it."""
    readings.createOrReplaceTempView(view)
    for body in FUNCTIONS:
        spark.sql(body.replace("{view}", view))
