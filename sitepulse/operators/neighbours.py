"""Nearest devices on the globe, and temperatures compared with them.

Positions are put on the unit sphere in space and its surrounding cube is halved again and
again. A device searches only the cells around its own, on a level fine enough to hold few
others and coarse enough to hold the nearest ones for certain. In space, the date line and
the poles are places like any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.quantiles import short_median
from sitepulse.functions.timefn import HOUR_US, bucket_start, day_of
from sitepulse.operators.ranges import small

EARTH_RADIUS_M = 6_371_000.0
#: Halvings of the cube; the last cells are about a foot wide.
LEVELS = 25
AXES = ("x", "y", "z")


def great_circle_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance in metres, to the millimetre, so that equal distances compare as equal."""
    turn = lon_b - lon_a
    turn = turn - F.round(turn / 360) * 360
    h = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(turn) / 2), 2)
    return F.round(F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M), 3)


def _on_sphere(devices: DataFrame) -> DataFrame:
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return devices.select(
        "du_id", "longitude", "latitude", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def _cells(level: Column) -> list[Column]:
    """Cell numbers of a position along the three axes; a cell is 2 / 2**level wide."""
    return [F.floor((F.col(a) + 1) * F.pow(F.lit(2.0), level - 1)).alias(f"cell_{a}") for a in AXES]


def nearest_devices(antennas: DataFrame, k: int = 5) -> DataFrame:
    """(du_id, neighbour, metres): the ``k`` other devices nearest to each device by
    great-circle distance, ties by smaller du_id; all others where there are fewer.

    Of the devices at one position only the first k + 1 can be among anyone's nearest. If a
    cell holds k + 1 of them, the k nearest of every device in it lie less than two cell
    widths away, thus in the cells around it one level up."""
    devices = _on_sphere(antennas.select(F.col("du_id").cast("bigint"), "longitude", "latitude"))
    same_place = Window.partitionBy("longitude", "latitude").orderBy("du_id")
    points = devices.withColumn("_nth", F.row_number().over(same_place)).filter(F.col("_nth") <= k + 1).drop("_nth")

    cell = ["level", *[f"cell_{a}" for a in AXES]]
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    indexed = points.select("du_id", "longitude", "latitude", *AXES, levels).select("du_id", "longitude", "latitude", "level", *_cells(F.col("level")))
    full = indexed.groupBy(*cell).agg(F.count("*").alias("_held")).filter(F.col("_held") > k).select(*cell)
    own = devices.select("du_id", *AXES, levels).select("du_id", "level", *_cells(F.col("level"))).join(small(full), cell, "left_semi")
    finest = own.groupBy("du_id").agg(F.max("level").alias("finest"))

    search = devices.join(finest, "du_id", "left").withColumn("level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)))
    search = search.select(F.col("du_id").alias("_id"), F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"), "level", *_cells(F.col("level")))
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    for a in AXES:
        search = search.withColumn("_step", F.explode(around)).withColumn(f"cell_{a}", F.col(f"cell_{a}") + F.col("_step")).drop("_step")
    pairs = search.join(indexed, cell).filter(F.col("_id") != F.col("du_id"))
    metres = great_circle_m(F.col("_lon"), F.col("_lat"), F.col("longitude"), F.col("latitude"))
    pairs = pairs.select(F.col("_id"), F.col("du_id").alias("neighbour"), metres.alias("metres"))
    nth = F.row_number().over(Window.partitionBy("_id").orderBy("metres", "neighbour"))
    return pairs.withColumn("_nth", nth).filter(F.col("_nth") <= k).select(F.col("_id").alias("du_id"), "neighbour", "metres")


def neighbour_temperature_bias(readings: DataFrame, antennas: DataFrame, k: int = 5) -> DataFrame:
    """Per registered device and UTC day: the median over the day's hours of the difference
    between its mean temperature and the median of its ``k`` nearest devices' means, and the
    number of hours behind it. A sensor that is wrong all the time shows a lasting bias,
    while weather moves the neighbours too."""
    t = F.col("temperature")
    hourly = (
        readings.filter(t.isNotNull() & ~F.isnan(t)).groupBy(F.col("du_id").alias("source"), bucket_start("datetime", HOUR_US).alias("hour"))
        .agg(F.avg("temperature").alias("mean"))
    )
    # Each hourly mean goes to the device itself and to all that have it as a neighbour.
    near = nearest_devices(antennas, k).select("du_id", F.col("neighbour").alias("source"), F.lit(False).alias("own"))
    receivers = near.unionByName(antennas.select(F.col("du_id").cast("bigint"), F.col("du_id").cast("bigint").alias("source"), F.lit(True).alias("own")))
    hours = hourly.join(small(receivers), "source").groupBy("du_id", "hour").agg(
        F.max(F.when(F.col("own"), F.col("mean"))).alias("mean"), F.collect_list(F.when(~F.col("own"), F.col("mean"))).alias("others")
    )
    difference = F.col("mean") - short_median("others")
    days = hours.select("du_id", day_of("hour").alias("day"), difference.alias("difference")).filter(F.col("difference").isNotNull())
    return days.groupBy("du_id", "day").agg(F.count("*").alias("n_hours"), short_median(F.collect_list("difference")).alias("bias"))
