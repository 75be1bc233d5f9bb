"""Day-partitioned storage of the time series and the folders jobs write into.

Parquet has no UPDATE or MERGE, so writers stage the new content of the affected days
and overwrite exactly those day folders (dynamic partition overwrite). A range read
filters on ``day`` as well as on the timestamp, so only the covered folders are listed
and scanned.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.timefn import day_of, ts_lit, utc
from sitepulse.operators.ranges import spread, spread_by_range

STORE_CONF = "sitepulse.store.dir"


class RepeatedKeyError(ValueError):
    """Raised when a write would store two rows under one key."""


def store_root(spark: SparkSession) -> str:
    """Shared folder that jobs write tables into.

    Taken from the session: ``sitepulse.store.dir`` if set, else the cluster's
    ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its tables in a scratch folder of its own.
        root = tempfile.mkdtemp(prefix="sitepulse-")
        spark.conf.set(STORE_CONF, root)
    if not root:
        raise RuntimeError(
            f"no shared folder to write to: set {STORE_CONF} or spark.checkpoint.dir"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and continue from there.

    Used where one intermediate result feeds several branches of a plan, so the branches
    read the written files instead of each recomputing it (and a lost executor recomputes
    from the files, not from the start). The checkpoint folder is the session's; only
    when it has none is one set under the store root."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        conf_dir = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(conf_dir or f"{store_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the store root for one run of a job."""
    return f"{store_root(spark)}/{name}/{uuid.uuid4().hex}"


def with_day(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    return df.withColumn("day", day_of(time_col))


def refuse_repeated_keys(df: DataFrame, keys: list[str], what: str, rows: int) -> None:
    """Raise RepeatedKeyError if two of the ``rows`` rows share a key.

    Nearly all keys are distinct, so counting them before the shuffle would only fill memory;
    they are counted after it, in partitions that follow the rows. Only a count reaches the
    driver."""
    dealt = spread(df.select(*keys), rows, *keys)
    repeated = dealt.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if repeated:
        raise RepeatedKeyError(f"{what}: a key {keys} occurs more than once")


def write_by_day(
    df: DataFrame, path: str, keys: list[str], time_col: str = "datetime", what: str = "table"
) -> None:
    """Write rows into ``path`` partitioned by UTC day, replacing only the days present
    in ``df``; refuses the write if a key repeats."""
    rows = df.count()
    refuse_repeated_keys(df, keys, what, rows)
    staged = with_day(df, time_col) if "day" not in df.columns else df
    # Range partitioning on (day, time): each task writes one or two day folders, and a
    # large day is split over several tasks instead of landing in one. Sorting by
    # device within a file gives tight du_id statistics, so device filters skip row
    # groups as well.
    sort_cols = [c for c in ("du_id", time_col) if c in staged.columns]
    (
        spread_by_range(staged, rows, "day", time_col)
        .sortWithinPartitions(*sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_range(
    spark: SparkSession,
    path: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    time_col: str = "datetime",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a day-partitioned table, keeping ``start <= time <= end``.

    The ``day`` predicate prunes folders; the timestamp predicate is pushed to Parquet."""
    df = spark.read.parquet(path) if schema is None else read_stored(spark, path, schema)
    if start is not None:
        df = df.filter(F.col("day") >= F.lit(utc(start).date())).filter(
            F.col(time_col) >= ts_lit(start)
        )
    if end is not None:
        df = df.filter(F.col("day") <= F.lit(utc(end).date())).filter(
            F.col(time_col) <= ts_lit(end)
        )
    return df


def read_stored(spark: SparkSession, path: str, schema: T.StructType, by_day: bool = True) -> DataFrame:
    """Read a table this package stored, under its known schema (plus ``day`` when it is
    day-partitioned). A folder that holds no rows yet, or does not exist yet, reads as an
    empty table."""
    full = T.StructType([*schema.fields, T.StructField("day", T.DateType())]) if by_day else schema
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def affected_days(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    return df.select(day_of(time_col).alias("day")).distinct()
