"""Table schemas and readers for the monitoring tables.

Every table is one Parquet dataset under a tables directory, named after the table.
Readers only select and cast, so column pruning and filters still reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.timefn import SECOND_US

READINGS = T.StructType(
    [
        T.StructField("datetime", T.TimestampType(), False),
        T.StructField("du_id", T.LongType(), False),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("uptime", T.DecimalType(20, 6)),
        T.StructField("ts_list", T.ArrayType(T.LongType())),
    ]
)
SPECTRA = T.StructType(
    [
        T.StructField("datetime", T.TimestampType(), False),
        T.StructField("du_id", T.LongType(), False),
        T.StructField("len", T.IntegerType(), False),
        *[T.StructField(f"powers_{k}", T.ArrayType(T.DoubleType())) for k in range(4)],
        T.StructField("weight", T.IntegerType()),
        T.StructField("ts_list", T.ArrayType(T.LongType())),
    ]
)
FREQUENCIES = T.StructType(
    [
        T.StructField("len", T.IntegerType(), False),
        T.StructField("freq", T.ArrayType(T.DoubleType()), False),
    ]
)
ANTENNAS = T.StructType(
    [
        T.StructField("du_id", T.LongType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("altitude", T.DoubleType()),
    ]
)
SAMPLES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("du_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
    ]
)
TRACES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("du_id", T.LongType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("trace", T.ArrayType(T.DoubleType())),
    ]
)
ARRIVALS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)
POLLS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("size", T.LongType()),
    ]
)
PROCESSED_FILES = T.StructType(
    [
        T.StructField("filename", T.StringType(), False),
        T.StructField("date_record", T.TimestampType(), False),
    ]
)
LEDGER_LINES = T.StructType([T.StructField("value", T.StringType())])
# Decoded samples of each raw file; a record without ``ts`` or ``du_id`` could not be decoded.
FILE_SAMPLES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("du_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
    ]
)
# Attempts to load a raw file; ``ok`` is NULL where no result was logged.
LOAD_LOG = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "spectra": SPECTRA,
    "frequencies": FREQUENCIES,
    "antennas": ANTENNAS,
    "samples": SAMPLES,
    "traces": TRACES,
    "arrivals": ARRIVALS,
    "polls": POLLS,
    "processed_files": PROCESSED_FILES,
    "ledger_lines": LEDGER_LINES,
    "file_samples": FILE_SAMPLES,
    "load_log": LOAD_LOG,
}

# Column order of the stored readings and spectra tables.
READINGS_COLUMNS = [f.name for f in READINGS.fields]
SPECTRA_COLUMNS = [f.name for f in SPECTRA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the tables directory under its fixed schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, SCHEMAS[name])


def ensure_utc(spark: SparkSession) -> None:
    """All times of the monitoring data are UTC; text rendering and truncation follow
    the session time zone, so jobs pin it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def time_bounds(df: DataFrame, col: str = "datetime") -> tuple[dt.datetime | None, dt.datetime | None]:
    """Earliest and latest value of a timestamp column, as UTC datetimes.

    One aggregate row reaches the driver; the values travel as epoch microseconds so the
    Python process's local zone plays no part."""
    row = df.agg(
        F.min(F.unix_micros(col)).alias("lo"), F.max(F.unix_micros(col)).alias("hi")
    ).first()
    return from_epoch_us(row["lo"]), from_epoch_us(row["hi"])


def from_epoch_us(us: int | None) -> dt.datetime | None:
    if us is None:
        return None
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + dt.timedelta(microseconds=int(us))


def seconds(value: float) -> dt.timedelta:
    return dt.timedelta(microseconds=int(round(value * SECOND_US)))
