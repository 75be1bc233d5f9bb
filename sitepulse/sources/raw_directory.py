"""The raw data directory itself as a stream of file events.

Spark's ``binaryFile`` source lists the directory and emits each new file once (its
progress lives in the query checkpoint), which is what create and move
events of a directory amount to. Only path, modification time and length are
selected, so file contents are not read. Note Spark's file source skips names that
start with '.' or '_', and a file must be complete when it is listed: writers should
rename files into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of Spark's binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def directory_events(spark: SparkSession, raw_dir: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream of (path, reason, seen_at, size) for files appearing in ``raw_dir``;
    ``reason`` is 'created' and ``seen_at`` the file's modification time."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(raw_dir)
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.lit("created").alias("reason"),
        F.col("modificationTime").alias("seen_at"),
        F.col("length").alias("size"),
    )
