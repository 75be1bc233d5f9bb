"""Decoding raw environment files into sample rows on the executors.

The raw format of the detector units is not fixed here; the default decoder reads CSV
files with a header ``ts,du_id,temperature,voltage`` (ISO times, UTC). Each task
decodes the files of its slice of paths with pandas; a file that cannot be read gives
one row carrying its error instead of failing the task, so one bad file does not stop
the others.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources.tables import SAMPLES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED = T.StructType([*SAMPLES.fields, T.StructField("path", T.StringType()), T.StructField("error", T.StringType())])
SAMPLE_COLUMNS = [f.name for f in SAMPLES.fields]
FILES_PER_TASK = 8
MOST_TASKS = 10_000


def open_file(path: str):
    """The bytes of a raw file: a path with a scheme (``hdfs://``, ``s3://``, ``file:/``) is
    opened through that file system, any other as a mounted file."""
    if re.match(r"[A-Za-z][\w+.-]*:/", path):
        files, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
        return files.open_input_file(inner)
    return open(path, "rb")


def read_sample_csv(path: str) -> pd.DataFrame:
    """Samples of one CSV raw file: ts, du_id, temperature, voltage."""
    with open_file(path) as file:
        frame = pd.read_csv(file)
    missing = {"ts", "du_id", "temperature", "voltage"} - set(frame.columns)
    if missing:
        raise ValueError(f"missing columns {sorted(missing)}")
    return pd.DataFrame(
        {
            "ts": pd.to_datetime(frame["ts"], utc=True),
            "du_id": frame["du_id"].astype("int64"),
            "temperature": pd.to_numeric(frame["temperature"], errors="coerce").astype("float64"),
            "voltage": pd.to_numeric(frame["voltage"], errors="coerce").astype("float64"),
        }
    )


def _decoder(reader):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"].tolist():
                name = path.rsplit("/", 1)[-1]
                try:
                    rows = reader(path)
                    rows = rows.assign(file_name=name, path=path, error=None)
                except Exception as exc:  # a bad file is reported, not fatal
                    rows = pd.DataFrame(
                        {"ts": [pd.NaT], "du_id": [None], "temperature": [None], "voltage": [None],
                         "file_name": [name], "path": [path], "error": [f"{type(exc).__name__}: {exc}"]}
                    )
                yield rows[[f.name for f in DECODED.fields]]

    return decode


def decode_files(paths: DataFrame, reader=read_sample_csv, partitions: int | None = None) -> DataFrame:
    """Decoded sample rows (plus ``path`` and ``error``) of the files in ``paths.path``. A list of
    paths is small, whatever the files hold, so tasks are dealt by the number of files."""
    spread = paths.select("path").distinct()
    if partitions is None:
        partitions = min(-(-spread.count() // FILES_PER_TASK), MOST_TASKS)
    return spread.repartition(max(partitions, 1)).mapInPandas(_decoder(reader), DECODED)


def samples_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNull()).select(*SAMPLE_COLUMNS)


def failures_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNotNull()).select("path", "error").distinct()
