"""Every job runs on tables that hold no rows (no defaults to take from the data)."""

import inspect
import tempfile

import pytest

from sitepulse import jobs, streaming
from sitepulse.sources import store
from sitepulse.sources.tables import SCHEMAS, read_table
from sitepulse.streaming import streams

JOBS = [
    fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
] + [getattr(streaming, name) for name in streaming.__all__]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/empty"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_job_on_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() >= 0


def test_stored_readings_survive_an_empty_sample_stream(spark, empty_dir, data_dir):
    readings = read_table(spark, str(data_dir / "sf0.001"), "readings")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store.write_by_day(readings, f"{folder}/readings", ["datetime", "du_id"])
    streams.run_readings_rollup(streams.table_stream(spark, empty_dir, "samples"), folder, f"{folder}/checkpoint")
    after = store.read_stored(spark, f"{folder}/readings", readings.schema).drop("day")
    assert after.count() == readings.count() > 0
    assert after.exceptAll(readings).isEmpty() and readings.exceptAll(after).isEmpty()
