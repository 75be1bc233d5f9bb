"""Loading arrived files: whole files or nothing, once, and unharmed by broken-off runs.
All files and samples are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from fixtures import at
from sitepulse.plans import arrived_files
from sitepulse.plans.loads import read_audit
from sitepulse.sources import store
from sitepulse.sources.tables import ARRIVALS, FILE_SAMPLES, POLLS, PROCESSED_FILES, READINGS

NOW = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def raw(name):
    return f"/raw/GP80_x_MD_{name}-10s-0.bin"


@pytest.fixture()
def site(spark):
    """A folder with readings of two days, an empty ledger, and files that arrived."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(at(0, 0) + d * DAY, 1, 10.0, 12.0, 1, None, None) for d in range(2)]
    store.write_by_day(spark.createDataFrame(rows, READINGS), f"{folder}/readings", ["datetime", "du_id"])
    spark.createDataFrame([], PROCESSED_FILES).write.parquet(f"{folder}/ledger")
    names = ["good", "same", "broken", "empty", "moving"]
    paths = [raw(n) for n in names] + ["/raw/notes.txt"]
    arrivals = spark.createDataFrame([(p, "created", at(1, 0)) for p in paths], ARRIVALS)
    polls = spark.createDataFrame([(p, at(1, 0, s), s if "moving" in p else 5) for p in paths for s in range(1, 6)] + [(raw("moving"), at(1, 30), 99)], POLLS)
    return folder, arrivals, polls


def samples(spark, broken_record=True):
    t = at(0, 0, 10)
    rows = [(raw("good"), t, 1, 20.0, 12.0), (raw("good"), t, 1, 20.0, 12.0), (raw("same"), t, 1, 20.0, 12.0), (raw("broken"), at(0, 5), 7, 20.0, 12.0), ("/raw/notes.txt", at(0, 6), 7, 1.0, 1.0)]
    return spark.createDataFrame(rows + [(raw("broken"), None, 7, 20.0, 12.0)] * broken_record, FILE_SAMPLES)


def stored(spark, folder):
    return sorted(tuple(r)[:5] for r in store.read_stored(spark, f"{folder}/readings", READINGS).drop("day").collect())


def names(spark, path, column):
    return sorted(r[column] for r in spark.read.parquet(path).collect())


def test_a_file_counts_as_a_whole_and_once(spark, site):
    folder, arrivals, polls = site
    before = stored(spark, folder)
    for _ in range(2):
        out = {r.path: (r.status, r.error) for r in arrived_files.load_arrived_files(spark, folder, arrivals, polls, samples(spark), NOW).collect()}
        after = stored(spark, folder)
        # One sample of each of two files: equal rows of one file count once.
        assert after[0][1:] == (1, pytest.approx(50 / 3), 12.0, 3) and after[1:] == before[1:]
        assert names(spark, f"{folder}/ledger", "filename") == [raw(n)[5:] for n in ("good", "same")]
        assert names(spark, f"{folder}/manifest", "raw_path") == [raw("good"), raw("same")]
        audit = {r.path: (r.status, r.message) for r in read_audit(spark, f"{folder}/audit").collect()}
        assert audit == {
            raw("broken"): ("failed", "1 records without time or device"), raw("empty"): ("failed", "no samples"),
            raw("moving"): ("unstable", "Unstable/timeout"), "/raw/notes.txt": ("rejected", "does not match pattern"),
        }
    assert out[raw("good")] == ("done_before", None) and out[raw("broken")][0] == "failed"
    # The file is whole at a later run.
    arrived_files.load_arrived_files(spark, folder, arrivals, polls, samples(spark, False), NOW)
    assert raw("broken")[5:] in names(spark, f"{folder}/ledger", "filename") and [r[1] for r in stored(spark, folder)] == [1, 7, 1]


def test_a_run_that_breaks_off_is_made_good(spark, site, monkeypatch):
    folder, arrivals, polls = site

    def lose_the_day(df, path, *args, **kwargs):
        # As if the run ended between removing the old day and moving the new one in.
        spark.createDataFrame([], READINGS).coalesce(1).write.mode("overwrite").parquet(f"{path}/day=2024-01-01")
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(arrived_files, "write_by_day", lose_the_day)
        with pytest.raises(RuntimeError):
            arrived_files.load_arrived_files(spark, folder, arrivals, polls, samples(spark), NOW)
    assert len(stored(spark, folder)) == 1 and names(spark, f"{folder}/ledger", "filename") == []
    arrived_files.load_arrived_files(spark, folder, arrivals, polls, samples(spark), NOW)
    after = stored(spark, folder)
    assert len(after) == 2 and after[0][1:] == (1, pytest.approx(50 / 3), 12.0, 3)
    assert len(names(spark, f"{folder}/ledger", "filename")) == 2
