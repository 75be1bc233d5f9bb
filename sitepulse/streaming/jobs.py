"""Ready-to-run streaming jobs over a tables directory.

Each job streams the named tables' Parquet files from ``tables_dir`` (files already
there are the backlog), runs until the input is exhausted (``availableNow``), and
returns the final result table. Progress, state and outputs live in a fresh folder
under the session's shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.sources import store
from sitepulse.sources.tables import READINGS, READINGS_COLUMNS, ensure_utc, read_table
from sitepulse.streaming import streams

KEY = ["datetime", "du_id"]


def _folder(spark: SparkSession, name: str) -> str:
    ensure_utc(spark)
    return store.new_folder(spark, name)


def stream_active_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _folder(spark, "stream_active_devices")
    source = streams.table_stream(spark, tables_dir, "readings")
    streams.run_active_devices(source, f"{folder}/counts", f"{folder}/checkpoint")
    return streams.read_active_devices(spark, f"{folder}/counts")


def stream_file_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _folder(spark, "stream_file_arrivals")
    source = streams.table_stream(spark, tables_dir, "arrivals")
    streams.run_new_files(source, f"{folder}/new_files", f"{folder}/checkpoint_new_files")
    streams.run_file_arrivals(source, f"{folder}/arrivals", f"{folder}/checkpoint")
    return streams.read_file_arrivals(spark, f"{folder}/arrivals")


def stream_file_stability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _folder(spark, "stream_file_stability")
    source = streams.table_stream(spark, tables_dir, "polls")
    streams.run_file_stability(source, f"{folder}/stability", f"{folder}/checkpoint")
    return streams.read_file_stability(spark, f"{folder}/stability")


def stream_readings_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _folder(spark, "stream_readings_rollup")
    store.write_by_day(read_table(spark, tables_dir, "readings"), f"{folder}/readings", KEY, what="readings")
    source = streams.table_stream(spark, tables_dir, "samples")
    streams.run_readings_rollup(source, folder, f"{folder}/checkpoint")
    return store.read_stored(spark, f"{folder}/readings", READINGS).select(*READINGS_COLUMNS)


def uptime_stream_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _folder(spark, "uptime_stream_refresh")
    source = streams.table_stream(spark, tables_dir, "readings")
    streams.run_uptime_refresh(source, f"{folder}/readings", folder, f"{folder}/checkpoint")
    return store.read_stored(spark, f"{folder}/readings", READINGS).select(*READINGS_COLUMNS)


def raw_file_intake_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _folder(spark, "raw_file_intake_stream")
    ledger = read_table(spark, tables_dir, "processed_files")
    ledger.write.parquet(f"{folder}/ledger_at_start")
    ledger.write.parquet(f"{folder}/ledger")
    events = streams.intake_events(
        streams.table_stream(spark, tables_dir, "arrivals"), streams.table_stream(spark, tables_dir, "polls")
    )
    streams.run_file_intake(events, folder, f"{folder}/checkpoint")
    return streams.read_outcomes(spark, folder)
