"""Ready-to-run jobs over a tables directory.

Each job takes ``(spark, tables_dir)``, reads the monitoring tables stored there as
``<name>.parquet``, runs one operator with its default parameters and returns the
result DataFrame. Jobs that change stored tables work on their own copy in a fresh
folder under the session's shared store (see ``sitepulse.sources.store``) and return
the table as read back after the change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import (
    availability,
    file_loads,
    health,
    intake,
    interference,
    loader,
    neighbours,
    ranges,
    series,
    site_report,
    spectra,
    uptime,
)
from sitepulse.plans import arrived_files, loads
from sitepulse.sources import store
from sitepulse.sources.tables import (
    READINGS,
    READINGS_COLUMNS,
    SPECTRA,
    SPECTRA_COLUMNS,
    ensure_utc,
    read_table,
)

KEY = ["datetime", "du_id"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---- ranges and selections -------------------------------------------------------


def readings_time_range(spark, tables_dir):
    return ranges.readings_time_range(_t(spark, tables_dir, "readings"))


def device_allowlist(spark, tables_dir):
    return ranges.device_allowlist(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def antenna_positions(spark, tables_dir):
    return ranges.antenna_positions(_t(spark, tables_dir, "antennas"))


def select_spectra(spark, tables_dir):
    return ranges.select_spectra(_t(spark, tables_dir, "spectra"))


# ---- environment series ----------------------------------------------------------


def temperature_series(spark, tables_dir):
    return series.temperature_series(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def voltage_series(spark, tables_dir):
    return series.voltage_series(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def sparse_metric_series(spark, tables_dir):
    return series.sparse_metric_series(_t(spark, tables_dir, "readings"))


def series_summary(spark, tables_dir):
    return series.series_summary(temperature_series(spark, tables_dir), "temperature")


def series_gap_breaks(spark, tables_dir):
    return series.series_gap_breaks(_t(spark, tables_dir, "readings"))


def series_matrix(spark, tables_dir):
    antennas = _t(spark, tables_dir, "antennas")
    return series.series_matrix(
        temperature_series(spark, tables_dir), "temperature", series.device_ids(antennas)
    )


def gauge_values(spark, tables_dir):
    antennas = _t(spark, tables_dir, "antennas")
    return series.gauge_values(data_taking_pct(spark, tables_dir), series.device_ids(antennas))


# ---- availability and activity ---------------------------------------------------


def active_devices_hourly(spark, tables_dir):
    return availability.active_devices_hourly(_t(spark, tables_dir, "readings"))


def active_devices_hourly_approx(spark, tables_dir):
    return availability.active_devices_hourly(_t(spark, tables_dir, "readings"), approximate=True)


def uptime_pct_5min(spark, tables_dir):
    return availability.uptime_pct_5min(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def data_taking_pct(spark, tables_dir):
    return availability.data_taking_pct(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def uptime_pct_minute_count(spark, tables_dir):
    return availability.uptime_pct_minute_count(_t(spark, tables_dir, "readings"))


def uptime_pct_half_open(spark, tables_dir):
    return availability.uptime_pct_half_open(_t(spark, tables_dir, "readings"))


def threshold_bands(spark, tables_dir):
    return availability.threshold_bands(data_taking_pct(spark, tables_dir))


def array_live_periods(spark, tables_dir):
    return availability.array_live_periods(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


# ---- uptime ------------------------------------------------------------------------


def presence_matrix(spark, tables_dir):
    return uptime.presence_matrix(_t(spark, tables_dir, "readings"))


def uptime_series_filled(spark, tables_dir):
    return uptime.uptime_series_filled(_t(spark, tables_dir, "readings"))


def uptime_baseline(spark, tables_dir):
    return uptime.uptime_baseline(_t(spark, tables_dir, "readings"))


def uptime_streaks(spark, tables_dir):
    return uptime.uptime_streaks(_t(spark, tables_dir, "readings"))


def uptime_in_range(spark, tables_dir):
    return uptime.uptime_in_range(_t(spark, tables_dir, "readings"))


def uptime_daily(spark, tables_dir):
    return uptime.uptime_daily(_t(spark, tables_dir, "readings"))


def time_to_next_reading(spark, tables_dir):
    return uptime.time_to_next_reading(_t(spark, tables_dir, "readings"))


def observation_span(spark, tables_dir):
    return uptime.observation_span(_t(spark, tables_dir, "readings"))


def _stored_readings(spark, tables_dir, job: str) -> tuple[str, str]:
    folder = store.new_folder(spark, job)
    path = f"{folder}/readings"
    store.write_by_day(_t(spark, tables_dir, "readings"), path, KEY, what="readings")
    return folder, path


def uptime_refresh(spark, tables_dir):
    """Recompute stored uptime from the first row without one and write it back."""
    folder, path = _stored_readings(spark, tables_dir, "uptime_refresh")
    loads.refresh_uptime(spark, path, f"{folder}/staging")
    return store.read_stored(spark, path, READINGS).select(*READINGS_COLUMNS)


def keyed_uptime_update(spark, tables_dir):
    """Write the streak uptimes into the stored readings of the days they cover."""
    folder, path = _stored_readings(spark, tables_dir, "keyed_uptime_update")
    loads.update_uptime_from_streaks(spark, path, f"{folder}/staging")
    return store.read_stored(spark, path, READINGS).select(*READINGS_COLUMNS)


def time_partitioned_store(spark, tables_dir):
    """Store readings by UTC day and read the middle half of the span back."""
    readings = _t(spark, tables_dir, "readings")
    lo, hi = ranges.time_bounds(readings)
    folder = store.new_folder(spark, "time_partitioned_store")
    store.write_by_day(readings, f"{folder}/readings", KEY, what="readings")
    if lo is None:
        return store.read_stored(spark, f"{folder}/readings", READINGS)
    span = hi - lo
    out = store.read_range(spark, f"{folder}/readings", lo + span * 0.25, lo + span * 0.75, schema=READINGS)
    return out.select(*READINGS_COLUMNS, "day")


# ---- fleet health ------------------------------------------------------------------


def fleet_status_report(spark, tables_dir):
    return health.fleet_status_report(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def silent_devices(spark, tables_dir):
    return health.silent_devices(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def unregistered_devices(spark, tables_dir):
    return health.unregistered_devices(
        _t(spark, tables_dir, "readings"), _t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "antennas")
    )


def reading_gaps(spark, tables_dir):
    return health.reading_gaps(_t(spark, tables_dir, "readings"))


def fleet_outages(spark, tables_dir):
    return health.fleet_outages(_t(spark, tables_dir, "readings"))


def device_health_daily(spark, tables_dir):
    return health.device_health_daily(_t(spark, tables_dir, "readings"))


def temperature_quantiles_daily(spark, tables_dir):
    return health.temperature_quantiles_daily(_t(spark, tables_dir, "readings"))


def voltage_dropouts(spark, tables_dir):
    return health.voltage_dropouts(_t(spark, tables_dir, "readings"))


def neighbour_temperature_bias(spark, tables_dir):
    return neighbours.neighbour_temperature_bias(_t(spark, tables_dir, "readings"), _t(spark, tables_dir, "antennas"))


def site_daily_report(spark, tables_dir):
    names = ("readings", "antennas", "spectra", "arrivals", "polls", "processed_files")
    return site_report.site_daily_report(*[_t(spark, tables_dir, name) for name in names])


def device_anomaly_scores(spark, tables_dir):
    return health.device_anomaly_scores(
        _t(spark, tables_dir, "readings"), _t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies")
    )


# ---- spectra -------------------------------------------------------------------------


def explode_spectra(spark, tables_dir):
    return spectra.explode_spectra(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def weighted_spectrum(spark, tables_dir):
    return spectra.weighted_spectrum(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def mean_spectrum(spark, tables_dir):
    return spectra.mean_spectrum(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def spectra_devices(spark, tables_dir):
    return spectra.spectra_devices(_t(spark, tables_dir, "spectra"))


def spectra_time_options(spark, tables_dir):
    return spectra.spectra_time_options(_t(spark, tables_dir, "spectra"))


def spectrum_hot_cold(spark, tables_dir):
    return spectra.spectrum_hot_cold(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def spectrum_daily_profile(spark, tables_dir):
    return spectra.spectrum_daily_profile(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def channel_power_series(spark, tables_dir):
    return spectra.channel_power_series(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def dead_channel_report(spark, tables_dir):
    return spectra.dead_channel_report(_t(spark, tables_dir, "spectra"))


def spectrum_peak_frequencies(spark, tables_dir):
    return spectra.spectrum_peak_frequencies(weighted_spectrum(spark, tables_dir))


def spectrum_snapshots(spark, tables_dir):
    return spectra.spectrum_snapshots(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def interference_survey(spark, tables_dir):
    return interference.interference_survey(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


def temperature_corrected_power(spark, tables_dir):
    return spectra.temperature_corrected_power(
        _t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"), _t(spark, tables_dir, "readings")
    )


def frequency_axes(spark, tables_dir):
    return spectra.frequency_axes(_t(spark, tables_dir, "spectra"), _t(spark, tables_dir, "frequencies"))


# ---- loading -------------------------------------------------------------------------


def rollup_readings(spark, tables_dir):
    return loader.rollup_readings(_t(spark, tables_dir, "samples"))


def merge_readings(spark, tables_dir):
    return loader.merge_readings(
        _t(spark, tables_dir, "readings"), loader.rollup_readings(_t(spark, tables_dir, "samples"))
    )


def trace_power_spectra(spark, tables_dir):
    return loader.trace_power_spectra(_t(spark, tables_dir, "traces"))


def merge_spectra(spark, tables_dir):
    return loader.merge_spectra(
        _t(spark, tables_dir, "spectra"), loader.trace_power_spectra(_t(spark, tables_dir, "traces"))
    )


def environment_load(spark, tables_dir):
    """Load the decoded samples into a stored copy of readings; returns the table after."""
    folder, path = _stored_readings(spark, tables_dir, "environment_load")
    loads.load_environment(spark, path, _t(spark, tables_dir, "samples"), f"{folder}/staging")
    return store.read_stored(spark, path, READINGS).select(*READINGS_COLUMNS)


def spectra_load(spark, tables_dir):
    """Load the raw traces into a stored copy of spectra and its axis table."""
    folder = store.new_folder(spark, "spectra_load")
    path = f"{folder}/spectra"
    store.write_by_day(_t(spark, tables_dir, "spectra"), path, KEY, what="spectra")
    _t(spark, tables_dir, "frequencies").write.parquet(f"{folder}/frequencies")
    loads.load_spectra(spark, path, f"{folder}/frequencies", _t(spark, tables_dir, "traces"), f"{folder}/staging")
    return store.read_stored(spark, path, SPECTRA).select(*SPECTRA_COLUMNS)


def registry_load(spark, tables_dir):
    """Validate the registry rows and store the valid ones."""
    folder = store.new_folder(spark, "registry_load")
    stored = loads.load_registry(spark, _t(spark, tables_dir, "antennas"), folder)
    return stored.select("du_id", "longitude", "latitude", "altitude")


def constraint_violations(spark, tables_dir):
    return intake.constraint_violations(
        _t(spark, tables_dir, "samples"), ["du_id", "ts"], ["temperature", "voltage"]
    )


# ---- file intake ----------------------------------------------------------------------


def route_files(spark, tables_dir):
    return intake.route_files(_t(spark, tables_dir, "arrivals"))


def unprocessed_files(spark, tables_dir):
    return intake.unprocessed_files(_t(spark, tables_dir, "arrivals"), _t(spark, tables_dir, "processed_files"))


def file_stability(spark, tables_dir):
    return intake.file_stability(_t(spark, tables_dir, "polls"))


def _outcomes(spark, tables_dir):
    return intake.raw_file_intake(
        _t(spark, tables_dir, "arrivals"), _t(spark, tables_dir, "polls"), _t(spark, tables_dir, "processed_files")
    )


def raw_file_intake(spark, tables_dir):
    """Decide every arrived file and record the outcome (ledger, audit, manifest) in a
    copy of the ledger; returns the decisions."""
    folder = store.new_folder(spark, "raw_file_intake")
    _t(spark, tables_dir, "processed_files").write.parquet(f"{folder}/ledger")
    staged = loads.record_intake(spark, _outcomes(spark, tables_dir), folder, _now())
    return staged.select("path", "filename", "status", "decided_at", "converted_name")


def ingest_audit_log(spark, tables_dir):
    """Write audit entries of rejected and unstable files (by status) and read them back."""
    folder = store.new_folder(spark, "ingest_audit_log")
    loads.write_audit(spark, f"{folder}/audit", intake.audit_entries(_outcomes(spark, tables_dir)))
    return loads.read_audit(spark, f"{folder}/audit")


def cleanup_manifest(spark, tables_dir):
    return intake.cleanup_manifest(_outcomes(spark, tables_dir))


def intake_daily_summary(spark, tables_dir):
    return intake.intake_daily_summary(_outcomes(spark, tables_dir), _t(spark, tables_dir, "arrivals"))


def processed_ledger(spark, tables_dir):
    """Import the text ledger into a copy of the ledger table; returns the new names."""
    folder = store.new_folder(spark, "processed_ledger")
    _t(spark, tables_dir, "processed_files").write.parquet(f"{folder}/ledger")
    return loads.import_ledger(
        spark, f"{folder}/ledger", _t(spark, tables_dir, "ledger_lines"), f"{folder}/staging", _now()
    )


def load_arrived_files(spark, tables_dir):
    """Load the arrived files into a stored copy of readings and record what became of them;
    returns the readings after the load."""
    folder, path = _stored_readings(spark, tables_dir, "load_arrived_files")
    _t(spark, tables_dir, "processed_files").write.parquet(f"{folder}/ledger")
    arrived = [_t(spark, tables_dir, name) for name in ("arrivals", "polls", "file_samples")]
    arrived_files.load_arrived_files(spark, folder, *arrived, _now())
    return store.read_stored(spark, path, READINGS).select(*READINGS_COLUMNS)


def file_load_audit(spark, tables_dir):
    return file_loads.file_load_audit(_t(spark, tables_dir, "file_samples"), _t(spark, tables_dir, "readings"))


def intake_latency_daily(spark, tables_dir):
    return file_loads.intake_latency_daily(*[_t(spark, tables_dir, name) for name in ("arrivals", "polls", "load_log")])


def sample_quality_report(spark, tables_dir):
    return intake.sample_quality_report(_t(spark, tables_dir, "samples"))


# ---- SQL surface -----------------------------------------------------------------------


def sql_uptime_functions(spark, tables_dir):
    """Register the uptime table functions and call the streak function with its default."""
    from sitepulse.plans.sql_functions import register_uptime_functions

    register_uptime_functions(spark, _t(spark, tables_dir, "readings"))
    return spark.sql("SELECT * FROM compute_uptime_series()")
