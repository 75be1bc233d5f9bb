"""Continuous versions of the batch operators, on Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped or failed query
resumes where it left off without reprocessing or losing input. Results go to
changelog tables written from ``foreachBatch`` and keyed by batch id; replaying a
batch after a failure writes the same rows again, and readers take the latest row
per key, so replays change nothing.
"""

from sitepulse.streaming.jobs import (
    raw_file_intake_stream_job,
    stream_active_devices_job,
    stream_file_arrivals_job,
    stream_file_stability_job,
    stream_readings_rollup_job,
    uptime_stream_refresh_job,
)

__all__ = [
    "raw_file_intake_stream_job",
    "stream_active_devices_job",
    "stream_file_arrivals_job",
    "stream_file_stability_job",
    "stream_readings_rollup_job",
    "uptime_stream_refresh_job",
]
