"""Incremental jobs with Structured Streaming.

Each job reads delivered files from a landing folder as a stream, keeps its
progress in a checkpoint folder, and writes through an exactly-once sink, so
a stopped job resumes where it left off and replays never duplicate output.
"""

from huddle.streaming.jobs import (
    frames_per_minute_stream,
    latest_outcome_table,
    outcome_upsert_stream,
    read_frames_per_minute,
    read_ingested_tracking,
    tracking_ingest_stream,
)

__all__ = [
    "frames_per_minute_stream",
    "latest_outcome_table",
    "outcome_upsert_stream",
    "read_frames_per_minute",
    "read_ingested_tracking",
    "tracking_ingest_stream",
]
