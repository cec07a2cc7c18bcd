"""Structured Streaming jobs over arriving export files and export lines."""

from beatline.streaming.jobs import (
    day_parts_counts_stream,
    export_csv_stream,
    export_stream,
    firearm_counts_stream,
    ingest_stream,
    lines_stream,
    monthly_counts_stream,
    read_latest_counts,
)

__all__ = [
    "day_parts_counts_stream",
    "export_csv_stream",
    "export_stream",
    "firearm_counts_stream",
    "ingest_stream",
    "lines_stream",
    "monthly_counts_stream",
    "read_latest_counts",
]
