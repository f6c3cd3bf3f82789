"""Structured Streaming versions of the loads and counts.

Landed files are the stream: the file source remembers in its checkpoint
which files it has processed, so a restart resumes where it stopped and
``trigger(availableNow=True)`` turns a stream into an incremental catch-up
job. Late files are accepted however old; nothing uses a watermark to drop
data, so distinct-count state is kept for the whole history (use the RocksDB
state store for large histories).
"""

from alertlake.streaming.sources import file_stream
from alertlake.streaming.catchup import ingest_stream, load_micro_batch
from alertlake.streaming.counts import (
    hourly_event_counts_stream,
    read_latest_counts,
    zone_alert_counts_stream,
)
from alertlake.streaming.landing import raw_landing_stream

__all__ = [
    "file_stream",
    "ingest_stream",
    "load_micro_batch",
    "zone_alert_counts_stream",
    "hourly_event_counts_stream",
    "read_latest_counts",
    "raw_landing_stream",
]
