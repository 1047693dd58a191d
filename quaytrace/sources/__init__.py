"""Where the jobs read from: stored Parquet tables, message topics and text lines."""

from quaytrace.sources.tables import Tables, read_table, ENVELOPE_SCHEMA
from quaytrace.sources.envelope import (
    dedupe_envelopes,
    route_messages,
    route_changes,
    messages,
    changes,
)

from quaytrace.sources.streams import envelope_file_stream, kafka_envelope_stream, raw_value_stream, text_line_stream

__all__ = [
    "envelope_file_stream",
    "kafka_envelope_stream",
    "raw_value_stream",
    "text_line_stream",
    "Tables",
    "read_table",
    "ENVELOPE_SCHEMA",
    "dedupe_envelopes",
    "route_messages",
    "route_changes",
    "messages",
    "changes",
]
