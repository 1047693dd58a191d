"""Column expressions shared by all jobs: identifier cleaning, time parsing,
flags and JSON shape tests. Every function takes and returns a Column and
stays inside Spark's code-generated expressions (no Python UDFs)."""

from quaytrace.functions.ids import (
    clean_text,
    clean_id,
    clean_imo,
    clean_keep_case,
    default_missing,
    missing_text,
)
from quaytrace.functions.times import (
    parse_millis17,
    parse_tenths15,
    parse_compact_seconds,
    parse_compact_minutes,
    parse_dashed_seconds,
    midnight_of_date8,
    parse_by_length,
    parse_tenths_else_first14,
    audit_time,
)
from quaytrace.functions.flags import (
    flag_deleted,
    flag_effective,
    transit_entry_desc,
    trace_id,
)
from quaytrace.functions.jsonshape import json_kind, looks_like_json_container

__all__ = [
    "clean_text",
    "clean_id",
    "clean_imo",
    "clean_keep_case",
    "default_missing",
    "missing_text",
    "parse_millis17",
    "parse_tenths15",
    "parse_compact_seconds",
    "parse_compact_minutes",
    "parse_dashed_seconds",
    "midnight_of_date8",
    "parse_by_length",
    "parse_tenths_else_first14",
    "audit_time",
    "flag_deleted",
    "flag_effective",
    "transit_entry_desc",
    "trace_id",
    "json_kind",
    "looks_like_json_container",
]
