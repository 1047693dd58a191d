"""Routing and de-duplication of message envelopes.

Both topics deliver some envelopes more than once: exact copies and later
resends with the same ``msgId``. A message counts once, as its earliest
delivery. Routing filters go first so that they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ["msgId", "bizId", "msgType", "bizUniqueId", "destination", "parseData", "ingest_ts"]

# Message type of real messages; other values are heartbeats.
MESSAGE_DATA = "message_data"
# bizId of every change-feed row.
CHANGE_FEED = "ogg_data"


def dedupe_envelopes(env: DataFrame) -> DataFrame:
    """One row per ``msgId``: the earliest delivery, ties to the smaller payload.

    A single aggregation keyed on ``msgId``; its partial (map-side) phase
    collapses copies before the shuffle.
    """
    rest = [c for c in ENVELOPE_COLUMNS if c not in ("msgId", "ingest_ts", "parseData")]
    first = F.min(F.struct("ingest_ts", "parseData", *rest)).alias("_first")
    return env.groupBy("msgId").agg(first).select(
        "msgId", *[F.col(f"_first.{c}").alias(c) for c in rest], "_first.parseData", "_first.ingest_ts"
    ).select(*ENVELOPE_COLUMNS)


def route_messages(env: DataFrame, biz_ids: Iterable[str]) -> DataFrame:
    """Real messages (``msgType='message_data'``) of the given types."""
    return env.where((F.col("msgType") == MESSAGE_DATA) & F.col("bizId").isin(list(biz_ids)))


def route_changes(env: DataFrame, destinations: Iterable[str]) -> DataFrame:
    """Change-feed rows captured from the given source tables."""
    return env.where((F.col("bizId") == CHANGE_FEED) & F.col("destination").isin(list(destinations)))


def messages(port_messages: DataFrame, biz_ids: Iterable[str]) -> DataFrame:
    """Routed, de-duplicated port messages."""
    return dedupe_envelopes(route_messages(port_messages, biz_ids))


def changes(db_changes: DataFrame, destinations: Iterable[str]) -> DataFrame:
    """Routed, de-duplicated change-feed rows."""
    return dedupe_envelopes(route_changes(db_changes, destinations))
