"""Audit and replay of the raw topics: the landed envelope table, the reject
table, message replay, arrival counts and the vessel dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.functions import json_kind
from quaytrace.operators.decode import ARRAY_TYPES, OBJECT_TYPES
from quaytrace.operators.dimensions import vessel_dimension
from quaytrace.operators.windows import tumble_count
from quaytrace.sources.envelope import CHANGE_FEED, ENVELOPE_COLUMNS, MESSAGE_DATA, dedupe_envelopes
from quaytrace.sources.tables import Tables, open_tables

ENVELOPE_TABLE_COLUMNS = [
    "msgId", "topic", "bizId", "msgType", "bizUniqueId", "destination", "parseData", "ingest_ts", "ingest_date",
    "valid_json", "copies",
]


def both_topics(t: Tables) -> DataFrame:
    """Both topics as one envelope stream with a ``topic`` column."""
    return t.port_messages.select(*ENVELOPE_COLUMNS, F.lit("message").alias("topic")).unionByName(
        t.db_changes.select(*ENVELOPE_COLUMNS, F.lit("change").alias("topic")))


def utc_date(ts: str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def envelope_table(envelopes: DataFrame) -> DataFrame:
    """One row per ``msgId``: its earliest delivery, validity, and copies in its topic.

    A single aggregation keyed on ``msgId`` (partial aggregation collapses copies map-side).
    """
    rest = ["topic", "bizId", "msgType", "bizUniqueId", "destination"]
    g = envelopes.groupBy("msgId").agg(
        F.min(F.struct("ingest_ts", "parseData", *rest)).alias("f"),
        F.count_if(F.col("topic") == "message").alias("_in_messages"),
        F.count_if(F.col("topic") == "change").alias("_in_changes"),
    )
    out = g.select(
        "msgId", *[F.col(f"f.{c}").alias(c) for c in rest], F.col("f.parseData").alias("parseData"),
        F.col("f.ingest_ts").alias("ingest_ts"),
        F.when(F.col("f.topic") == "message", F.col("_in_messages")).otherwise(F.col("_in_changes")).cast("int").alias(
            "copies"),
    )
    out = out.withColumn("ingest_date", utc_date("ingest_ts")).withColumn(
        "valid_json", F.coalesce(json_kind("parseData").isin("object", "array"), F.lit(False)))
    return out.select(*ENVELOPE_TABLE_COLUMNS)


def envelope_ingest(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Both topics landed as one de-duplicated, validated envelope table for replay and audit.

    Written partitioned by ``topic`` and ``ingest_date`` (see ``streaming.runner``).
    """
    return envelope_table(both_topics(open_tables(spark, base)))


def decode_rejects(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Envelopes of routed types whose payload is not strict JSON or has the wrong root kind."""
    t = open_tables(spark, base)
    routed = both_topics(t).where(
        ((F.col("msgType") == MESSAGE_DATA) & F.col("bizId").isin(*OBJECT_TYPES, *ARRAY_TYPES))
        | (F.col("bizId") == CHANGE_FEED)
    ).drop("topic")
    env = dedupe_envelopes(routed)
    kind = json_kind("parseData")
    wants_array = F.col("bizId").isin(*ARRAY_TYPES)
    shape_ok = F.when(wants_array, kind.isin("array", "object")).otherwise(kind == "object")
    reason = F.when(kind.isNull(), F.lit("malformed")).when(~shape_ok, F.lit("shape"))
    return env.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "msgId", "bizId", "destination", "reason", "ingest_ts")


def replay_records(envelopes: DataFrame) -> DataFrame:
    """Envelopes as keyed JSON records (``key``, ``value``); nulls are written as JSON null."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in ENVELOPE_COLUMNS if c != "ingest_ts"]), {"ignoreNullFields": "false"})
    return envelopes.select(F.col("msgId").alias("key"), value.alias("value"))


def message_replay(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Every stored port message as a keyed JSON record, repeated rows kept."""
    return replay_records(open_tables(spark, base).port_messages)


def message_count_per_window(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Delivered messages (repeats included) per ten-second window of arrival time."""
    t = open_tables(spark, base)
    return tumble_count(t.port_messages.where(F.col("msgType") == MESSAGE_DATA), "ingest_ts", "10 seconds")


def dimension_load(spark: SparkSession, base: str | Tables) -> DataFrame:
    """The vessel dimension, one row per lookup by IMO number or by English name."""
    return vessel_dimension(open_tables(spark, base).dim_entries)
