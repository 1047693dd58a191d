"""Streaming sources of envelopes and raw lines.

File streams are what runs here; the Kafka source is the production path
(it needs the Spark Kafka connector on the classpath). Offsets live in the
query's checkpoint, which replaces consumer-group offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.sources.tables import ENVELOPE_SCHEMA


def envelope_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Envelopes from Parquet files arriving in a folder, with the declared schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def kafka_envelope_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Envelopes from a Kafka topic of JSON records; arrival time is the record timestamp."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    fields = ", ".join(f"{f.name} string" for f in ENVELOPE_SCHEMA.fields if f.name != "ingest_ts")
    parsed = raw.select(F.from_json(F.col("value").cast("string"), fields).alias("e"), F.col("timestamp"))
    return parsed.select("e.*", F.col("timestamp").alias("ingest_ts"))


def raw_value_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as undecoded strings (``value``)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("value").cast("string").alias("value"))


def text_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Text lines arriving in a folder (``value``)."""
    return spark.readStream.text(path)
