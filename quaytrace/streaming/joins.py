"""Streaming forms of the stream joins and the text-line filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaytrace.functions import clean_id, clean_imo, default_missing
from quaytrace.operators.decode import DECLARATION_SCHEMA, RECEIPT_SCHEMA
from quaytrace.operators.joins import left_join_changelog
from quaytrace.plans.events import sensor_fields
from quaytrace.sources.tables import ENVELOPE_SCHEMA
from quaytrace.streaming.tables import path_exists

EVENT_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()), T.StructField("id1", T.StringType()),
    T.StructField("id2", T.StringType()), T.StructField("ts", T.LongType()),
])


def retained_declaration_receipts(spark: SparkSession, source: str, retention: str = "10 minutes") -> DataFrame:
    """Stream of MT1101 bills joined to their receipt verdicts, with state kept for ``retention``.

    Both sides carry a watermark of ``retention`` on arrival time and the join
    requires arrivals within ``retention`` of each other, so Spark drops join
    state once the watermark passes it.
    """
    env = (spark.readStream.schema(ENVELOPE_SCHEMA).parquet(source)
           .where(F.col("msgType") == "message_data")
           .withWatermark("ingest_ts", retention)
           .dropDuplicatesWithinWatermark(["msgId"]))
    decl = env.where(F.col("bizId") == "MT1101").withColumn("p", F.from_json("parseData", DECLARATION_SCHEMA))
    decl = decl.select("msgId", F.col("ingest_ts").alias("d_ts"), "p",
                       F.posexplode("p.Declaration.Consignment").alias("cons_pos", "c")).select(
        "msgId", "d_ts", "cons_pos",
        default_missing("p.Head.MessageID").alias("d_mid"),
        clean_imo("p.Declaration.BorderTransportMeans.ID").alias("d_imo"),
        clean_id("p.Declaration.BorderTransportMeans.JourneyID").alias("d_voyage"),
        clean_id("c.TransportContractDocument.ID").alias("d_master"),
    )
    rc = env.where(F.col("bizId") == "MT9999").withColumn("p", F.from_json("parseData", RECEIPT_SCHEMA)).where(
        F.col("p.Head.MessageType") == "MT1101")
    rc = rc.select(F.col("msgId").alias("r_msgId"), F.col("ingest_ts").alias("r_ts"), "p",
                   F.posexplode("p.Response.Consignment").alias("item_pos", "c")).select(
        "r_msgId", "r_ts", "item_pos",
        default_missing("p.Head.MessageID").alias("r_mid"),
        clean_imo("p.Response.BorderTransportMeans.ID").alias("r_imo"),
        clean_id("p.Response.BorderTransportMeans.JourneyID").alias("r_voyage"),
        clean_id("c.TransportContractDocument.ID").alias("r_master"),
        F.col("c.ResponseType.Code").alias("code"),
    )
    bound = F.expr(f"INTERVAL {retention}")
    cond = ((F.col("d_mid") == F.col("r_mid")) & (F.col("d_imo") == F.col("r_imo"))
            & (F.col("d_voyage") == F.col("r_voyage")) & (F.col("d_master") == F.col("r_master"))
            & (F.col("r_ts") >= F.col("d_ts") - bound) & (F.col("r_ts") <= F.col("d_ts") + bound))
    return decl.join(rc, cond, "inner")


def sensor_stream(spark: SparkSession, folder: str, value: str = "3") -> DataFrame:
    """Streaming text lines of a folder reduced to their first two fields where the reading equals ``value``."""
    return sensor_fields(spark.readStream.text(folder), value)


class LeftJoinChangelog:
    """Retracting left join of two keyed event streams, computed in micro-batches.

    Both inputs arrive as one tagged stream (``side`` 'L' or 'R'). Every batch
    writes ``changelog/batch=<id>`` with ``op`` '+' or '-' rows and appends its
    new input rows to ``state/``; replaying a batch overwrites its own folders.
    Applying the changelog in batch order gives the batch left join.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")

    def _state(self, side: str, before_batch: int) -> DataFrame:
        path = f"{self.output}/state/side={side}"
        empty = self.spark.createDataFrame([], EVENT_SCHEMA.add("batch", T.LongType()))
        if not path_exists(self.spark, path):
            return empty.drop("batch")
        df = self.spark.read.parquet(path)
        return df.where(F.col("batch") < before_batch).drop("batch")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_l = batch.where(F.col("side") == "L").select(F.col("value").alias("name"), F.col("id1").alias("left_id1"))
        new_r = batch.where(F.col("side") == "R").select(F.col("value").alias("score"), F.col("id1").alias("right_id1"))
        prior_l = self._state("L", batch_id).select(F.col("value").alias("name"), F.col("id1").alias("left_id1"))
        prior_r = self._state("R", batch_id).select(F.col("value").alias("score"), F.col("id1").alias("right_id1"))
        changes = left_join_changelog(prior_l, prior_r, new_l, new_r, "left_id1", "right_id1")
        changes.select("op", "name", "score", "left_id1", "right_id1").write.mode("overwrite").parquet(
            f"{self.output}/changelog/batch={batch_id}")
        for side in ("L", "R"):
            batch.where(F.col("side") == side).select("value", "id1", "id2", "ts").write.mode("overwrite").parquet(
                f"{self.output}/state/side={side}/batch={batch_id}")
        batch.unpersist()

    def start(self, left_source: str, right_source: str, checkpoint: str, files_per_batch: int | None = None,
              ) -> StreamingQuery:
        def read(path: str, value_col: str, side: str) -> DataFrame:
            schema = T.StructType([T.StructField(value_col, T.StringType()), T.StructField("id1", T.StringType()),
                                   T.StructField("id2", T.StringType()), T.StructField("ts", T.LongType())])
            r = self.spark.readStream.schema(schema)
            if files_per_batch:
                r = r.option("maxFilesPerTrigger", files_per_batch)
            return r.parquet(path).select(F.col(value_col).alias("value"), "id1", "id2", "ts", F.lit(side).alias("side"))

        both = reduce(DataFrame.unionByName, [read(left_source, "name", "L"), read(right_source, "score", "R")])
        return (both.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def final_state(self) -> DataFrame:
        """The left join as the changelog leaves it (additions minus retractions)."""
        log = self.spark.read.parquet(f"{self.output}/changelog")
        cols = ["name", "score", "left_id1", "right_id1"]
        plus = log.where(F.col("op") == "+").select(*cols)
        minus = log.where(F.col("op") == "-").select(*cols)
        return plus.exceptAll(minus)


def debug_tap(df: DataFrame, name: str) -> StreamingQuery:
    """Mirror a stream into an in-memory table ``name`` for inspection (development only)."""
    return df.writeStream.format("memory").queryName(name).outputMode("append").start()
