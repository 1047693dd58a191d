"""Reports over the stored status tables: where each item stands now.

"Current" is the most recent live milestone: rows not deleted and with a
time, the greatest time winning, ties to the greater stage number and then
the greater status code. It is computed in two aggregation steps, first per
(item, stage) and then per item, each with a partial map-side phase, so an
item holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.operators.relation import imo_by_name_and_voyage
from quaytrace.sources.tables import Tables

CURRENT_COLUMNS = ["BIZ_STAGE_NO", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME", "BIZ_TIME", "BIZ_STATUS_CODE", "BIZ_STATUS"]


def current_milestone(status: DataFrame, item: Sequence[str]) -> DataFrame:
    """Per item: the current live milestone and the number of live stages."""
    live = status.where((F.col("ISDELETED") == 0) & F.col("BIZ_TIME").isNotNull())
    best = F.max(F.struct("BIZ_TIME", "BIZ_STAGE_NO", "BIZ_STATUS_CODE", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME",
                          "BIZ_STATUS")).alias("b")
    per_stage = live.groupBy(*item, "BIZ_STAGE_NO").agg(best).drop("BIZ_STAGE_NO")
    per_item = per_stage.groupBy(*item).agg(F.max("b").alias("b"), F.count(F.lit(1)).alias("live_stages"))
    return per_item.select(*item, *[F.col(f"b.{c}").alias(c) for c in CURRENT_COLUMNS], "live_stages")


def bill_current_milestone(spark: SparkSession, base: str) -> DataFrame:
    """Where each bill stands now: its most recent live milestone across all stages."""
    return current_milestone(Tables(spark, base).bill_status, ["VSL_IMO_NO", "VOYAGE", "BL_NO"])


def container_current_milestone(spark: SparkSession, base: str) -> DataFrame:
    """Where each container stands now: its most recent live milestone across all stages."""
    return current_milestone(Tables(spark, base).container_status, ["VSL_IMO_NO", "VOYAGE", "CTNR_NO"])


# Vessel-call milestones shown side by side: (stage number, output column).
TIMELINE_STAGES = [
    ("D3.3t", "dchg_start"),
    ("D3.3c", "dchg_end"),
    ("C8.4t", "load_start"),
    ("C8.4c", "load_end"),
    ("B6.4", "departed"),
]


def vessel_call_timeline(spark: SparkSession, base: str) -> DataFrame:
    """One row per vessel call with discharge, loading and departure times side by side."""
    t = Tables(spark, base)
    live = t.vessel_status.where(F.col("ISDELETED") == 0)
    aggs = [F.max(F.when(F.col("BIZ_STAGE_NO") == no, F.col("BIZ_TIME"))).alias(name) for no, name in TIMELINE_STAGES]
    g = live.groupBy("VSL_IMO_NO", "VOYAGE_IN", "VOYAGE_OUT").agg(*aggs)
    hours = (F.unix_micros(F.col("dchg_end").cast("timestamp")) - F.unix_micros(F.col("dchg_start").cast("timestamp"))) / F.lit(3.6e9)
    return g.withColumn("dchg_hours", hours.cast("double"))


def cargo_journey(spark: SparkSession, base: str) -> DataFrame:
    """For every live bill-container link, the current milestone of the bill and of the container."""
    t = Tables(spark, base)
    links = t.cargo_relation.where((F.col("ISDELETED") == 0) & (F.col("CTNR_NO") != "N/A")).select(
        "VSL_IMO_NO", "VOYAGE", "BL_NO", "CTNR_NO")
    bills = current_milestone(t.bill_status, ["VSL_IMO_NO", "VOYAGE", "BL_NO"]).select(
        "VSL_IMO_NO", "VOYAGE", "BL_NO", F.col("BIZ_STAGE_NO").alias("bill_stage_no"),
        F.col("BIZ_TIME").alias("bill_time"))
    boxes = current_milestone(t.container_status, ["VSL_IMO_NO", "VOYAGE", "CTNR_NO"]).select(
        "VSL_IMO_NO", "VOYAGE", "CTNR_NO", F.col("BIZ_STAGE_NO").alias("ctnr_stage_no"),
        F.col("BIZ_TIME").alias("ctnr_time"))
    j = links.join(bills, ["VSL_IMO_NO", "VOYAGE", "BL_NO"], "left").join(boxes, ["VSL_IMO_NO", "VOYAGE", "CTNR_NO"], "left")
    return j.select("VSL_IMO_NO", "VOYAGE", "BL_NO", "CTNR_NO", "bill_stage_no", "bill_time", "ctnr_stage_no",
                    "ctnr_time")


def relation_imo_lookup(spark: SparkSession, base: str) -> DataFrame:
    """A vessel's IMO number recovered from the relation table, one answer per (name, voyage)."""
    lk = imo_by_name_and_voyage(Tables(spark, base).cargo_relation, known_only=True)
    return lk.select("vsl_name", "voyage", "vsl_imo_no", "rows")
