"""Terminal message jobs: load/discharge (COARRI), packing (COSTCO), gate-in
(COSTRP), verified gross mass (IFTVGM) and lift-off (ECL300).

Terminal payloads are JSON arrays of documents holding containers holding
bills; they are flattened with chained ``posexplode`` so every row keeps its
position for deterministic tie-breaking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.functions import (
    clean_id,
    clean_imo,
    flag_deleted,
    parse_compact_minutes,
    parse_compact_seconds,
)
from quaytrace.operators.decode import (
    COARRI_SCHEMA,
    COSTCO_SCHEMA,
    COSTRP_SCHEMA,
    ECL300_SCHEMA,
    IFTVGM_SCHEMA,
    parse_array,
    parse_object,
)
from quaytrace.operators.dimensions import with_stage_by_number, with_vessel_by_imo, with_vessel_by_name
from quaytrace.operators.merge import upsert_last_wins
from quaytrace.operators.relation import fan_out_master_to_house, fan_out_to_bills, with_imo_from_answers
from quaytrace.plans.common import (
    VESSEL_CALL_COLUMNS,
    VESSEL_CALL_KEY,
    fact_rule,
    finish,
    merged,
    stage,
    with_envelope_trace,
)
from quaytrace.sources.envelope import messages
from quaytrace.sources.tables import Tables, shared

_ENV = ["msgId", "bizId", "bizUniqueId", "ingest_ts"]


def _documents(t: Tables, biz_id: str, schema: str) -> DataFrame:
    env = t.staged("decoded:" + biz_id, lambda: parse_array(
        messages(t.port_messages, [biz_id]), schema).select(*_ENV, "p"))
    return env.select(*_ENV, F.posexplode("p").alias("doc_pos", "doc"))


# --------------------------------------------------------------------------- COARRI

def coarri_documents(t: Tables) -> DataFrame:
    """COARRI documents with their description, vessel, voyage and direction."""
    d = _documents(t, "COARRI", COARRI_SCHEMA)
    v = "doc.VesselVoyageInformation"
    return d.select(
        *_ENV, "doc_pos",
        F.col("doc.HeadRecord.FileDesp").alias("file_desp"),
        clean_id(f"{v}.VslName").alias("VSL_NAME"),
        clean_id(f"{v}.Voyage").alias("VOYAGE"),
        F.col(f"{v}.IEFlag").alias("ie_flag"),
        F.col(f"{v}.DchgStartTime").alias("dchg_start"), F.col(f"{v}.DchgCmplTime").alias("dchg_end"),
        F.col(f"{v}.LoadStartTime").alias("load_start"), F.col(f"{v}.LoadCmplTime").alias("load_end"),
        F.col("doc.ContainerInformation").alias("containers"),
    )


def coarri_container_rows(t: Tables) -> DataFrame:
    """Containers of COARRI reports at load (C8.4) or discharge (D3.3), before lookups."""
    d = coarri_documents(t)
    d = d.where(F.col("file_desp").isNotNull() & (F.col("file_desp") != "SBARGE"))
    c = d.select("*", F.posexplode("containers").alias("ctnr_pos", "c")).drop("containers")
    loading = F.col("ie_flag") == "E"
    c = c.withColumn("CTNR_NO", clean_id("c.CtnrNo")).withColumn(
        "_dictionary", F.when(loading, F.lit("load_status")).otherwise(F.lit("discharge_status")))
    c = with_imo_from_answers(c, t.vessel_answers)
    c = with_vessel_by_name(c, t.dims).withColumn(
        "ACCURATE_IMONO", F.coalesce("_dim_imo", F.lit("N/A"))).withColumn(
        "ACCURATE_VSLNAME", F.coalesce("_dim_name", F.lit("N/A"))).drop("_dim_imo", "_dim_name")
    c = fact_rule(c, parse_compact_minutes("c.ActualLoadDchgTime"), desc=F.col("file_desp"))
    c = stage(
        c,
        F.when(loading, F.lit("C8.4")).otherwise(F.lit("D3.3")),
        F.when(loading, F.lit("E_vslLoading_coarri")).otherwise(F.lit("I_vslUnloading_coarri")),
        F.col("ie_flag"),
    )
    return c


def coarri_container_events(t: Tables) -> DataFrame:
    c = coarri_container_rows(t)
    return finish(with_envelope_trace(c, "doc_pos", "ctnr_pos"), t.dims, F.col("_dictionary"), "ctnr")


@shared
def coarri_bill_events(t: Tables) -> DataFrame:
    """One row per bill listed under each reported container, with the container's milestone."""
    c = coarri_container_rows(t)
    b = c.select("*", F.posexplode("c.BillOfLadingInformation").alias("bl_pos", "b"))
    b = b.withColumn("BL_NO", clean_id("b.BlNo")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    return finish(with_envelope_trace(b, "doc_pos", "ctnr_pos", "bl_pos"), t.dims, F.col("_dictionary"), "bill")


def coarri_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest load or discharge milestone of every reported container (stages C8.4, D3.3)."""
    t = Tables(spark, base)
    return merged(t.container_status, coarri_container_events(t), "ctnr", ["C8.4", "D3.3"])


def coarri_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest load or discharge milestone of every bill listed under reported containers."""
    t = Tables(spark, base)
    return merged(t.bill_status, coarri_bill_events(t), "bill", ["C8.4", "D3.3"])


def coarri_house_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Load or discharge bill milestones copied to the house bills of each master bill."""
    t = Tables(spark, base)
    houses = fan_out_master_to_house(coarri_bill_events(t), t.cargo_relation, winners_only=True)
    return merged(t.bill_status, houses, "bill", ["C8.4", "D3.3"])


# Vessel operation milestones reported per COARRI document:
# (direction flag, time column, stage number, status name).
VESSEL_OPERATIONS = [
    ("I", "dchg_start", "D3.3t", "开始卸船"),
    ("I", "dchg_end", "D3.3c", "卸船结束"),
    ("E", "load_start", "C8.4t", "开始装船"),
    ("E", "load_end", "C8.4c", "装船结束"),
]


def coarri_vessel_events(t: Tables) -> DataFrame:
    """Start and end of discharge and of loading per vessel call, one row per valid time."""
    d = coarri_documents(t)
    stack = F.explode(F.array(*[
        F.struct(F.lit(flag).alias("flag"), F.col(col).alias("raw"), F.lit(no).alias("stage_no"),
                 F.lit(name).alias("status"))
        for flag, col, no, name in VESSEL_OPERATIONS
    ])).alias("op")
    x = d.select("*", stack).where(F.col("op.flag") == F.col("ie_flag"))
    x = x.withColumn("BIZ_TIME", parse_compact_minutes("op.raw")).where(F.col("BIZ_TIME").isNotNull())
    x = with_vessel_by_name(x, t.dims).withColumn("VSL_IMO_NO", F.coalesce("_dim_imo", F.lit("N/A"))).drop(
        "_dim_imo", "_dim_name")
    # The other voyage of the call, from stored vessel milestones of the same vessel name.
    ship = t.vessel_status.select(
        F.upper(F.trim(F.col("VSL_NAME"))).alias("_s_name"), F.col("VOYAGE_IN").alias("_s_in"),
        F.col("VOYAGE_OUT").alias("_s_out"),
    )
    outbound_of = ship.where(F.col("_s_out") != "N/A").groupBy("_s_name", "_s_in").agg(F.max("_s_out").alias("_fill_out"))
    inbound_of = ship.where(F.col("_s_in") != "N/A").groupBy("_s_name", "_s_out").agg(F.max("_s_in").alias("_fill_in"))
    inbound = F.col("ie_flag") == "I"
    x = x.join(outbound_of, (F.col("VSL_NAME") == F.col("_s_name")) & (F.col("VOYAGE") == F.col("_s_in")) & inbound,
               "left").drop("_s_name", "_s_in")
    x = x.join(inbound_of, (F.col("VSL_NAME") == F.col("_s_name")) & (F.col("VOYAGE") == F.col("_s_out")) & ~inbound,
               "left").drop("_s_name", "_s_out")
    x = (
        x.withColumn("VOYAGE_IN", F.when(inbound, F.col("VOYAGE")).otherwise(F.coalesce("_fill_in", F.lit("N/A"))))
        .withColumn("VOYAGE_OUT", F.when(inbound, F.coalesce("_fill_out", F.lit("N/A"))).otherwise(F.col("VOYAGE")))
    )
    for c in ["CUS_CUSTOMS_CODE", "CUS_CUSTOMS_NAME", "MSA_DOCK_CODE", "MSA_DOCK_NAME", "MSA_BERTH_CODE",
              "MSA_BERTH_NAME"]:
        x = x.withColumn(c, F.lit("N/A"))
    x = (
        x.withColumn("DATA_SOURCE", F.lit("coarri"))
        .withColumn("BIZ_STAGE_NO", F.col("op.stage_no"))
        .withColumn("BIZ_STATUS_CODE", F.lit("1"))
        .withColumn("BIZ_STATUS", F.col("op.status"))
        .withColumn("BIZ_STATUS_DESC", F.lit("N/A"))
        .withColumn("ISDELETED", F.lit(0))
    )
    x = with_stage_by_number(x, t.dims)
    x = x.withColumn("_ingest_ts", F.col("ingest_ts")).withColumn("_msgId", F.col("msgId")).withColumn(
        "_gid", F.col("msgId")).withColumn("_pos", F.array(F.col("doc_pos").cast("int")))
    return x.select(*VESSEL_CALL_COLUMNS, "_ingest_ts", "_msgId", "_pos", "_gid")


def coarri_vessel_status(spark: SparkSession, base: str) -> DataFrame:
    """Vessel status table after upserting discharge and loading start/end milestones."""
    t = Tables(spark, base)
    return upsert_last_wins(t.vessel_status, coarri_vessel_events(t), VESSEL_CALL_KEY, VESSEL_CALL_COLUMNS)


# --------------------------------------------------------------------------- COSTCO

def costco_container_rows(t: Tables) -> DataFrame:
    d = _documents(t, "COSTCO", COSTCO_SCHEMA)
    h = "doc.HeadRecord"
    c = d.select(
        *_ENV, "doc_pos",
        clean_imo(f"{h}.VesselVoyageInformation.VesselImoNo").alias("VSL_IMO_NO"),
        clean_id(f"{h}.VesselVoyageInformation.VesselName").alias("VSL_NAME"),
        clean_id(f"{h}.VesselVoyageInformation.Voyage").alias("VOYAGE"),
        F.col(f"{h}.FileCreateTime").alias("file_time"),
        F.posexplode(f"{h}.ContainerInformation").alias("ctnr_pos", "c"),
    )
    packing = F.col("c.DateOfPacking")
    raw = F.when(packing.isNull() | (packing == ""), F.col("file_time")).otherwise(packing)
    c = c.withColumn("CTNR_NO", clean_id("c.ContainerNo"))
    c = with_vessel_by_imo(c, t.dims, name_fallback="VSL_NAME")
    c = fact_rule(c, parse_compact_minutes(F.substring(raw, 1, 12)), dims=t.dims, dictionary="load_status")
    return stage(c, "C5.2", "E_packing_costco", "E", dims=t.dims)


def costco_container_events(t: Tables) -> DataFrame:
    return finish(with_envelope_trace(costco_container_rows(t), "doc_pos", "ctnr_pos"), t.dims, "load_status", "ctnr")


def costco_bill_events(t: Tables) -> DataFrame:
    c = costco_container_rows(t)
    b = c.select("*", F.posexplode("c.BillOfLadingInformation").alias("bl_pos", "b"))
    b = b.withColumn("BL_NO", clean_id("b.MasterBLNo")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    return finish(with_envelope_trace(b, "doc_pos", "ctnr_pos", "bl_pos"), t.dims, "load_status", "bill")


def costco_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest packing milestone of every container in export packing lists (stage C5.2)."""
    t = Tables(spark, base)
    return merged(t.container_status, costco_container_events(t), "ctnr", ["C5.2"])


def costco_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Packing milestone of every master bill listed under packed containers (stage C5.2)."""
    t = Tables(spark, base)
    return merged(t.bill_status, costco_bill_events(t), "bill", ["C5.2"])


# --------------------------------------------------------------------------- COSTRP

def costrp_container_rows(t: Tables) -> DataFrame:
    d = _documents(t, "COSTRP", COSTRP_SCHEMA)
    h = d.select(*_ENV, "doc_pos", F.posexplode("doc.HeadRecord").alias("head_pos", "h"))
    v = "h.VslVoyFields"
    c = h.select(
        *_ENV, "doc_pos", "head_pos",
        F.col("h.FileFunction").alias("file_function"),
        clean_imo(f"{v}.VesselImoNo").alias("VSL_IMO_NO"),
        clean_id(f"{v}.VesselName").alias("VSL_NAME"),
        clean_id(f"{v}.Voyage").alias("VOYAGE"),
        F.col(f"{v}.ImportExportMark").alias("ie_mark"),
        F.posexplode("h.ContainerInformation").alias("ctnr_pos", "c"),
    )
    c = c.withColumn("CTNR_NO", clean_id("c.ContainerNo"))
    c = with_vessel_by_imo(c, t.dims, name_fallback="VSL_NAME")
    c = fact_rule(c, parse_compact_minutes("c.InPortInfo.TimeOfPort_In"),
                  deleted=flag_deleted("file_function", deleted_code="6"), dims=t.dims,
                  dictionary="port_in_status")
    return stage(c, "C6.1", "E_portIn_costrp", F.col("ie_mark"), dims=t.dims)


@shared
def costrp_container_events(t: Tables) -> DataFrame:
    return finish(with_envelope_trace(costrp_container_rows(t), "doc_pos", "head_pos", "ctnr_pos"), t.dims,
                  "port_in_status", "ctnr")


def costrp_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest gate-in milestone of every container in gate-in reports (stage C6.1)."""
    t = Tables(spark, base)
    return merged(t.container_status, costrp_container_events(t), "ctnr", ["C6.1"])


COSTRP_VIEW_COLUMNS = [
    "VSL_IMO_NO", "VSL_NAME", "VOYAGE", "ACCURATE_IMONO", "ACCURATE_VSLNAME", "BL_NO", "MASTER_BL_NO",
    "CTNR_NO", "I_E_MARK", "BIZ_STAGE_NO", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME", "BIZ_TIME", "BIZ_STATUS_CODE",
    "BIZ_STATUS", "BIZ_STATUS_DESC", "ISDELETED", "BIZ_STATUS_IFFECTIVE",
]


def costrp_bill_view(spark: SparkSession, base: str) -> DataFrame:
    """Gate-in events per master bill named in gate-in reports, as a view (not merged).

    The bill number is ``'N/A'``; the master bill and container identify the row.
    """
    t = Tables(spark, base)
    c = costrp_container_rows(t)
    b = c.select("*", F.posexplode("c.BlNo").alias("bl_pos", "b"))
    b = b.withColumn("BL_NO", F.lit("N/A")).withColumn("MASTER_BL_NO", clean_id("b.Master_BL_No"))
    return b.select(*COSTRP_VIEW_COLUMNS)


def costrp_bill_from_relation(spark: SparkSession, base: str) -> DataFrame:
    """Gate-in container milestones copied to the live bills linked to each container."""
    t = Tables(spark, base)
    bills = fan_out_to_bills(costrp_container_events(t), t.cargo_relation, scope="live", winners_only=True)
    return merged(t.bill_status, bills, "bill", ["C6.1"])


# --------------------------------------------------------------------------- IFTVGM

@shared
def vgm_container_events(t: Tables) -> DataFrame:
    """Verified gross mass per container; vessel identity recovered from the relation table."""
    d = _documents(t, "IFTVGM", IFTVGM_SCHEMA)
    items = F.coalesce(F.col("doc.ContainerDetail1"), F.col("doc.ContainerDetail"))
    c = d.select(
        *_ENV, "doc_pos",
        F.col("doc.HeadRecord.FileCreateTime").alias("file_time"),
        clean_id("doc.VesselVoyageInformation.VslName").alias("VSL_NAME"),
        clean_id("doc.VesselVoyageInformation.Voyage").alias("VOYAGE"),
        F.posexplode(items).alias("ctnr_pos", "c"),
    )
    vgm = F.col("c.VgmTime")
    raw = F.when(vgm.isNull() | (vgm == ""), F.col("file_time")).otherwise(vgm)
    c = c.withColumn("CTNR_NO", clean_id("c.CtnrNo"))
    c = with_imo_from_answers(c, t.vessel_answers, accurate=True)
    c = fact_rule(c, parse_compact_minutes(raw), code="VG", dims=t.dims, dictionary="e_iftvgm_status")
    c = stage(c, "C8.1", "E_DockApply_vgm", "E", dims=t.dims)
    return finish(with_envelope_trace(c, "doc_pos", "ctnr_pos"), t.dims, "e_iftvgm_status", "ctnr")


def vgm_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest verified-gross-mass milestone of every export container (stage C8.1)."""
    t = Tables(spark, base)
    return merged(t.container_status, vgm_container_events(t), "ctnr", ["C8.1"])


def vgm_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Gross-mass container milestones copied to live bills of the same vessel (stage C8.1)."""
    t = Tables(spark, base)
    bills = fan_out_to_bills(vgm_container_events(t), t.cargo_relation, scope="live", match_name=True, winners_only=True)
    return merged(t.bill_status, bills, "bill", ["C8.1"])


# --------------------------------------------------------------------------- ECL300

def liftoff_rows(t: Tables) -> DataFrame:
    env = t.staged("decoded:ECL300", lambda: parse_object(
        messages(t.port_messages, ["ECL300"]), ECL300_SCHEMA).select(*_ENV, "p"))
    d = env.select(*_ENV, F.posexplode("p.DataInfo.DockInfoList").alias("item_pos", "i"))
    k = "i.DockInfo"
    d = d.select(
        *_ENV, "item_pos",
        clean_imo(f"{k}.SHIP_CODE").alias("VSL_IMO_NO"),
        clean_id(f"{k}.SHIP_NAME_EN").alias("VSL_NAME"),
        clean_id(f"{k}.VOYAGE").alias("VOYAGE"),
        clean_id(f"{k}.BL_NO").alias("BL_NO"),
        clean_id(f"{k}.CNTR_NO").alias("CTNR_NO"),
        F.col(f"{k}.STATUS_CODE").alias("status_code"),
        F.col(f"{k}.OPER_TIME").alias("oper_raw"),
    )
    d = with_vessel_by_imo(d, t.dims, name_fallback="VSL_NAME")
    d = fact_rule(d, parse_compact_seconds("oper_raw"), code=F.col("status_code"))
    d = stage(d, "D7.7", "I_portOut_liftOff", "I", dims=t.dims).withColumn("MASTER_BL_NO", F.lit("N/A"))
    return with_envelope_trace(d, "item_pos")


def liftoff_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest lift-off milestone of every import bill (stage D7.7)."""
    t = Tables(spark, base)
    return merged(t.bill_status, finish(liftoff_rows(t), t.dims, "lift_off_status", "bill"), "bill", ["D7.7"])


def liftoff_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest lift-off milestone of every import container (stage D7.7)."""
    t = Tables(spark, base)
    return merged(t.container_status, finish(liftoff_rows(t), t.dims, "lift_off_status", "ctnr"), "ctnr", ["D7.7"])

