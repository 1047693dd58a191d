"""Typed flattening of every payload family, with values as given.

These tables are the audit and replay view of what arrived: one row per
payload element, with 0-based positions, parsed times and no cleaning. A
payload that is not valid JSON yields no rows here and appears in the reject
table instead. Repeated deliveries of a message count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.functions import (
    midnight_of_date8,
    parse_compact_minutes,
    parse_compact_seconds,
    parse_millis17,
    parse_tenths15,
)
from quaytrace.operators.decode import (
    COARRI_SCHEMA,
    COSTCO_SCHEMA,
    COSTRP_SCHEMA,
    DECLARATION_SCHEMA,
    ECL300_SCHEMA,
    IFTVGM_SCHEMA,
    RECEIPT_SCHEMA,
    parse_array,
    parse_change_row,
    parse_object,
)
from quaytrace.sources.envelope import messages
from quaytrace.sources.tables import Tables, open_tables


def _pos(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(-1)).cast("int")


def decode_receipts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per bill verdict and per container verdict of every receipt."""
    t = open_tables(spark, base)
    r = parse_object(messages(t.port_messages, ["MT9999"]), RECEIPT_SCHEMA)
    head = [
        F.col("p.Head.MessageType").alias("answered_type"),
        F.col("p.Head.MessageID").alias("message_id"),
        F.col("p.Head.FunctionCode").alias("function_code"),
        parse_millis17("p.Head.SendTime").alias("send_time"),
        F.col("p.Response.BorderTransportMeans.ID").alias("vessel_id"),
        F.col("p.Response.BorderTransportMeans.JourneyID").alias("voyage"),
    ]
    bills = r.select("msgId", "p", F.posexplode("p.Response.Consignment").alias("item_pos", "c")).select(
        "msgId", F.lit("bill").alias("item_kind"), F.col("item_pos").cast("int"), *head,
        F.col("c.TransportContractDocument.ID").alias("master"),
        F.col("c.AssociatedTransportDocument.ID").alias("house"),
        F.lit(None).cast("string").alias("ctnr_no"),
        F.col("c.ResponseType.Code").alias("code"), F.col("c.ResponseType.Text").alias("text"),
    )
    boxes = r.select("msgId", "p", F.posexplode("p.Response.TransportEquipment").alias("item_pos", "e")).select(
        "msgId", F.lit("container").alias("item_kind"), F.col("item_pos").cast("int"), *head,
        F.lit(None).cast("string").alias("master"), F.lit(None).cast("string").alias("house"),
        F.col("e.EquipmentIdentification.ID").alias("ctnr_no"),
        F.col("e.ResponseType.Code").alias("code"), F.col("e.ResponseType.Text").alias("text"),
    )
    return bills.unionByName(boxes)


def _decl_head() -> list[Column]:
    v = "p.Declaration.BorderTransportMeans"
    return [
        F.col("p.Head.MessageID").alias("message_id"),
        F.col("p.Head.FunctionCode").alias("function_code"),
        parse_millis17("p.Head.SendTime").alias("send_time"),
        F.col(f"{v}.ID").alias("vessel_id"),
        F.col(f"{v}.Name").alias("vessel_name"),
        F.col(f"{v}.JourneyID").alias("voyage"),
    ]


def decode_manifests(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per consignment and declared container of import and export manifests.

    A consignment without a container array is bulk cargo: one row with
    ``ctnr_no 'N/A'``, ``bulk`` true and ``ctnr_pos -1``.
    """
    t = open_tables(spark, base)
    d = parse_object(messages(t.port_messages, ["MT1101", "MT2101"]), DECLARATION_SCHEMA)
    c = d.select("msgId", "bizId", "p", F.posexplode("p.Declaration.Consignment").alias("cons_pos", "c"))
    # A null container array explodes to one bulk row; an empty one to none.
    boxes = F.when(F.col("c.TransportEquipment").isNull(), F.array(F.lit(None).cast(
        "struct<EquipmentIdentification: struct<ID: string>>"))).otherwise(F.col("c.TransportEquipment"))
    x = c.select("*", F.posexplode(boxes).alias("ctnr_pos", "e"))
    bulk = F.col("c.TransportEquipment").isNull()
    return x.select(
        "msgId", F.col("bizId").alias("biz_id"), F.col("cons_pos").cast("int"),
        F.when(bulk, F.lit(-1)).otherwise(F.col("ctnr_pos")).cast("int").alias("ctnr_pos"),
        *_decl_head(),
        F.col("c.TransportContractDocument.ID").alias("master"),
        F.col("c.AssociatedTransportDocument.ID").alias("house"),
        F.when(bulk, F.lit("N/A")).otherwise(F.col("e.EquipmentIdentification.ID")).alias("ctnr_no"),
        bulk.alias("bulk"),
        F.col("p.ExtraInfo.sender").alias("sender"),
    )


def decode_arrivals(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per declared bill and per declared container of arrival reports."""
    t = open_tables(spark, base)
    d = parse_object(messages(t.port_messages, ["MT3101", "MT3102"]), DECLARATION_SCHEMA)
    common = [*_decl_head(), midnight_of_date8("p.Declaration.UnloadingLocation.ArrivalDate").alias("arrival_date")]
    bills = d.select("msgId", "bizId", "p", F.posexplode("p.Declaration.Consignment").alias("item_pos", "c")).select(
        "msgId", F.col("bizId").alias("biz_id"), F.lit("bill").alias("item_kind"), F.col("item_pos").cast("int"),
        *common,
        F.col("c.TransportContractDocument.ID").alias("master"),
        F.col("c.AssociatedTransportDocument.ID").alias("house"),
        F.lit(None).cast("string").alias("ctnr_no"),
    )
    boxes = d.select("msgId", "bizId", "p", F.posexplode("p.Declaration.TransportEquipment").alias("item_pos", "e")).select(
        "msgId", F.col("bizId").alias("biz_id"), F.lit("container").alias("item_kind"), F.col("item_pos").cast("int"),
        *common,
        F.lit(None).cast("string").alias("master"), F.lit(None).cast("string").alias("house"),
        F.col("e.EquipmentIdentification.ID").alias("ctnr_no"),
    )
    cols = ["msgId", "biz_id", "item_kind", "item_pos", "message_id", "function_code", "send_time", "vessel_id",
            "vessel_name", "voyage", "arrival_date", "master", "house", "ctnr_no"]
    return bills.unionByName(boxes).select(*cols)


def decode_tallies(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per consignment of tally declarations; none listed gives one row with ``cons_pos -1``."""
    t = open_tables(spark, base)
    d = parse_object(messages(t.port_messages, ["MT5101", "MT5102"]), DECLARATION_SCHEMA)
    x = d.select("msgId", "bizId", "p", F.posexplode_outer("p.Declaration.Consignment").alias("cons_pos", "c"))
    done = F.col("p.Declaration.BorderTransportMeans.CompletedDateTime")
    completed = F.when(F.length(done) == 15, parse_tenths15(done)).otherwise(parse_compact_seconds(done))
    return x.select(
        "msgId", F.col("bizId").alias("biz_id"), _pos("cons_pos").alias("cons_pos"), *_decl_head(),
        completed.alias("completed_time"),
        F.col("c.TransportContractDocument.ID").alias("master"),
        F.col("c.AssociatedTransportDocument.ID").alias("house"),
    )


def _docs(t: Tables, biz_id: str, schema: str) -> DataFrame:
    env = parse_array(messages(t.port_messages, [biz_id]), schema)
    return env.select("msgId", F.posexplode("p").alias("doc_pos", "doc"))


def _bill_rows(df: DataFrame, array_col: str) -> DataFrame:
    """Explode bills keeping containers without bills as one row (position -1)."""
    return df.select("*", F.posexplode_outer(array_col).alias("bl_pos", "b"))


def decode_coarri(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per container and listed bill of load/discharge reports."""
    t = open_tables(spark, base)
    d = _docs(t, "COARRI", COARRI_SCHEMA)
    c = d.select("*", F.posexplode("doc.ContainerInformation").alias("ctnr_pos", "c"))
    b = _bill_rows(c, "c.BillOfLadingInformation")
    v = "doc.VesselVoyageInformation"
    return b.select(
        "msgId", F.col("doc_pos").cast("int"), F.col("ctnr_pos").cast("int"), _pos("bl_pos").alias("bl_pos"),
        F.col("doc.HeadRecord.FileDesp").alias("file_desp"), F.col(f"{v}.VslName").alias("vessel_name"),
        F.col(f"{v}.Voyage").alias("voyage"), F.col(f"{v}.IEFlag").alias("ie_flag"),
        F.col("c.CtnrNo").alias("ctnr_no"), F.col("b.BlNo").alias("bl_no"),
        parse_compact_minutes("c.ActualLoadDchgTime").alias("op_time"),
    )


def decode_costco(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per packed container and master bill of packing lists."""
    t = open_tables(spark, base)
    d = _docs(t, "COSTCO", COSTCO_SCHEMA)
    c = d.select("*", F.posexplode("doc.HeadRecord.ContainerInformation").alias("ctnr_pos", "c"))
    b = _bill_rows(c, "c.BillOfLadingInformation")
    v = "doc.HeadRecord.VesselVoyageInformation"
    return b.select(
        "msgId", F.col("doc_pos").cast("int"), F.col("ctnr_pos").cast("int"), _pos("bl_pos").alias("bl_pos"),
        F.col(f"{v}.VesselImoNo").alias("vessel_id"), F.col(f"{v}.VesselName").alias("vessel_name"),
        F.col(f"{v}.Voyage").alias("voyage"), F.col("c.ContainerNo").alias("ctnr_no"),
        F.col("b.MasterBLNo").alias("master"), F.col("c.DateOfPacking").alias("packing_raw"),
        parse_compact_minutes("doc.HeadRecord.FileCreateTime").alias("file_time"),
    )


def decode_costrp(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per head record, container and master bill of gate-in reports."""
    t = open_tables(spark, base)
    d = _docs(t, "COSTRP", COSTRP_SCHEMA)
    h = d.select("*", F.posexplode("doc.HeadRecord").alias("head_pos", "h"))
    c = h.select("*", F.posexplode("h.ContainerInformation").alias("ctnr_pos", "c"))
    b = _bill_rows(c, "c.BlNo")
    v = "h.VslVoyFields"
    return b.select(
        "msgId", F.col("doc_pos").cast("int"), F.col("head_pos").cast("int"), F.col("ctnr_pos").cast("int"),
        _pos("bl_pos").alias("bl_pos"), F.col("h.FileFunction").alias("file_function"),
        F.col(f"{v}.VesselImoNo").alias("vessel_id"), F.col(f"{v}.VesselName").alias("vessel_name"),
        F.col(f"{v}.Voyage").alias("voyage"), F.col(f"{v}.ImportExportMark").alias("ie_mark"),
        F.col("c.ContainerNo").alias("ctnr_no"), F.col("b.Master_BL_No").alias("master"),
        parse_compact_minutes("c.InPortInfo.TimeOfPort_In").alias("in_time"),
    )


def decode_vgm(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per weighed container of gross-mass declarations."""
    t = open_tables(spark, base)
    d = _docs(t, "IFTVGM", IFTVGM_SCHEMA)
    items = F.coalesce(F.col("doc.ContainerDetail1"), F.col("doc.ContainerDetail"))
    c = d.select("*", F.posexplode(items).alias("ctnr_pos", "c"))
    return c.select(
        "msgId", F.col("doc_pos").cast("int"), F.col("ctnr_pos").cast("int"),
        F.col("doc.VesselVoyageInformation.VslName").alias("vessel_name"),
        F.col("doc.VesselVoyageInformation.Voyage").alias("voyage"),
        F.col("c.CtnrNo").alias("ctnr_no"), F.col("c.VgmTime").alias("vgm_raw"),
        parse_compact_minutes("doc.HeadRecord.FileCreateTime").alias("file_time"),
    )


def decode_liftoff(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per dock record of lift-off notices."""
    t = open_tables(spark, base)
    e = parse_object(messages(t.port_messages, ["ECL300"]), ECL300_SCHEMA)
    x = e.select("msgId", F.posexplode("p.DataInfo.DockInfoList").alias("item_pos", "i"))
    k = "i.DockInfo"
    return x.select(
        "msgId", F.col("item_pos").cast("int"), F.col(f"{k}.SHIP_CODE").alias("ship_code"),
        F.col(f"{k}.SHIP_NAME_EN").alias("ship_name"), F.col(f"{k}.VOYAGE").alias("voyage"),
        F.col(f"{k}.BL_NO").alias("bl_no"), F.col(f"{k}.CNTR_NO").alias("ctnr_no"),
        F.col(f"{k}.STATUS_CODE").alias("status_code"), parse_compact_seconds(f"{k}.OPER_TIME").alias("oper_time"),
    )


def change_feed_decode(spark: SparkSession, base: str | Tables) -> DataFrame:
    """One row per captured field of every change row; a repeated field keeps its first value."""
    t = open_tables(spark, base)
    env = t.db_changes.where(F.col("bizId") == "ogg_data")
    from quaytrace.sources.envelope import dedupe_envelopes

    r = parse_change_row(dedupe_envelopes(env))
    x = r.select("msgId", "destination", F.posexplode(F.map_entries("m")).alias("field_pos", "kv"))
    first = x.groupBy("msgId", F.col("kv.key").alias("field")).agg(
        F.min(F.struct("field_pos", "destination", F.col("kv.value").alias("value"))).alias("f"))
    return first.select("msgId", F.col("f.destination").alias("destination"), "field", F.col("f.value").alias("value"))

