"""Customs declaration and receipt jobs.

Customs answers every declaration with MT9999 receipts whose ``Head.MessageType``
names the answered type and whose ``Head.MessageID`` equals the declaration's.
Receipt-only jobs read verdicts straight from receipts; correlated jobs join a
declaration to its receipts on message id, vessel, voyage and item (a batch
equi-join here, a stream-stream join in the streaming runner, since either
side may arrive first). Container milestones are copied to bills through the
bill-container relation table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.functions import (
    clean_id,
    clean_imo,
    default_missing,
    flag_deleted,
    midnight_of_date8,
    parse_millis17,
    parse_tenths15,
    parse_tenths_else_first14,
)
from quaytrace.functions.ids import given_id, given_imo
from quaytrace.operators.decode import DECLARATION_SCHEMA, RECEIPT_SCHEMA, parse_object
from quaytrace.operators.dimensions import with_vessel_by_imo
from quaytrace.operators.relation import fan_out_to_bills
from quaytrace.operators.upkeep import RELATION_COLUMNS, apply_relation_changes, relation_log
from quaytrace.plans.common import (
    bill_numbers,
    fact_rule,
    finish,
    merged,
    receipt_rule,
    stage,
    with_envelope_trace,
)
from quaytrace.session import ensure_checkpoint_dir
from quaytrace.sources.envelope import messages
from quaytrace.sources.tables import Tables, shared

# Code dictionary of receipt verdicts.
ACK_DICTIONARY = "mt9999_ack_type"

_ENV = ["msgId", "bizId", "bizUniqueId", "ingest_ts"]


# --------------------------------------------------------------------------- decoding

def receipts(t: Tables, answered: Sequence[str]) -> DataFrame:
    """Decoded receipts answering the given message types (one row per message)."""
    parsed = t.staged("decoded:MT9999", lambda: parse_object(
        messages(t.port_messages, ["MT9999"]), RECEIPT_SCHEMA).select(*_ENV, "p"))
    return t.staged("decoded:MT9999:" + ",".join(sorted(answered)), lambda: parsed.where(
        F.col("p.Head.MessageType").isin(list(answered))))


def declarations(t: Tables, biz_ids: Sequence[str]) -> DataFrame:
    """Decoded customs declarations of the given types (one row per message)."""
    key = "decoded:" + ",".join(sorted(biz_ids))
    return t.staged(key, lambda: parse_object(
        messages(t.port_messages, list(biz_ids)), DECLARATION_SCHEMA).select(*_ENV, "p"))


def _message_id(prefix: str):
    """The id that declarations and receipts share; null if missing, so that it meets nothing."""
    return F.nullif(F.col(f"{prefix}.Head.MessageID"), F.lit("")).alias("message_id")


def _id_rules(keep_blank: bool) -> tuple:
    """How vessel ids and other ids are cleaned: blank text is missing, or kept as ``''``."""
    return (given_imo, given_id) if keep_blank else (clean_imo, clean_id)


def _receipt_head(prefix: str = "p", keep_blank: bool = False) -> list:
    imo, text = _id_rules(keep_blank)
    return [
        F.col(f"{prefix}.Head.MessageType").alias("answered_type"),
        F.col(f"{prefix}.Head.MessageID").alias("message_id_raw"),
        _message_id(prefix),
        F.col(f"{prefix}.Head.FunctionCode").alias("function_code"),
        parse_millis17(F.col(f"{prefix}.Head.SendTime")).alias("send_time"),
        imo(F.col(f"{prefix}.Response.BorderTransportMeans.ID")).alias("VSL_IMO_NO"),
        text(F.col(f"{prefix}.Response.BorderTransportMeans.JourneyID")).alias("VOYAGE"),
    ]


def receipt_bills(r: DataFrame, keep_blank: bool = False) -> DataFrame:
    """One row per bill verdict: cleaned vessel, voyage, master and house, verdict code and text."""
    _, text = _id_rules(keep_blank)
    x = r.select(*_ENV, "p", F.posexplode("p.Response.Consignment").alias("item_pos", "c"))
    return x.select(
        *_ENV, "item_pos", *_receipt_head(keep_blank=keep_blank),
        text("c.TransportContractDocument.ID").alias("master"),
        text("c.AssociatedTransportDocument.ID").alias("house"),
        F.col("c.ResponseType.Code").alias("code"),
        F.col("c.ResponseType.Text").alias("text"),
    )


def receipt_containers(r: DataFrame) -> DataFrame:
    """One row per container verdict."""
    x = r.select(*_ENV, "p", F.posexplode("p.Response.TransportEquipment").alias("item_pos", "e"))
    return x.select(
        *_ENV, "item_pos", *_receipt_head(),
        clean_id("e.EquipmentIdentification.ID").alias("CTNR_NO"),
        F.col("e.ResponseType.Code").alias("code"),
        F.col("e.ResponseType.Text").alias("text"),
    )


def _decl_head(prefix: str = "p", keep_blank: bool = False) -> list:
    imo, text = _id_rules(keep_blank)
    v = f"{prefix}.Declaration.BorderTransportMeans"
    return [
        _message_id(prefix),
        F.col(f"{prefix}.Head.MessageID").alias("message_id_raw"),
        F.col(f"{prefix}.Head.FunctionCode").alias("decl_function_code"),
        imo(F.col(f"{v}.ID")).alias("VSL_IMO_NO"),
        text(F.col(f"{v}.JourneyID")).alias("VOYAGE"),
        text(F.col(f"{v}.Name")).alias("VSL_NAME"),
        F.col(f"{v}.CompletedDateTime").alias("completed_raw"),
        F.col(f"{prefix}.Declaration.UnloadingLocation.ArrivalDate").alias("arrival_raw"),
        F.col(f"{prefix}.ExtraInfo.sender").alias("sender"),
    ]


def declaration_bills(d: DataFrame, keep_blank: bool = False) -> DataFrame:
    """One row per declared consignment, keeping its container array."""
    _, text = _id_rules(keep_blank)
    x = d.select(*_ENV, "p", F.posexplode("p.Declaration.Consignment").alias("cons_pos", "c"))
    return x.select(
        *_ENV, "cons_pos", *_decl_head(keep_blank=keep_blank),
        text("c.TransportContractDocument.ID").alias("master"),
        text("c.AssociatedTransportDocument.ID").alias("house"),
        F.col("c.TransportEquipment").alias("containers"),
    )


def declaration_containers(d: DataFrame) -> DataFrame:
    """One row per container listed beside the consignments (arrival reports)."""
    x = d.select(*_ENV, "p", F.posexplode("p.Declaration.TransportEquipment").alias("ctnr_pos", "e"))
    return x.select(*_ENV, "ctnr_pos", *_decl_head(), clean_id("e.EquipmentIdentification.ID").alias("CTNR_NO"))


def declaration_heads(d: DataFrame) -> DataFrame:
    return d.select(*_ENV, *_decl_head())


# --------------------------------------------------------------------------- receipt-only jobs

def _receipt_events(rows: DataFrame, t: Tables, grain: str, stage_no: str, stage_code: str,
                    name_from_dimension: bool = True) -> DataFrame:
    out = with_vessel_by_imo(rows, t.dims)
    if name_from_dimension:
        out = out.withColumn("VSL_NAME", F.col("ACCURATE_VSLNAME"))
    out = stage(receipt_rule(out), stage_no, stage_code, dims=t.dims)
    return finish(with_envelope_trace(out, "item_pos"), t.dims, ACK_DICTIONARY, grain)


def mt4101_bill_events(t: Tables) -> DataFrame:
    """Loading-manifest receipt verdicts per master bill (stage C8.5)."""
    b = receipt_bills(receipts(t, ["MT4101"]))
    b = b.withColumn("BL_NO", F.col("master")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    return _receipt_events(b, t, "bill", "C8.5", "E_cusDecl_MT4101")


def mt1101_bill_events(t: Tables) -> DataFrame:
    """Import-manifest receipt verdicts: masters at D6.1, sub-manifest house bills at D6a.3."""
    b = receipt_bills(receipts(t, ["MT1101"]), keep_blank=True)
    no_house = b.house == "N/A"
    sub_manifest = ~no_house & b.message_id_raw.startswith("D")
    b = b.where(no_house | sub_manifest)
    b = (
        b.withColumn("BL_NO", F.when(no_house, b.master).otherwise(b.house))
        .withColumn("MASTER_BL_NO", F.when(no_house, F.lit("N/A")).otherwise(b.master))
    )
    out = with_vessel_by_imo(b, t.dims).withColumn("VSL_NAME", F.col("ACCURATE_VSLNAME"))
    out = stage(
        receipt_rule(out),
        F.when(no_house, F.lit("D6.1")).otherwise(F.lit("D6a.3")),
        F.when(no_house, F.lit("I_cusDecl_mt1101")).otherwise(F.lit("I_cusDecl_mt1101Sub")),
        "I",
    )
    return finish(with_envelope_trace(out, "item_pos"), t.dims, ACK_DICTIONARY, "bill")


def mt3102_container_events(t: Tables, sub_manifest: bool) -> DataFrame:
    """Transfer-arrival receipt verdicts per container: ``SEA`` ids at D7.3, ``D`` ids at D8.1."""
    c = receipt_containers(receipts(t, ["MT3102"]))
    prefix = "D" if sub_manifest else "SEA"
    c = c.where(c.message_id_raw.startswith(prefix))
    if sub_manifest:
        return _receipt_events(c, t, "ctnr", "D8.1", "I_ctnrDeconsolidation_mt3102sub")
    return _receipt_events(c, t, "ctnr", "D7.3", "I_ctnrDeconsolidation_mt3102")


@shared
def mt5101_container_events(t: Tables) -> DataFrame:
    """Import-tally receipt verdicts per container (stage D3.3m)."""
    return _receipt_events(receipt_containers(receipts(t, ["MT5101"])), t, "ctnr", "D3.3m", "I_vslUnloading_mt5101")


def mt5101_bill_events(t: Tables) -> DataFrame:
    """Import-tally receipt verdicts per master bill (stage D3.3m)."""
    b = receipt_bills(receipts(t, ["MT5101"]))
    b = b.withColumn("BL_NO", F.col("master")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    return _receipt_events(b, t, "bill", "D3.3m", "I_vslUnloading_mt5101")


def mt5101_house_bill_events(t: Tables) -> DataFrame:
    """Import-tally dispatch verdicts per house bill (stage D3.3h)."""
    b = receipt_bills(receipts(t, ["MT5101"]))
    b = b.where(b.house != "N/A").withColumn("BL_NO", F.col("house")).withColumn("MASTER_BL_NO", F.col("master"))
    return _receipt_events(b, t, "bill", "D3.3h", "I_ctnrDeconsolidation_mt5101")


@shared
def mt5102_container_events(t: Tables) -> DataFrame:
    """Export-tally receipt verdicts per container (stage C10.11)."""
    return _receipt_events(receipt_containers(receipts(t, ["MT5102"])), t, "ctnr", "C10.11", "E_cusDecl_MT5102")


def mt5102_bill_events(t: Tables) -> DataFrame:
    """Export-tally receipt verdicts per master bill; the house bill goes to MASTER_BL_NO."""
    b = receipt_bills(receipts(t, ["MT5102"]))
    b = b.withColumn("BL_NO", F.col("master")).withColumn("MASTER_BL_NO", F.col("house"))
    return _receipt_events(b, t, "bill", "C10.11", "E_cusDecl_MT5102")


def mt6102_bill_events(t: Tables) -> DataFrame:
    """Distribution-receipt verdicts per master bill (stage D6a.5)."""
    b = receipt_bills(receipts(t, ["MT6102"]))
    b = b.withColumn("BL_NO", F.col("master")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    return _receipt_events(b, t, "bill", "D6a.5", "I_cusDecl_mt6102")


# --------------------------------------------------------------------------- correlated jobs

def _joined(decl: DataFrame, rcpt: DataFrame, keys: Sequence[str], within_minutes: int | None = None) -> DataFrame:
    """Declaration rows joined to receipt rows on equal keys (receipt columns prefixed ``r_``).

    With ``within_minutes`` the two must also have arrived within that many
    minutes of each other, the batch form of a join whose idle state expires.
    """
    r = rcpt.select(*keys, *[F.col(c).alias(f"r_{c}") for c in rcpt.columns if c not in keys])
    if within_minutes is None:
        return decl.join(r, list(keys), "inner")
    d = decl.alias("d")
    cond = [F.col(f"d.{k}") == r[k] for k in keys]
    bound = F.expr(f"INTERVAL {within_minutes} MINUTES")
    cond += [F.col("r_ingest_ts") >= F.col("d.ingest_ts") - bound, F.col("r_ingest_ts") <= F.col("d.ingest_ts") + bound]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    j = d.join(r, on, "inner")
    return j.select("d.*", *[F.col(f"r_{c}") for c in rcpt.columns if c not in keys])


def _receipt_trace(df: DataFrame, *positions: str) -> DataFrame:
    return df.withColumn("_ingest_ts", F.col("r_ingest_ts")).withColumn("_msgId", F.col("r_msgId")).withColumn(
        "_gid", F.concat(F.col("msgId"), F.lit("^"), F.col("bizUniqueId"), F.lit("^"), F.col("bizId"), F.lit(","),
                         F.col("r_msgId"), F.lit("^"), F.col("r_bizUniqueId"), F.lit("^"), F.col("r_bizId"))
    ).withColumn("_pos", F.array(*[F.col(p).cast("int") for p in positions])).withColumn(
        "_met_ts", F.greatest("ingest_ts", "r_ingest_ts")).withColumn("_other", F.col("msgId"))


def _joined_receipt_rule(df: DataFrame, strict: bool) -> DataFrame:
    """Receipt verdict with the declaration's function code deciding deletion."""
    out = receipt_rule(df, code="r_code", text="r_text", function_code="decl_function_code",
                       send_time="r_send_time", strict=strict)
    return out


def mt1101_container_events(t: Tables, within_minutes: int | None = None) -> DataFrame:
    """Declared containers of MT1101 consignments without a house bill, with the bill's verdict."""
    d = declaration_bills(declarations(t, ["MT1101"]))
    d = d.where(d.house == "N/A")
    d = d.select("*", F.posexplode("containers").alias("ctnr_pos", "e")).withColumn(
        "CTNR_NO", clean_id("e.EquipmentIdentification.ID"))
    r = receipt_bills(receipts(t, ["MT1101"]))
    j = _joined(d, r, ["message_id", "VSL_IMO_NO", "VOYAGE", "master"], within_minutes)
    j = with_vessel_by_imo(j, t.dims)
    j = stage(_joined_receipt_rule(j, strict=False), "D6.1", "I_cusDecl_mt1101", "I", dims=t.dims)
    return finish(_receipt_trace(j, "r_item_pos", "cons_pos", "ctnr_pos"), t.dims, ACK_DICTIONARY, "ctnr")


def mt2101_joined(t: Tables) -> DataFrame:
    """MT2101 consignments (function codes 9, 0, 5, 3) joined to their bill verdicts."""
    d = declaration_bills(declarations(t, ["MT2101"]))
    d = d.where(d.decl_function_code.isin("9", "0", "5", "3"))
    r = receipt_bills(receipts(t, ["MT2101"]))
    j = _joined(d, r, ["message_id", "VSL_IMO_NO", "VOYAGE", "master", "house"])
    j = with_vessel_by_imo(j, t.dims)
    return stage(_joined_receipt_rule(j, strict=True), "C7.1", "E_cusDecl_mt2101", "E", dims=t.dims)


def mt2101_bill_events(t: Tables) -> DataFrame:
    j = mt2101_joined(t)
    bl, master = bill_numbers(F.col("master"), F.col("house"))
    j = j.withColumn("BL_NO", bl).withColumn("MASTER_BL_NO", master)
    return finish(_receipt_trace(j, "r_item_pos", "cons_pos"), t.dims, ACK_DICTIONARY, "bill")


def mt2101_container_events(t: Tables) -> DataFrame:
    j = mt2101_joined(t)
    j = j.select("*", F.posexplode("containers").alias("ctnr_pos", "e")).withColumn(
        "CTNR_NO", clean_id("e.EquipmentIdentification.ID"))
    return finish(_receipt_trace(j, "r_item_pos", "cons_pos", "ctnr_pos"), t.dims, ACK_DICTIONARY, "ctnr")


def mt3101_bill_events(t: Tables) -> DataFrame:
    """MT3101 consignments joined to their bill verdicts; the bill is always the master."""
    d = declaration_bills(declarations(t, ["MT3101"]))
    r = receipt_bills(receipts(t, ["MT3101"]))
    j = _joined(d, r, ["message_id", "VSL_IMO_NO", "VOYAGE", "master", "house"])
    j = with_vessel_by_imo(j, t.dims, name_fallback="VSL_NAME")
    j = j.withColumn("BL_NO", F.col("master")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    j = stage(_joined_receipt_rule(j, strict=True), "C6.11", "E_cusDecl_mt3101", "E", dims=t.dims)
    return finish(_receipt_trace(j, "r_item_pos", "cons_pos"), t.dims, ACK_DICTIONARY, "bill")


@shared
def mt3101_container_events(t: Tables) -> DataFrame:
    """MT3101 declared containers joined to container verdicts."""
    d = declaration_containers(declarations(t, ["MT3101"]))
    r = receipt_containers(receipts(t, ["MT3101"]))
    j = _joined(d, r, ["message_id", "VSL_IMO_NO", "VOYAGE", "CTNR_NO"])
    j = with_vessel_by_imo(j, t.dims, name_fallback="VSL_NAME")
    j = stage(_joined_receipt_rule(j, strict=True), "C6.11", "E_cusDecl_mt3101", "E", dims=t.dims)
    return finish(_receipt_trace(j, "r_item_pos", "ctnr_pos"), t.dims, ACK_DICTIONARY, "ctnr")


def mt3101_bulk_gate_in_events(t: Tables) -> DataFrame:
    """Gate-in of every declared MT3101 bill at midnight of the arrival date.

    When the date is missing or not ``yyyyMMdd``, the send time of each receipt
    answering that consignment (equal message id, master and house) stands in.
    """
    d = declaration_bills(declarations(t, ["MT3101"]))
    d = d.withColumn("arrival", midnight_of_date8("arrival_raw", first8=False))
    r = receipt_bills(receipts(t, ["MT3101"])).select(
        "message_id", "master", "house", F.col("send_time").alias("time"), F.col("msgId").alias("r_msgId"),
        F.col("ingest_ts").alias("r_ingest_ts"))
    dated = d.where(F.col("arrival").isNotNull()).withColumn("time", F.col("arrival"))
    undated = d.where(F.col("arrival").isNull()).join(r, ["message_id", "master", "house"], "left")
    x = dated.unionByName(undated, allowMissingColumns=True)
    x = with_vessel_by_imo(x, t.dims, name_fallback="VSL_NAME")
    bl, master = bill_numbers(F.col("master"), F.col("house"))
    x = x.withColumn("BL_NO", bl).withColumn("MASTER_BL_NO", master)
    x = fact_rule(x, F.col("time"), deleted=flag_deleted("decl_function_code"), dims=t.dims,
                  dictionary="port_in_status")
    x = stage(x, "C6.1s", "E_portIn_costrpBulk", "E", dims=t.dims)
    x = with_envelope_trace(x, "cons_pos").withColumn("_other", F.col("r_msgId")).withColumn(
        "_met_ts", F.greatest("ingest_ts", "r_ingest_ts"))
    return finish(x, t.dims, "port_in_status", "bill")


@shared
def mt3102_arrival_container_events(t: Tables) -> DataFrame:
    """Sub-manifest MT3102 declared containers, stamped at midnight of the arrival date."""
    d = declaration_containers(declarations(t, ["MT3102"]))
    d = d.where(F.col("message_id_raw").startswith("D"))
    d = with_vessel_by_imo(d, t.dims, name_fallback="VSL_NAME")
    d = fact_rule(d, midnight_of_date8("arrival_raw"), deleted=flag_deleted("decl_function_code"), dims=t.dims,
                  dictionary="arrival_status")
    d = stage(d, "D8.1a", "I_ctnrDeconsolidation_mt3102subarv", "I", dims=t.dims)
    return finish(with_envelope_trace(d, "ctnr_pos"), t.dims, "arrival_status", "ctnr")


def mt5101_bulk_discharge_events(t: Tables) -> DataFrame:
    """Bulk discharge per receipt bill, timed by the declaration's tally completion time."""
    d = declaration_heads(declarations(t, ["MT5101"]))
    r = receipt_bills(receipts(t, ["MT5101"]))
    j = _joined(d, r, ["message_id", "VSL_IMO_NO", "VOYAGE"])
    j = with_vessel_by_imo(j, t.dims, name_fallback="VSL_NAME")
    j = j.withColumn("BL_NO", F.col("r_master")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    j = fact_rule(j, parse_tenths15("completed_raw"), desc=default_missing("r_text"), dims=t.dims,
                  dictionary="discharge_status")
    j = stage(j, "D3.3s", "I_vslUnloading_coarriBulk", "I", dims=t.dims)
    return finish(_receipt_trace(j, "r_item_pos"), t.dims, "discharge_status", "bill")


def mt5102_bulk_load_events(t: Tables) -> DataFrame:
    """Bulk loading of each declared MT5102 bill, timed by the tally completion time.

    Every declared bill pairs with every bill verdict of the receipts for the
    same message, vessel and voyage. All pairs of one declared bill share its
    time, so the merge keeps the pair with the first-arriving receipt bill;
    the receipt side is reduced to that one verdict per join key before the
    join instead of producing every pair.
    """
    d = declaration_bills(declarations(t, ["MT5102"]))
    r = receipt_bills(receipts(t, ["MT5102"]))
    first = r.groupBy("message_id", "VSL_IMO_NO", "VOYAGE").agg(
        F.min(F.struct("ingest_ts", "msgId", "item_pos", "text", "bizUniqueId", "bizId")).alias("f"))
    first = first.select(
        "message_id", "VSL_IMO_NO", "VOYAGE",
        F.col("f.ingest_ts").alias("r_ingest_ts"), F.col("f.msgId").alias("r_msgId"),
        F.col("f.item_pos").alias("r_item_pos"), F.col("f.text").alias("r_text"),
        F.col("f.bizUniqueId").alias("r_bizUniqueId"), F.col("f.bizId").alias("r_bizId"),
    )
    j = d.join(first, ["message_id", "VSL_IMO_NO", "VOYAGE"], "inner")
    j = with_vessel_by_imo(j, t.dims, name_fallback="VSL_NAME")
    j = j.withColumn("BL_NO", F.col("master")).withColumn("MASTER_BL_NO", F.lit("N/A"))
    j = fact_rule(j, parse_tenths_else_first14("completed_raw"), desc=default_missing("r_text"), dims=t.dims,
                  dictionary="load_status")
    j = stage(j, "C8.4s", "E_vslLoading_coarriBulk", "E", dims=t.dims)
    return finish(_receipt_trace(j, "r_item_pos", "cons_pos"), t.dims, "load_status", "bill")


# --------------------------------------------------------------------------- jobs as queries

def mt4101_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest loading-manifest receipt milestone of every master bill (stage C8.5)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt4101_bill_events(t), "bill", ["C8.5"])


def mt1101_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest import-manifest receipt milestone of every bill (stages D6.1, D6a.3)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt1101_bill_events(t), "bill", ["D6.1", "D6a.3"])


def mt1101_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest import-manifest milestone of every declared container (stage D6.1)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt1101_container_events(t), "ctnr", ["D6.1"])


def mt2101_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Export-manifest milestone per bill and verdict code (stage C7.1, null times kept).

    Where no row of a key has a time, the one whose later message arrived last stays.
    """
    t = Tables(spark, base)
    return merged(t.bill_status, mt2101_bill_events(t), "bill", ["C7.1"], wide=True, keep_null_times=True,
                  last_null_wins=True)


def mt2101_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Export-manifest milestone per container and verdict code (stage C7.1, null times kept)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt2101_container_events(t), "ctnr", ["C7.1"], wide=True, keep_null_times=True)


def mt3101_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Export arrival-report milestone per master bill and verdict code (stage C6.11)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt3101_bill_events(t), "bill", ["C6.11"], wide=True)


def mt3101_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Export arrival-report milestone per container and verdict code (stage C6.11)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt3101_container_events(t), "ctnr", ["C6.11"], wide=True)


def mt3101_bill_from_container(spark: SparkSession, base: str) -> DataFrame:
    """Accepted (``'01'``) arrival-report container milestones copied to their live bills."""
    t = Tables(spark, base)
    c = mt3101_container_events(t).where(F.col("BIZ_STATUS_CODE") == "01")
    bills = fan_out_to_bills(c, t.cargo_relation, scope="live", winners_only=True, wide=True)
    return merged(t.bill_status, bills, "bill", ["C6.11"], wide=True)


def mt3101_bulk_gate_in(spark: SparkSession, base: str) -> DataFrame:
    """Gate-in milestone of every bill of an export arrival report (stage C6.1s)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt3101_bulk_gate_in_events(t), "bill", ["C6.1s"])


def mt3102_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest transfer-arrival receipt milestone of every container (stage D7.3)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt3102_container_events(t, sub_manifest=False), "ctnr", ["D7.3"])


def mt3102_sub_container_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest sub-manifest transfer receipt milestone of every container (stage D8.1)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt3102_container_events(t, sub_manifest=True), "ctnr", ["D8.1"])


def mt3102_sub_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Sub-manifest transfer container milestones copied to linked house bills (stage D8.1)."""
    t = Tables(spark, base)
    bills = fan_out_to_bills(mt3102_container_events(t, sub_manifest=True), t.cargo_relation, scope="house", winners_only=True)
    return merged(t.bill_status, bills, "bill", ["D8.1"])


def mt3102_arrival_container(spark: SparkSession, base: str) -> DataFrame:
    """Arrival milestone of sub-manifest declared containers (stage D8.1a)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt3102_arrival_container_events(t), "ctnr", ["D8.1a"])


def mt3102_arrival_bill(spark: SparkSession, base: str) -> DataFrame:
    """Sub-manifest arrival container milestones copied to linked house bills (stage D8.1a)."""
    t = Tables(spark, base)
    bills = fan_out_to_bills(mt3102_arrival_container_events(t), t.cargo_relation, scope="house", winners_only=True)
    return merged(t.bill_status, bills, "bill", ["D8.1a"])


def mt5101_bulk_discharge(spark: SparkSession, base: str) -> DataFrame:
    """Bulk discharge milestone of each bill of an import tally receipt (stage D3.3s)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt5101_bulk_discharge_events(t), "bill", ["D3.3s"])


def mt5101_tally_container(spark: SparkSession, base: str) -> DataFrame:
    """Latest import-tally receipt milestone of every container (stage D3.3m)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt5101_container_events(t), "ctnr", ["D3.3m"])


def mt5101_tally_bill(spark: SparkSession, base: str) -> DataFrame:
    """Latest import-tally receipt milestone of every master bill (stage D3.3m)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt5101_bill_events(t), "bill", ["D3.3m"])


def mt5101_tally_bill_from_container(spark: SparkSession, base: str) -> DataFrame:
    """Import-tally container milestones copied to linked master bills (stage D3.3m)."""
    t = Tables(spark, base)
    bills = fan_out_to_bills(mt5101_container_events(t), t.cargo_relation, scope="master", winners_only=True)
    return merged(t.bill_status, bills, "bill", ["D3.3m"])


def mt5101_house_bill(spark: SparkSession, base: str) -> DataFrame:
    """Latest import-tally dispatch milestone of every house bill (stage D3.3h)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt5101_house_bill_events(t), "bill", ["D3.3h"])


def mt5101_house_bill_from_container_events(t: Tables, winners_only: bool = False) -> DataFrame:
    """Import-tally container milestones copied to linked house bills under the dispatch stage."""
    from quaytrace.operators.dimensions import stage_name_of

    bills = fan_out_to_bills(mt5101_container_events(t), t.cargo_relation, scope="house", winners_only=winners_only)
    return (
        bills.withColumn("BIZ_STAGE_NO", F.lit("D3.3h"))
        .withColumn("BIZ_STAGE_CODE", F.lit("I_ctnrDeconsolidation_mt5101"))
        .withColumn("BIZ_STAGE_NAME", stage_name_of(t.dims, "D3.3h", "I_ctnrDeconsolidation_mt5101"))
    )


def mt5101_house_bill_from_container(spark: SparkSession, base: str) -> DataFrame:
    """Import-tally container milestones copied to linked house bills (stage D3.3h)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt5101_house_bill_from_container_events(t, winners_only=True), "bill", ["D3.3h"])


def mt5102_bulk_load(spark: SparkSession, base: str) -> DataFrame:
    """Bulk loading milestone of each bill of an export tally declaration (stage C8.4s)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt5102_bulk_load_events(t), "bill", ["C8.4s"])


def mt5102_tally_container(spark: SparkSession, base: str) -> DataFrame:
    """Latest export-tally receipt milestone of every container (stage C10.11)."""
    t = Tables(spark, base)
    return merged(t.container_status, mt5102_container_events(t), "ctnr", ["C10.11"])


def mt5102_tally_bill(spark: SparkSession, base: str) -> DataFrame:
    """Latest export-tally receipt milestone of every master bill (stage C10.11)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt5102_bill_events(t), "bill", ["C10.11"])


def mt5102_tally_bill_from_container(spark: SparkSession, base: str) -> DataFrame:
    """Export-tally container milestones copied to their live bills (stage C10.11)."""
    t = Tables(spark, base)
    bills = fan_out_to_bills(mt5102_container_events(t), t.cargo_relation, scope="live", winners_only=True)
    return merged(t.bill_status, bills, "bill", ["C10.11"])


def mt6102_bill_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest distribution-receipt milestone of every master bill (stage D6a.5)."""
    t = Tables(spark, base)
    return merged(t.bill_status, mt6102_bill_events(t), "bill", ["D6a.5"])


# --------------------------------------------------------------------------- relation upkeep

def mt1101_relation_changes(t: Tables) -> DataFrame:
    """Relation changes from MT1101 declarations joined to their receipts.

    One row per declared bill and container; a consignment without a
    container array is bulk cargo (container ``'N/A'``), an empty array gives
    nothing. The declaration's function code decides the change: ``9`` upserts,
    ``0`` and ``5`` upsert real containers only, ``3`` deletes (a bulk row deletes the
    whole bill), others are ignored. The verdict itself is not tested.
    """
    d = declaration_bills(declarations(t, ["MT1101"]), keep_blank=True)
    r = receipt_bills(receipts(t, ["MT1101"]), keep_blank=True)
    j = _joined(d, r, ["message_id", "VSL_IMO_NO", "VOYAGE", "master"])
    none = F.array(F.lit(None).cast("struct<EquipmentIdentification: struct<ID: string>>"))
    j = j.select("*", F.posexplode(F.coalesce("containers", none)).alias("ctnr_pos", "e"))
    j = with_vessel_by_imo(j.withColumn("CTNR_NO", given_id("e.EquipmentIdentification.ID")), t.dims)
    bl, master = bill_numbers(F.col("master"), F.col("house"))
    code, bulk = F.col("decl_function_code"), F.col("CTNR_NO") == "N/A"
    kind = F.when((code == "9") | (code.isin("0", "5") & ~bulk), "upsert").when(
        code == "3", F.when(bulk, "bill_delete").otherwise("delete"))
    return j.select(
        "VSL_IMO_NO", "VSL_NAME", "VOYAGE", "ACCURATE_IMONO", "ACCURATE_VSLNAME",
        bl.alias("BL_NO"), master.alias("MASTER_BL_NO"), "CTNR_NO",
        F.lit("I").alias("I_E_MARK"), F.col("message_id_raw").alias("MESSAGE_ID"), F.col("sender").alias("SENDER_CODE"),
        F.when(bulk, F.lit("1")).otherwise(F.lit("0")).alias("BULK_FLAG"),
        F.col("r_send_time").alias("RSP_CREATE_TIME"), F.lit(None).cast("timestamp_ntz").alias("LASTUPDATEDDT"),
        flag_deleted(code).alias("ISDELETED"), kind.alias("kind"), F.greatest("ingest_ts", "r_ingest_ts").alias("_arrival"),
        F.struct("r_msgId", "msgId", "r_item_pos", "cons_pos", "ctnr_pos").alias("_seq"),
    ).where("kind is not null")


def _stored_changes(t: Tables) -> DataFrame:
    """The relation changes, computed once for the several steps that fold them."""
    ensure_checkpoint_dir(t.spark)
    return mt1101_relation_changes(t).checkpoint()


def mt1101_relation_upkeep(spark: SparkSession, base: str) -> DataFrame:
    """The bill-container relation table after applying MT1101 manifest changes."""
    t = Tables(spark, base)
    return apply_relation_changes(t.cargo_relation, _stored_changes(t)).select(*RELATION_COLUMNS)


def relation_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Audit log of the relation table: every row that an import manifest wrote, revived or deleted.

    First manifests and later amendments are one topic. ``streaming.runner`` appends the same log batch by batch.
    """
    t = Tables(spark, base)
    t.port_messages = t.port_messages.unionByName(t.read("manifest_amendments"))
    return relation_log(t.cargo_relation, _stored_changes(t)).drop("_arrival")


def join_with_state_retention(spark: SparkSession, base: str, retention_minutes: int = 10) -> DataFrame:
    """MT1101 declared containers joined to their receipts only when the two arrived within
    ``retention_minutes`` of each other (rows before merging).

    This is what a stream-stream join keeps when its idle state expires after
    the retention: bounded state, at the cost of receipts that come later.
    The streaming form is ``streaming.joins.retained_declaration_receipts``.
    """
    from quaytrace.operators.merge import TRACE_COLUMNS
    from quaytrace.plans.common import CTNR_COLUMNS

    t = Tables(spark, base)
    return mt1101_container_events(t, within_minutes=retention_minutes).drop(*TRACE_COLUMNS).select(*CTNR_COLUMNS)
