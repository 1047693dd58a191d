"""Reports that hold one side of the port's records against another.

Each answers a question that no single table does: which declarations are still
unanswered, which cargo is over, short, unreleased or left behind, and what happened to a
shipment. Both sides are reduced to one row for each item before they meet, so
repeated rows change nothing, and joins run on whole item keys, so that the busiest vessel call
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.functions import clean_text
from quaytrace.functions.flags import DELETE_WORD
from quaytrace.functions.ids import MISSING
from quaytrace.functions.times import parse_millis17
from quaytrace.operators.decode import DECLARATION_SCHEMA, RECEIPT_SCHEMA, parse_object
from quaytrace.operators.dimensions import with_status_name
from quaytrace.operators.numbering import numbered
from quaytrace.plans.changefeed import departure_notices, release_container_status
from quaytrace.plans.customs import ACK_DICTIONARY
from quaytrace.plans.terminal import coarri_container_status
from quaytrace.sources.envelope import messages
from quaytrace.sources.tables import Tables

CALL = ["VSL_IMO_NO", "VOYAGE"]
CONTAINER = [*CALL, "CTNR_NO"]
DECLARATION_TYPES = ["MT1101", "MT2101", "MT3101", "MT3102", "MT5101", "MT5102"]


def _hours(start: str, end: str) -> Column:
    """Hours from one instant to another."""
    return (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / 3.6e9


def _live(status: DataFrame) -> DataFrame:
    """Milestones that happened and were not withdrawn."""
    return status.where((F.col("ISDELETED") == 0) & F.col("BIZ_TIME").isNotNull())


def declaration_follow_up(spark: SparkSession, base: str) -> DataFrame:
    """Every customs declaration with its number of answers, the wait for the first, and what the latest says.

    Answers are reduced to one row for each message id before the join. Missing ids meet nothing.
    """
    t = Tables(spark, base)
    head = F.nullif(F.col("p.Head.MessageID"), F.lit("")).alias("_id")
    sent = parse_millis17(F.col("p.Head.SendTime"))
    answers = parse_object(messages(t.port_messages, ["MT9999"]), RECEIPT_SCHEMA).select(
        F.col("p.Head.MessageType").alias("bizId"), head, "ingest_ts",
        # The least of these belongs to the latest answer; one without a valid time counts as oldest.
        F.struct(sent.isNull().alias("unsent"), (-F.unix_micros(sent.cast("timestamp"))).alias("age"), "ingest_ts", "msgId",
                 F.col("p.Response.ResponseType.Code").alias("code")).alias("answer"))
    answers = answers.where("_id is not null").groupBy("bizId", "_id").agg(
        F.count("*").alias("answers"), F.min("ingest_ts").alias("_first"), F.min("answer").alias("_last"))
    declared = parse_object(messages(t.port_messages, DECLARATION_TYPES), DECLARATION_SCHEMA).select(
        "msgId", "bizId", F.col("p.Head.MessageID").alias("message_id"), F.col("ingest_ts").alias("declared_at"), head)
    found = declared.join(answers, ["bizId", "_id"], "left").withColumn("last_code", F.col("_last.code"))
    found = with_status_name(found, t.dims, ACK_DICTIONARY, code="last_code")
    return found.select("msgId", "bizId", "message_id", "declared_at", F.coalesce("answers", F.lit(0)).alias("answers"),
                        _hours("declared_at", "_first").alias("wait_hours"), "last_code",
                        F.when(F.col("answers") > 0, F.col("BIZ_STATUS")).alias("last_status"))


def shipment_history(spark: SparkSession, base: str) -> DataFrame:
    """Every milestone of a shipment's master bill, house bills and containers in one time line."""
    t = Tables(spark, base)
    master = F.when(F.col("MASTER_BL_NO") != MISSING, F.col("MASTER_BL_NO")).otherwise(F.col("BL_NO"))
    links = t.cargo_relation.where("ISDELETED = 0").select(*CALL, master.alias("shipment_no"), "BL_NO", "CTNR_NO")

    def item(kind, column):
        return F.struct(F.lit(kind).alias("item_type"), F.col(column).alias("item"))

    items = links.select(*CALL, "shipment_no", F.inline(F.array(
        item("bill", "shipment_no"), item("bill", "BL_NO"), item("container", "CTNR_NO")))).where(F.col("item") != MISSING).distinct()
    shown = ["BIZ_STAGE_NO", "BIZ_STAGE_NAME", "BIZ_TIME", "BIZ_STATUS_CODE", "BIZ_STATUS"]
    events = _live(t.bill_status).select(*CALL, F.lit("bill").alias("item_type"), F.col("BL_NO").alias("item"), *shown).unionByName(
        _live(t.container_status).select(*CALL, F.lit("container").alias("item_type"), F.col("CTNR_NO").alias("item"), *shown))
    line = numbered(items.join(events, [*CALL, "item_type", "item"]), [*CALL, "shipment_no"],
                    ["BIZ_TIME", "item_type", "item", "BIZ_STAGE_NO", "BIZ_STATUS_CODE"], "event_no", {"_previous": "BIZ_TIME"})
    return line.select(*CALL, "shipment_no", "event_no", "item_type", "item", *shown, _hours("_previous", "BIZ_TIME").alias("hours_since_previous"))


def discharge_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Import containers that were manifested, discharged or both: landed, over, short or still pending."""
    t = Tables(spark, base)
    manifested = t.cargo_relation.where((F.col("I_E_MARK") == "I") & (F.col("ISDELETED") == 0) & (F.col("CTNR_NO") != MISSING)).groupBy(
        *CONTAINER).agg(F.countDistinct("BL_NO").alias("bills"))
    discharged = _live(t.container_status).where("BIZ_STAGE_NO = 'D3.3'").groupBy(*CONTAINER).agg(F.max("BIZ_TIME").alias("discharged_at"))
    ended = _live(t.vessel_status).where("BIZ_STAGE_NO = 'D3.3c'").select(
        "VSL_IMO_NO", F.col("VOYAGE_IN").alias("VOYAGE"), F.lit(True).alias("_ended")).distinct()
    outcome = F.when(F.col("bills").isNull(), "over").when(F.col("discharged_at").isNotNull(), "landed").when(
        F.col("_ended"), "short").otherwise("pending")
    return manifested.join(discharged, CONTAINER, "full_outer").join(ended, CALL, "left").select(
        *CONTAINER, F.coalesce("bills", F.lit(0)).alias("bills"), "discharged_at", outcome.alias("outcome"))


def loading_release_check(spark: SparkSession, base: str) -> DataFrame:
    """Export containers loaded with a customs release, before it was given, or without one.

    Ids meet whatever their case and outer spaces; a missing vessel id meets no release.
    """
    loaded = _live(coarri_container_status(spark, base)).where("BIZ_STAGE_NO = 'C8.4'").select(*CONTAINER, F.col("BIZ_TIME").alias("loaded_at"))
    key = [f"_{c}" for c in CONTAINER]
    released = _live(release_container_status(spark, base)).where("BIZ_STAGE_NO = 'C7.9'").groupBy(
        *[clean_text(c).alias(k) for c, k in zip(CONTAINER, key)]).agg(F.min("BIZ_TIME").alias("released_at"))
    found = loaded.withColumns({k: clean_text(c) for c, k in zip(CONTAINER, key)}).join(
        released.where(F.col(key[0]) != MISSING), key, "left")
    outcome = F.when(F.col(key[0]) == MISSING, "unknown").when(F.col("released_at").isNull(), "missing").when(
        F.col("released_at") > F.col("loaded_at"), "late").otherwise("released")
    return found.select(*CONTAINER, "loaded_at", "released_at", outcome.alias("outcome"))


def left_behind_cargo(spark: SparkSession, base: str) -> DataFrame:
    """Export containers booked on a departed vessel that it did not load: left in the port, or never there."""
    t = Tables(spark, base)
    calls = departure_notices(t).select(F.replace(clean_text("imo_raw"), F.lit("UN"), F.lit("")).alias("VSL_IMO_NO"),
                                        clean_text("voyage_out_raw").alias("VOYAGE"), "departed_at")
    calls = calls.where((F.trim("VSL_IMO_NO") != "") & (F.trim("VOYAGE") != "") & F.col("departed_at").isNotNull()).groupBy(*CALL).agg(
        F.max("departed_at").alias("departed_at"))
    booked = t.cargo_relation.where((F.col("I_E_MARK") == "E") & (F.col("ISDELETED") == 0) & (F.col("CTNR_NO") != MISSING)).groupBy(
        *CONTAINER).agg(F.countDistinct("BL_NO").alias("bills"))
    stage = F.col("BIZ_STAGE_NO")
    seen = _live(t.container_status).where(stage.isin("C8.4", "C6.1")).groupBy(*CONTAINER).agg(
        F.max(F.when(stage == "C8.4", F.col("BIZ_TIME"))).alias("_loaded_at"),
        F.max(F.when(stage == "C6.1", F.col("BIZ_TIME"))).alias("gated_in_at"))
    return booked.join(calls, CALL).join(seen, CONTAINER, "left").where("_loaded_at is null").select(
        *CONTAINER, "departed_at", "gated_in_at", "bills",
        F.when(F.col("gated_in_at").isNotNull(), "left_behind").otherwise("no_show").alias("outcome"))


def vessel_call_progress(spark: SparkSession, base: str) -> DataFrame:
    """How many of a vessel call's containers and bulk bills have passed each milestone, and when the first and last did."""
    t = Tables(spark, base)
    call = [*CALL, "I_E_MARK", "item_type"]
    bulk = F.col("CTNR_NO") == MISSING
    items = t.cargo_relation.where("ISDELETED = 0").select(
        *CALL, F.coalesce("I_E_MARK", F.lit(MISSING)).alias("I_E_MARK"), F.when(bulk, "bulk").otherwise("container").alias("item_type"),
        F.when(bulk, F.col("BL_NO")).otherwise(F.col("CTNR_NO")).alias("item")).distinct()

    def passed(status, kind, column):
        rows = _live(status).where("BIZ_STATUS_IFFECTIVE = 1")
        return rows.groupBy(*CALL, F.lit(kind).alias("item_type"), F.col(column).alias("item"), "BIZ_STAGE_NO").agg(F.max("BIZ_TIME").alias("_at"))

    stages = passed(t.container_status, "container", "CTNR_NO").unionByName(passed(t.bill_status, "bulk", "BL_NO"))
    steps = items.join(stages, [*CALL, "item_type", "item"]).groupBy(*call, "BIZ_STAGE_NO").agg(
        F.count("*").alias("passed"), F.min("_at").alias("first_at"), F.max("_at").alias("last_at"))
    return items.groupBy(*call).agg(F.count("*").alias("items")).join(steps, call, "left").select(
        *call, F.coalesce("BIZ_STAGE_NO", F.lit(MISSING)).alias("BIZ_STAGE_NO"), "items", F.coalesce("passed", F.lit(0)).alias("passed"),
        "first_at", "last_at")


# Direction of a stay in the port, and the stages at which it begins and ends.
STAYS = [("I", "D3.3", "D7.7"), ("E", "C6.1", "C8.4")]


def yard_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Containers that entered, left and stood in the port, hour by hour and by direction."""
    from pyspark.sql import Window

    live, stage = _live(Tables(spark, base).container_status), F.col("BIZ_STAGE_NO")
    times = live.where(stage.isin([s for _, *ends in STAYS for s in ends])).groupBy(*CONTAINER).agg(
        *[F.max(F.when(stage == s, F.col("BIZ_TIME"))).alias(f"{d}_{name}") for d, *ends in STAYS for s, name in zip(ends, ("in", "out"))])
    stays = times.select(F.inline(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(f"{d}_in").alias("entered"),
                                                     F.col(f"{d}_out").alias("left")) for d, *_ in STAYS])))
    stays = stays.where("entered is not null and (left is null or left >= entered)")
    moves = stays.select("direction", F.inline(F.array(
        F.struct(F.col("entered").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("ended"), F.lit(None).cast("double").alias("stay")),
        F.struct(F.col("left").alias("at"), F.lit(0).alias("began"), F.lit(1).alias("ended"), _hours("entered", "left").alias("stay")))))
    hours = moves.where("at is not null").groupBy("direction", F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum("began").alias("began"), F.sum("ended").alias("ended"), F.avg("stay").alias("mean_stay_hours"))
    # One row an hour and direction is left here, whatever the number of containers.
    so_far = Window.partitionBy("direction").orderBy("hour_start")
    return hours.select("direction", "hour_start", "began", "ended", F.sum(F.col("began") - F.col("ended")).over(so_far).alias("present"),
                        "mean_stay_hours")


def sender_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """How each sender's customs manifests fare: bills, tries, acceptance at first or later, and hours until then.

    Every declaration of a bill is a try. Tries and verdicts are both reduced to one row for each
    message id and bill before they meet.
    """
    t = Tables(spark, base)
    topic = t.port_messages.unionByName(t.read("manifest_amendments"))
    sent = parse_millis17(F.col("p.Head.SendTime")).alias("sent")
    key = ["message_type", "_id", "bill"]

    def bills(rows, part, *more):
        house, master = F.col("c.AssociatedTransportDocument.ID"), F.col("c.TransportContractDocument.ID")
        found = rows.select("msgId", "bizId", "ingest_ts", "p", F.explode(f"p.{part}.Consignment").alias("c"))
        return found.select("msgId", "ingest_ts", F.nullif(F.col("p.Head.MessageID"), F.lit("")).alias("_id"), sent,
                            clean_text(F.coalesce(F.nullif(house, F.lit("")), master)).alias("bill"), *more).where("bill != ''")

    declared = parse_object(messages(topic, ["MT1101", "MT2101"]), DECLARATION_SCHEMA)
    declared = declared.where(~F.col("p.Head.FunctionCode").eqNullSafe("3"))
    sender = F.coalesce(F.nullif(F.col("p.ExtraInfo.sender"), F.lit("")), F.lit(MISSING)).alias("sender")
    tries = bills(declared, "Declaration", sender, F.col("bizId").alias("message_type")).distinct()
    text = F.col("c.ResponseType.Text")
    text = F.when(F.col("p.Head.MessageType") == "MT1101", F.coalesce(text, F.lit(""))).otherwise(text)
    verdicts = bills(parse_object(messages(topic, ["MT9999"]), RECEIPT_SCHEMA), "Response", F.col("p.Head.MessageType").alias("message_type"),
                     (F.col("c.ResponseType.Code") == "01").alias("passed"), (~text.contains(DELETE_WORD)).alias("stands"))
    accepted = verdicts.where("passed and stands and _id is not null").groupBy(*key).agg(F.min("sent").alias("accepted_at")).withColumn(
        "accepted", F.lit(1))
    met = tries.join(accepted, key, "left")
    per_bill = met.groupBy("message_type", "sender", "bill").agg(
        F.count("*").alias("tries"), F.max("accepted").alias("accepted"), F.min("accepted_at").alias("accepted_at"),
        F.min(F.struct("ingest_ts", "msgId", "accepted", "sent")).alias("first"))
    per_bill = per_bill.withColumn("first_sent", F.col("first.sent"))
    return per_bill.groupBy("message_type", "sender").agg(
        F.count("*").alias("bills"), F.sum("tries").alias("tries"), F.count("accepted").alias("accepted"),
        F.count("first.accepted").alias("accepted_first"),
        F.avg(F.when(F.col("accepted") == 1, _hours("first_sent", "accepted_at"))).alias("mean_hours"))
