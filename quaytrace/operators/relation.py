"""The bill-container relation table and the jobs that read it.

``cargo_relation`` has one row per (IMO, voyage, bill, container) and grows
with the cargo, so it is never broadcast on purpose: joins against it are
shuffle joins on the full item key, which spreads even the busiest vessel
call over many tasks. Lookups that only need one answer per vessel call
first reduce the relation to one row per (name, voyage) with a partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaytrace.functions.ids import MISSING, clean_text
from quaytrace.operators.merge import TRACE_COLUMNS, latest_candidates

_BILL_OUT = [
    "VSL_IMO_NO", "VSL_NAME", "VOYAGE", "ACCURATE_IMONO", "ACCURATE_VSLNAME", "BL_NO", "MASTER_BL_NO",
    "I_E_MARK", "BIZ_STAGE_NO", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME", "BIZ_TIME", "BIZ_STATUS_CODE",
    "BIZ_STATUS", "BIZ_STATUS_DESC", "ISDELETED", "BIZ_STATUS_IFFECTIVE",
]


def relation_scope(rel: DataFrame, scope: str) -> DataFrame:
    """Relation rows in scope: ``live`` (not deleted), ``master`` or ``house`` bills (deleted included),
    or ``all``."""
    if scope == "live":
        return rel.where(F.col("ISDELETED") == 0)
    if scope == "master":
        return rel.where(F.col("MASTER_BL_NO") == MISSING)
    if scope == "house":
        return rel.where(F.col("MASTER_BL_NO") != MISSING)
    if scope == "all":
        return rel
    raise ValueError(f"unknown relation scope {scope!r}")


def fan_out_to_bills(ctnr_events: DataFrame, rel: DataFrame, scope: str, match_name: bool = False,
                     winners_only: bool = False, wide: bool = False) -> DataFrame:
    """Copy container events to the bills linked to the container on the same vessel call.

    Bill numbers come from the relation, every other column from the event.
    With ``match_name`` the relation's vessel name must equal the event's too.
    With ``winners_only`` only each container's winning event per stage (and
    status code, with ``wide``) is copied: what a merge of the copies keeps.
    """
    keys = ["VSL_IMO_NO", "VOYAGE", "CTNR_NO"] + (["VSL_NAME"] if match_name else [])
    if winners_only:
        per = keys + ["BIZ_STAGE_NO"] + (["BIZ_STATUS_CODE"] if wide else [])
        ctnr_events = latest_candidates(ctnr_events, per)
    r = relation_scope(rel, scope).select(
        *keys, F.col("BL_NO").alias("_rel_bl"), F.col("MASTER_BL_NO").alias("_rel_master")
    )
    j = ctnr_events.join(r, keys, "inner")
    j = j.withColumn("BL_NO", F.col("_rel_bl")).withColumn(
        "MASTER_BL_NO", F.lit(MISSING) if scope == "master" else F.col("_rel_master")
    )
    return j.select(*_BILL_OUT, *TRACE_COLUMNS)


def fan_out_master_to_house(bill_events: DataFrame, rel: DataFrame, winners_only: bool = False) -> DataFrame:
    """Copy master-bill events to the house bills under that master (deleted links included).

    Matches on vessel name, voyage and master bill number; with ``winners_only``
    only each master bill's winning event per stage is copied.
    """
    if winners_only:
        bill_events = latest_candidates(
            bill_events, ["VSL_IMO_NO", "VSL_NAME", "VOYAGE", "BL_NO", "BIZ_STAGE_NO"])
    r = rel.where(F.col("MASTER_BL_NO") != MISSING).select(
        F.col("VSL_NAME").alias("_r_name"), F.col("VOYAGE").alias("_r_voyage"),
        F.col("MASTER_BL_NO").alias("_r_master"), F.col("BL_NO").alias("_r_bl"),
    )
    cond = (
        (F.col("VSL_NAME") == F.col("_r_name"))
        & (F.col("VOYAGE") == F.col("_r_voyage"))
        & (F.col("BL_NO") == F.col("_r_master"))
    )
    j = bill_events.join(r, cond, "inner")
    j = j.withColumn("MASTER_BL_NO", F.col("_r_master")).withColumn("BL_NO", F.col("_r_bl"))
    return j.select(*_BILL_OUT, *TRACE_COLUMNS)


def imo_by_name_and_voyage(rel: DataFrame, known_only: bool = False) -> DataFrame:
    """One IMO answer per (cleaned vessel name, voyage) from live relation rows.

    The answer is the row with the latest ``LASTUPDATEDDT`` (null counts as
    oldest), ties to the greatest IMO. That may be ``'N/A'``, unless
    ``known_only`` leaves such rows out first. Columns: vsl_name, voyage, vsl_imo_no,
    accurate_imono, accurate_vslname, rows.
    """
    live = rel.where(F.col("ISDELETED") == 0)
    if known_only:
        live = live.where(F.col("VSL_IMO_NO") != MISSING)
    best = F.max(F.struct("LASTUPDATEDDT", "VSL_IMO_NO", "ACCURATE_IMONO", "ACCURATE_VSLNAME")).alias("_b")
    g = live.groupBy(clean_text("VSL_NAME").alias("vsl_name"), F.col("VOYAGE").alias("voyage")).agg(
        best, F.count(F.lit(1)).alias("rows")
    )
    return g.select(
        "vsl_name", "voyage",
        F.col("_b.VSL_IMO_NO").alias("vsl_imo_no"),
        F.col("_b.ACCURATE_IMONO").alias("accurate_imono"),
        F.col("_b.ACCURATE_VSLNAME").alias("accurate_vslname"),
        "rows",
    )


def with_imo_from_relation(df: DataFrame, rel: DataFrame, name: str = "VSL_NAME", voyage: str = "VOYAGE",
                           accurate: bool = False) -> DataFrame:
    """``with_imo_from_answers`` for the answers of the relation ``rel``."""
    return with_imo_from_answers(df, imo_by_name_and_voyage(rel), name, voyage, accurate)


def with_imo_from_answers(df: DataFrame, answers: DataFrame, name: str = "VSL_NAME", voyage: str = "VOYAGE",
                          accurate: bool = False) -> DataFrame:
    """Set ``VSL_IMO_NO`` from ``imo_by_name_and_voyage`` by vessel name and voyage (``'N/A'`` when unknown).

    With ``accurate`` also set ``ACCURATE_IMONO`` and ``ACCURATE_VSLNAME`` from the same relation row.
    """
    lk = answers.select(
        F.col("vsl_name").alias("_lk_name"), F.col("voyage").alias("_lk_voyage"),
        F.col("vsl_imo_no").alias("_lk_imo"), F.col("accurate_imono").alias("_lk_acc_imo"),
        F.col("accurate_vslname").alias("_lk_acc_name"),
    )
    cond = (F.col(name) == F.col("_lk_name")) & (F.col(voyage) == F.col("_lk_voyage"))
    out = df.join(lk, cond, "left").withColumn("VSL_IMO_NO", F.coalesce(F.col("_lk_imo"), F.lit(MISSING)))
    if accurate:
        out = out.withColumn("ACCURATE_IMONO", F.coalesce(F.col("_lk_acc_imo"), F.lit(MISSING))).withColumn(
            "ACCURATE_VSLNAME", F.coalesce(F.col("_lk_acc_name"), F.lit(MISSING)))
    return out.drop("_lk_name", "_lk_voyage", "_lk_imo", "_lk_acc_imo", "_lk_acc_name")

