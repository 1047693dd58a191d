"""Columns, keys and finishing steps shared by every milestone job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaytrace.functions import default_missing, flag_deleted, flag_effective, trace_id
from quaytrace.operators.dimensions import (
    Dimensions,
    stage_name_of,
    status_name_of,
    with_stage_name,
    with_status_name,
)
from quaytrace.operators.merge import TRACE_COLUMNS, merge_if_newer

VESSEL_COLUMNS = ["VSL_IMO_NO", "VSL_NAME", "VOYAGE", "ACCURATE_IMONO", "ACCURATE_VSLNAME"]
STATUS_COLUMNS = [
    "I_E_MARK", "BIZ_STAGE_NO", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME", "BIZ_TIME",
    "BIZ_STATUS_CODE", "BIZ_STATUS", "BIZ_STATUS_DESC", "ISDELETED", "BIZ_STATUS_IFFECTIVE",
]
BILL_COLUMNS = VESSEL_COLUMNS + ["BL_NO", "MASTER_BL_NO"] + STATUS_COLUMNS
CTNR_COLUMNS = VESSEL_COLUMNS + ["CTNR_NO"] + STATUS_COLUMNS
BILL_KEY = ["VSL_IMO_NO", "VOYAGE", "BL_NO", "BIZ_STAGE_NO"]
CTNR_KEY = ["VSL_IMO_NO", "VOYAGE", "CTNR_NO", "BIZ_STAGE_NO"]
# Jobs that keep one row per status code and not one per stage.
BILL_WIDE_KEY = BILL_KEY + ["BIZ_STATUS_CODE"]
CTNR_WIDE_KEY = CTNR_KEY + ["BIZ_STATUS_CODE"]

VESSEL_CALL_COLUMNS = [
    "VSL_IMO_NO", "VSL_NAME", "VOYAGE_IN", "VOYAGE_OUT", "CUS_CUSTOMS_CODE", "CUS_CUSTOMS_NAME",
    "MSA_DOCK_CODE", "MSA_DOCK_NAME", "MSA_BERTH_CODE", "MSA_BERTH_NAME", "DATA_SOURCE",
    "BIZ_STAGE_NO", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME", "BIZ_TIME", "BIZ_STATUS_CODE",
    "BIZ_STATUS", "BIZ_STATUS_DESC", "ISDELETED",
]
VESSEL_CALL_KEY = ["VSL_IMO_NO", "VOYAGE_IN", "VOYAGE_OUT", "BIZ_STAGE_NO"]


def columns_for(grain: str) -> list[str]:
    return BILL_COLUMNS if grain == "bill" else CTNR_COLUMNS


def key_for(grain: str, wide: bool = False) -> list[str]:
    if grain == "bill":
        return BILL_WIDE_KEY if wide else BILL_KEY
    return CTNR_WIDE_KEY if wide else CTNR_KEY


def with_envelope_trace(df: DataFrame, *positions: str | Column) -> DataFrame:
    """Carry the envelope's arrival, id and trace id, plus element positions."""
    pos = [F.col(p) if isinstance(p, str) else p for p in positions]
    return (
        df.withColumn("_ingest_ts", F.col("ingest_ts"))
        .withColumn("_met_ts", F.col("ingest_ts"))
        .withColumn("_other", F.lit(None).cast("string"))
        .withColumn("_msgId", F.col("msgId"))
        .withColumn("_gid", trace_id("msgId", "bizUniqueId", "bizId"))
        .withColumn("_pos", F.array(*[p.cast("int") for p in pos]) if pos else F.array().cast("array<int>"))
    )


def stage(df: DataFrame, stage_no: str | Column, stage_code: str | Column, ie_mark: str | Column | None = None,
          dims: Dimensions | None = None) -> DataFrame:
    """Set the stage number, code and direction mark (the code's first letter by default).

    With ``dims`` and a constant stage, the stage name is resolved here once.
    """
    no = F.lit(stage_no) if isinstance(stage_no, str) else stage_no
    code = F.lit(stage_code) if isinstance(stage_code, str) else stage_code
    out = df.withColumn("BIZ_STAGE_NO", no).withColumn("BIZ_STAGE_CODE", code)
    if dims is not None and isinstance(stage_no, str) and isinstance(stage_code, str):
        out = out.withColumn("BIZ_STAGE_NAME", stage_name_of(dims, stage_no, stage_code))
    if ie_mark is None:
        mark = F.substring(F.col("BIZ_STAGE_CODE"), 1, 1)
    else:
        mark = F.lit(ie_mark) if isinstance(ie_mark, str) else ie_mark
    return out.withColumn("I_E_MARK", mark)


def receipt_rule(df: DataFrame, code: str = "code", text: str = "text", function_code: str = "function_code",
                 send_time: str = "send_time", strict: bool = False) -> DataFrame:
    """Status columns of a customs receipt verdict.

    Time is the receipt's send time; code and description are the verdict's,
    a missing description is ``'N/A'``. With ``strict`` (export manifest and
    arrival report) a missing code is ``'N/A'`` and a missing text is not
    effective.
    """
    c = F.col(code)
    return (
        df.withColumn("BIZ_TIME", F.col(send_time))
        .withColumn("BIZ_STATUS_CODE", default_missing(c) if strict else c)
        .withColumn("BIZ_STATUS_DESC", default_missing(text))
        .withColumn("ISDELETED", flag_deleted(function_code))
        .withColumn("BIZ_STATUS_IFFECTIVE", flag_effective(code, text, text_required=strict))
    )


def fact_rule(df: DataFrame, time: Column, code: str | Column = "1", desc: str | Column = "N/A",
              deleted: Column | None = None, dims: Dimensions | None = None,
              dictionary: str | None = None) -> DataFrame:
    """Status columns of a fact reported by a terminal or a database: status ``'1'``, effective.

    With ``dims`` and a constant code and dictionary, the status name is resolved here once.
    """
    if dims is not None and dictionary is not None and isinstance(code, str):
        df = df.withColumn("BIZ_STATUS", status_name_of(dims, dictionary, code))
    return (
        df.withColumn("BIZ_TIME", time)
        .withColumn("BIZ_STATUS_CODE", F.lit(code) if isinstance(code, str) else code)
        .withColumn("BIZ_STATUS_DESC", F.lit(desc) if isinstance(desc, str) else desc)
        .withColumn("ISDELETED", deleted if deleted is not None else F.lit(0))
        .withColumn("BIZ_STATUS_IFFECTIVE", F.lit(1))
    )


def finish(df: DataFrame, dims: Dimensions, dictionary: str | Column | None, grain: str,
           stage_name: bool = True) -> DataFrame:
    """Look up stage and status names and keep the table's columns plus the trace."""
    out = with_stage_name(df, dims) if stage_name and "BIZ_STAGE_NAME" not in df.columns else df
    if dictionary is not None and "BIZ_STATUS" not in out.columns:
        out = with_status_name(out, dims, dictionary)
    return out.select(*columns_for(grain), *TRACE_COLUMNS)


def merged(stored: DataFrame, events: DataFrame, grain: str, stages: Sequence[str], wide: bool = False,
           keep_null_times: bool = False, last_null_wins: bool = False) -> DataFrame:
    """The status table after merging ``events``, restricted to ``stages``."""
    cols = columns_for(grain)
    old = stored.where(F.col("BIZ_STAGE_NO").isin(list(stages))).select(*cols)
    new = events.where(F.col("BIZ_STAGE_NO").isin(list(stages)))
    return merge_if_newer(old, new, key_for(grain, wide), cols, keep_null_times, last_null_wins)


def bill_numbers(master: Column, house: Column) -> tuple[Column, Column]:
    """(BL_NO, MASTER_BL_NO): the house bill under its master, or the master alone."""
    has_house = house != "N/A"
    return (
        F.when(has_house, house).otherwise(master),
        F.when(has_house, master).otherwise(F.lit("N/A")),
    )

