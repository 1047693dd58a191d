"""Flags and derived text columns of the status tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaytrace.functions.ids import MISSING, _col

# Verdict text marking a receipt that confirms a deletion ("delete").
DELETE_WORD = "删除"

# Description given to releases that are customs transit entries ("customs transit").
TRANSIT_DESC = "转关"


def flag_deleted(code: Column | str, deleted_code: str = "3") -> Column:
    """1 when the function code marks a deletion, else 0 (null gives 0)."""
    return F.when(_col(code) == deleted_code, F.lit(1)).otherwise(F.lit(0))


def flag_effective(code: Column | str, text: Column | str, text_required: bool = False) -> Column:
    """1 when the verdict code is ``'01'`` and its text does not contain ``删除``.

    Most jobs default a null text to ``'N/A'`` first, so a null text is
    effective; with ``text_required`` a null text is not.
    """
    code, text = _col(code), _col(text)
    if not text_required:
        text = F.coalesce(text, F.lit(MISSING))
    ok = (code == "01") & text.isNotNull() & ~text.contains(DELETE_WORD)
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def transit_entry_desc(entry_id: Column | str) -> Column:
    """``转关`` when the customs entry id has 16 characters or starts with ``00``."""
    e = _col(entry_id)
    is_transit = (F.length(e) == 16) | e.startswith("00")
    return F.when(is_transit, F.lit(TRANSIT_DESC)).otherwise(F.lit(MISSING))


def trace_id(msg_id: Column | str, unique_id: Column | str, biz_id: Column | str) -> Column:
    """Trace id ``msgId^bizUniqueId^bizId``; null when any part is null."""
    return F.concat(_col(msg_id), F.lit("^"), _col(unique_id), F.lit("^"), _col(biz_id))
