"""Identifier normalisation.

Port messages carry vessel, voyage, bill and container identifiers typed by
hand: lower case, padded, with embedded tabs or line breaks, and IMO numbers
prefixed with ``UN``. Missing text is stored as the sentinel ``'N/A'``, also
inside table keys, so that every key column is non-null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel that stands for missing text in every status table.
MISSING = "N/A"

# Control characters removed anywhere in an identifier: tab, line feed, carriage return.
_CONTROL_CHARS = "[\t\n\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_keep_case(c: Column | str) -> Column:
    """Remove tab, LF and CR anywhere, then trim spaces; case is kept."""
    return F.trim(F.regexp_replace(_col(c), _CONTROL_CHARS, ""))


def clean_text(c: Column | str) -> Column:
    """Remove tab, LF and CR anywhere, trim and upper-case (null stays null)."""
    return F.upper(clean_keep_case(c))


def default_missing(c: Column | str) -> Column:
    """Null or empty text becomes ``'N/A'``."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(MISSING)).otherwise(c)


def missing_text(c: Column | str) -> Column:
    """Null, empty or the literal string ``'null'`` become SQL null.

    Change-feed exports sometimes write a missing value as the text ``null``.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == "") | (c == "null"), F.lit(None).cast("string")).otherwise(c)


def clean_id(c: Column | str) -> Column:
    """Cleaned identifier, ``'N/A'`` when nothing is left."""
    return default_missing(clean_text(c))


def clean_imo(c: Column | str) -> Column:
    """Cleaned IMO number: like :func:`clean_id`, and every ``UN`` is removed."""
    return default_missing(F.replace(clean_text(c), F.lit("UN"), F.lit("")))


def given_id(c: Column | str) -> Column:
    """Cleaned identifier, ``'N/A'`` only for null or empty text; a blank one gives ``''``.

    Import manifests tell a bill without a number from one whose number was left blank.
    """
    return clean_text(default_missing(c))


def given_imo(c: Column | str) -> Column:
    """Like :func:`given_id`, and every ``UN`` is removed."""
    return F.replace(given_id(c), F.lit("UN"), F.lit(""))
