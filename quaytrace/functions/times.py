"""Parsing of the zoneless wall-clock times found in payloads.

All results are ``timestamp_ntz``. Anything that does not have exactly the
expected shape, or names an impossible instant (month 13, second 60), gives
null instead of failing the job. Spark parses a fraction only after a dot, so
compact millisecond and tenth-of-second forms get one inserted first.

Parsing goes straight to ``timestamp_ntz``, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaytrace.functions.ids import _col


def _parse(text: Column, fmt: str) -> Column:
    # Validity is tested with the lenient parser; the value is then parsed straight to a
    # zoneless timestamp, so the session time zone never shifts a wall-clock time.
    ok = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def _guarded(c: Column, pattern: str, parsed: Column) -> Column:
    return F.when(c.rlike(pattern), parsed)


def parse_millis17(c: Column | str) -> Column:
    """``yyyyMMddHHmmssSSS`` (17 digits) to a timestamp with milliseconds."""
    c = _col(c)
    dotted = F.concat(F.substring(c, 1, 14), F.lit("."), F.substring(c, 15, 3))
    return _guarded(c, r"^[0-9]{17}$", _parse(dotted, "yyyyMMddHHmmss.SSS"))


def parse_tenths15(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` plus one digit of tenths (15 digits)."""
    c = _col(c)
    dotted = F.concat(F.substring(c, 1, 14), F.lit("."), F.substring(c, 15, 1))
    return _guarded(c, r"^[0-9]{15}$", _parse(dotted, "yyyyMMddHHmmss.S"))


def parse_compact_seconds(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` (14 digits)."""
    c = _col(c)
    return _guarded(c, r"^[0-9]{14}$", _parse(c, "yyyyMMddHHmmss"))


def parse_compact_minutes(c: Column | str) -> Column:
    """``yyyyMMddHHmm`` (12 digits), the terminal message time format."""
    c = _col(c)
    return _guarded(c, r"^[0-9]{12}$", _parse(c, "yyyyMMddHHmm"))


def parse_dashed_seconds(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the database export time format."""
    c = _col(c)
    return _guarded(
        c,
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
        _parse(c, "yyyy-MM-dd HH:mm:ss"),
    )


def midnight_of_date8(c: Column | str, first8: bool = True) -> Column:
    """Midnight of a ``yyyyMMdd`` date.

    With ``first8`` the date is the first eight characters of the text (a
    trailing ``HHmm`` is ignored); without it the text must be exactly eight
    digits.
    """
    c = _col(c)
    text = F.substring(c, 1, 8) if first8 else c
    return _guarded(text, r"^[0-9]{8}$", _parse(text, "yyyyMMdd"))


def parse_by_length(c: Column | str) -> Column:
    """17 digits carry milliseconds, 15 tenths, anything else is ``yyyyMMddHHmmss``."""
    c = _col(c)
    n = F.length(c)
    return (
        F.when(n == 17, parse_millis17(c))
        .when(n == 15, parse_tenths15(c))
        .otherwise(parse_compact_seconds(c))
    )


def parse_tenths_else_first14(c: Column | str) -> Column:
    """15 digits carry tenths; otherwise the first 14 characters are ``yyyyMMddHHmmss``."""
    c = _col(c)
    return F.when(F.length(c) == 15, parse_tenths15(c)).otherwise(
        parse_compact_seconds(F.substring(c, 1, 14))
    )


def audit_time(clock: Column | None = None, zone: str = "UTC") -> Column:
    """Wall-clock audit time in ``zone``: ``clock`` (an instant column) or the query's current time.

    An explicit clock column makes reruns reproducible; the zone replaces a
    fixed hour offset.
    """
    now = clock if clock is not None else F.current_timestamp()
    return F.from_utc_timestamp(now, zone).cast("timestamp_ntz")
