"""Cheap tests of a JSON payload's shape, used to route bad payloads away."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaytrace.functions.ids import _col


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# From the last number on: whole strings and other marks, then the next number.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])"
)


def quoted_numbers(c: Column | str) -> Column:
    """The JSON text with every number as a string, so that parsing keeps how it was written."""
    return F.regexp_replace(_col(c), _NEXT_NUMBER, '$1"$2"')


def _stripped(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def _is_one_value(c: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of the text.

    Parsers stop after the first value. Here the text is the first of two elements
    of an array, and the second can only be read where the first ends with the text.
    """
    mark = F.crc32(c).cast("string")
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), "$[1]") == mark, F.lit(False))


def looks_like_json_container(c: Column | str) -> Column:
    """True when the text, without surrounding whitespace, is bracketed as one object or array.

    What a parser would leave unread, such as a second document or trailing junk, makes it false.
    """
    c = _col(c)
    s = _stripped(c)
    return ((s.startswith("{") & s.endswith("}")) | (s.startswith("[") & s.endswith("]"))) & _is_one_value(c)


def json_kind(c: Column | str) -> Column:
    """``'object'``, ``'array'``, ``'scalar'`` or null when the text is not strict JSON.

    Duplicate keys are allowed, as in RFC 8259. Single quotes and bare control
    characters in strings are not.
    """
    c = _col(c)
    s = _stripped(c)
    is_object = s.startswith("{") & s.endswith("}") & F.from_json(c, "map<string,string>", STRICT).isNotNull()
    is_array = s.startswith("[") & s.endswith("]") & F.from_json(c, "array<string>", STRICT).isNotNull()
    first = F.substring(s, 1, 1)
    is_scalar = (
        ~first.isin("{", "[")
        & F.get_json_object(c, "$").isNotNull()
    ) | (s == "null")
    return F.when(
        _is_one_value(c),
        F.when(is_object, F.lit("object"))
        .when(is_array, F.lit("array"))
        .when(is_scalar, F.lit("scalar")),
    )
