"""Which fields messages really carry."""

from __future__ import annotations

import json
from functools import reduce
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.sources.envelope import CHANGE_FEED, ENVELOPE_COLUMNS, dedupe_envelopes
from quaytrace.sources.tables import Tables

COUNTS = ["messages", "nulls", "strings", "numbers", "booleans", "objects", "arrays"]
_KINDS = [type(None), str, float, bool, tuple, list]  # as in COUNTS, from nulls on


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Strict JSON: objects as tuples of their members, so that repeated names are seen, and every number as a float, however long it is.
_parsed = json.JSONDecoder(parse_int=float, parse_constant=_refuse, object_pairs_hook=tuple).decode


class _Path:
    """What the messages of one type have at a path."""

    __slots__ = ("name", "below", "kinds", "messages", "latest", "max_length")

    def __init__(self, name: str):
        self.name = name
        self.below: dict[str | None, _Path] = {}  # by member name, None for elements of an array
        self.kinds = dict.fromkeys(_KINDS, 0)
        self.messages, self.latest, self.max_length = 0, None, None


def _below(paths: dict[str, _Path], above: _Path, member: str | None) -> _Path:
    """The path of a member or of the elements of ``above``; different ways to one name lead to the same path."""
    name = f"{above.name}[]" if member is None else f"{above.name}.{member}" if above.name else member
    above.below[member] = path = paths.setdefault(name, _Path(name))
    return path


def _count(root: tuple | list, number: int, paths: dict[str, _Path]) -> None:
    """Add everything below the root of message ``number`` to ``paths``."""
    waiting = [(paths[""], root)]
    while waiting:
        above, value = waiting.pop()
        if type(value) is tuple:
            members = dict(value)
            if len(members) < len(value):
                members = dict(reversed(value))  # the first of repeated names stays
            members = members.items()
        else:
            members = zip(repeat(None), value)
        known = above.below
        for member, v in members:
            path = known.get(member) or _below(paths, above, member)
            kind = type(v)
            path.kinds[kind] += 1
            if path.latest != number:
                path.latest = number
                path.messages += 1
            if kind is str:
                if path.max_length is None or len(v) > path.max_length:
                    path.max_length = len(v)
            elif kind is tuple or kind is list:
                waiting.append((path, v))


def _counted(batches):
    for batch in batches:
        types: dict[str | None, dict[str, _Path]] = {}
        for number, (message_type, text) in enumerate(zip(batch.column("message_type").to_pylist(), batch.column("parseData").to_pylist())):
            try:
                root = _parsed(text)
            except (ValueError, RecursionError):
                continue
            if isinstance(root, (tuple, list)):
                _count(root, number, types.setdefault(message_type, {"": _Path("")}))
        found = [(message_type, path) for message_type, paths in types.items() for path in paths.values() if path.messages]
        yield pa.RecordBatch.from_arrays([
            pa.array([message_type for message_type, _ in found], pa.string()),
            pa.array([path.name.encode("utf-8", "replace").decode() for _, path in found], pa.string()),
            pa.array([path.messages for _, path in found], pa.int64()),
            *[pa.array([path.kinds[kind] for _, path in found], pa.int64()) for kind in _KINDS],
            pa.array([path.max_length for _, path in found], pa.int64())], ["message_type", "path", *COUNTS, "max_length"])


def field_profile(envelopes: DataFrame) -> DataFrame:
    """One row for each message type and path: how many messages have it, and how many values of each kind.

    A path names members from the root, joined by dots, with ``[]`` for any element of an array. Payloads
    that are not strict JSON are left out. Built-in functions need a schema to read JSON, which is what is looked for
    here, so a small Python helper walks each payload; counts are added up before they leave a task.
    """
    kind = F.when(F.col("bizId") == CHANGE_FEED, F.col("destination")).otherwise(F.col("bizId"))
    fields = ", ".join(f"{c} long" for c in [*COUNTS, "max_length"])
    counts = dedupe_envelopes(envelopes).where("parseData is not null").select(kind.alias("message_type"), "parseData").mapInArrow(
        _counted, f"message_type string, path string, {fields}")
    return counts.groupBy("message_type", "path").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("max_length").alias("max_length"))


def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Which fields each message type carries, how often and of what kind."""
    t = Tables(spark, base)
    topics = [t.port_messages, t.read("manifest_amendments"), t.db_changes]
    return field_profile(reduce(DataFrame.unionByName, [x.select(*ENVELOPE_COLUMNS) for x in topics]))
