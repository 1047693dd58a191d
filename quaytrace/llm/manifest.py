"""A Merkle manifest: one hash for a whole dataset, and a proof for every row."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytrace.llm.midstates import FAN_OUT, SLOT, grown, resumed
from quaytrace.llm.staging import staged
from quaytrace.sources.tables import read_table

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field's length in bytes, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def manifest(docs: DataFrame, fields: list[str] = FIELDS, now: dict[str, Column] | None = None) -> DataFrame:
    """Every row's place in the hash tree of ``docs``, and whether it still belongs there.

    Rows are leaves. Those of one ``lang`` are ordered by ``doc_id`` (null first,
    repeated ids by digest); each run of eight nodes has one parent, up to one node
    for the language. The languages' nodes, in order of their names (null first),
    form one more tree up to the root. ``now`` gives columns as they stand today
    where that may differ from what the manifest was made of; every row's current
    digest is folded up to a root of its own.

    Parents keep the hash state before each of their children. Folding a row
    goes on from there with the row's current digest and the siblings to its
    right. Rows are dealt out by their place, so that one large language
    spreads over the cluster, and no task holds more than eight nodes of a parent.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` (hash of the siblings
    from leaf to root), ``folded_root`` and ``verified``; one row for every row of
    ``docs``, repeated ones too. An empty table gives an empty result.
    """
    now = now or {}
    leaves = staged(docs.select(
        # A name that sorts null first and is never null.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
        row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([now.get(f, F.col(f)) for f in fields]).alias("now")))
    found = _numbered(leaves, ["doc_id", "digest", "now"])
    rows = _parents(found, "doc_id", "now")
    levels, top = _levels(rows)
    names = _numbered(top.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    name_levels, root = _levels(_passed(names))
    whole = root.first()
    if whole is None:
        return docs.select("doc_id", *(F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                           F.lit(True).alias("verified")).limit(0)
    paths = _paths(name_levels, root.select("tree", "at", F.lit(b"").alias("path"), F.lit(b"").alias("subroot")))
    named = names.join(paths.select("at", "path"), "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"),
                                                               "path", F.col("digest").alias("subroot"))
    proved = rows.join(_paths(levels, named), ["tree", "at"])
    folds = proved.select("rows", "digests", "lone", "path", "subroot").mapInArrow(
        _folded, "rows array<struct<at:long,digest:binary,doc_id:" + docs.schema["doc_id"].dataType.simpleString()
        + ",now:binary>>, subroot binary, proofs array<string>, roots array<binary>")
    each = folds.select("subroot", F.inline(F.arrays_zip("rows", "proofs", "roots")))

    def text(digest):
        return F.lower(F.hex(digest))

    return each.select("rows.doc_id", text("rows.digest").alias("leaf"), text("subroot").alias("subroot"),
                       F.lit(bytes(whole["digest"]).hex()).alias("root"), F.col("proofs").alias("proof_sha256"),
                       text("roots").alias("folded_root"), (F.col("roots") == F.lit(bytes(whole["digest"]))).alias("verified"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree``, from 0, and its size ``nodes``.

    Rows are sorted in ranges. A range's first place follows from the number of
    rows in the ranges before it, so no tree has to pass through one task.
    """
    ranges = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "number", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("range")
    sizes = sizes.select("tree", "range", (F.sum("size").over(before) - F.col("size") - F.col("first")).alias("shift"),
                         F.sum("size").over(Window.partitionBy("tree")).alias("nodes"))
    return ranges.join(sizes, ["tree", "range"]).withColumn("at", F.col("number") + F.col("shift")).drop("number", "range", "shift")


def _parents(nodes: DataFrame, *keep: str) -> DataFrame:
    """The level above ``nodes``: digests, and the slots or, with ``keep``, the rows of the children."""
    child = F.struct("at", "digest", *keep)
    runs = nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at"), "nodes").agg(
        F.sort_array(F.collect_list(child)).alias("rows"))
    runs = runs.select("tree", "at", F.ceil(F.col("nodes") / FAN_OUT).alias("nodes"), (F.col("nodes") == 1).alias("lone"),
                       F.col("rows.digest").alias("digests"), *(["rows"] if keep else []))
    fields = "tree string, at long, nodes long, lone boolean, digests array<binary>"
    if keep:
        kind = dict(nodes.dtypes)
        fields += ", rows array<struct<at:long,digest:binary," + ",".join(f"{k}:{kind[k]}" for k in keep) + ">>"
    return staged(runs.mapInArrow(partial(_grown, slots=not keep), fields + ", digest binary, slots array<binary>"))


def _passed(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", "at", "nodes", "digest")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, and the last one, which has one node for each tree."""
    levels, level = [], nodes
    size = nodes.agg(F.max("nodes")).first()[0] or 0
    while size > 1:
        level = _parents(_passed(level))
        levels.append(level)
        size = -(-size // FAN_OUT)
    return levels, level


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For every node below ``levels``: the slots on its way up, its own first, before those of ``tops``."""
    for parents in reversed(levels):
        tops = parents.select("tree", "at", "slots").join(tops, ["tree", "at"]).select(
            "tree", "at", "path", "subroot", F.posexplode("slots").alias("place", "slot")).select(
            "tree", (F.col("at") * FAN_OUT + F.col("place")).alias("at"), F.concat("slot", "path").alias("path"), "subroot")
    return tops


def _digests(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests in a column of lists, 32 bytes a row, and the length of each list."""
    joined = b"".join(column.flatten().to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, 32), np.asarray(column.value_lengths())


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    items = values if kind == pa.string() else [v.tobytes() for v in values]
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(items, kind))


def _grown(batches, slots: bool):
    for batch in batches:
        digests, lengths = _digests(batch.column("digests"))
        found, kept = grown(digests, lengths, np.asarray(batch.column("lone")))
        batch = batch.append_column("digest", pa.array([f.tobytes() for f in found], pa.binary()))
        yield batch.append_column("slots", _lists(kept, lengths, pa.binary()) if slots else pa.nulls(len(batch), pa.list_(pa.binary())))


def _folded(batches):
    for batch in batches:
        digests, lengths = _digests(batch.column("digests"))
        parent = np.repeat(np.arange(len(batch)), lengths)
        _, slots = grown(digests, lengths, np.asarray(batch.column("lone")))
        current = batch.column("rows").flatten().field("now")
        current = resumed(np.frombuffer(b"".join(current.to_pylist()), np.uint8).reshape(-1, 32), slots)
        path = np.frombuffer(b"".join(batch.column("path").to_pylist()), SLOT).reshape(len(batch), -1)
        for step in range(path.shape[1]):
            current = resumed(current, path[parent, step])
        above = [b"".join(_siblings(slot) for slot in way) for way in path]
        proofs = [hashlib.sha256(_siblings(slot) + above[p]).hexdigest() for slot, p in zip(slots, parent)]
        yield pa.record_batch([batch.column("rows"), batch.column("subroot"), _lists(proofs, lengths, pa.string()),
                               _lists(current, lengths, pa.binary())], ["rows", "subroot", "proofs", "roots"])


def _siblings(slot: np.void) -> bytes:
    return slot["others"][: max(0, int(slot["children"]) - 1)].tobytes().hex().encode()


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a third of the texts are in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", upper, lower)).otherwise(F.col("text"))
    return manifest(read_table(spark, base, "documents"), now={"text": altered})
