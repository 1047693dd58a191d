"""Similarity join on word n-grams by filtering under many global token orders."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.components import connected_components
from quaytrace.llm.staging import in_batches, keyed, small, staged
from quaytrace.llm.textgrams import gram_hashes, mix, slices, words
from quaytrace.sources.tables import read_table

# Chance that a pair just at the threshold shares no filter key.
MISS = 1e-6
# Bytes kept of a shingle's hash where sets are compared.
_STORED = 6
# Filter groups of more open members are searched by their rarest shingles.
CROWD = 32
# Cells in which the shingles of such groups are counted to find the rare ones.
_CELLS = 1 << 20


def filter_shape(percent: int) -> tuple[int, int]:
    """Orders that one filter key intersects, and number of keys.

    A pair of similarity s has the same first token under one order with
    chance s, and under all orders of one key with chance s ** orders.
    """
    orders = max(1, round(math.log(0.3) / math.log(percent / 100))) if percent < 100 else 1
    agree = (percent / 100) ** orders
    return orders, 1 if agree >= 1 else math.ceil(math.log(MISS) / math.log1p(-agree))


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The distinct ``k``-word shingles of each text as sorted hashes.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    for a, b in slices(texts):
        found = words(texts.slice(a, b - a))
        first, grams = found.first(), gram_hashes(found.hashes, k)
        for i in range(b - a):
            n = first[i + 1] - first[i]
            if n >= k:
                yield np.unique(grams[first[i]: first[i + 1] - k + 1])
            else:
                yield gram_hashes(found.hashes[first[i]: first[i + 1]], n) + np.uint64(n) if n else np.zeros(0, np.uint64)


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _marks(batches, k: int, orders: int, keys: int):
    """Per document: size and digest of its shingle set, and its filter keys."""
    factors = np.random.default_rng(11).integers(0, 1 << 31, (orders * keys, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    weights = mix(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1001, 1001 + keys, dtype=np.uint64))
    for batch in batches:
        n = batch.num_rows
        sizes, digest, check = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        firsts = np.full((n, orders * keys), np.iinfo(np.uint32).max, np.uint32)
        for i, grams in enumerate(shingle_sets(batch.column("text"), k)):
            sizes[i], digest[i] = len(grams), grams.sum(dtype=np.uint64)
            check[i] = mix(grams ^ np.uint64(0xA5A5)).sum(dtype=np.uint64)
            tokens = (grams >> np.uint64(32)).astype(np.uint32)
            for at in range(0, len(tokens), 512):
                np.minimum(firsts[i], (tokens[at: at + 512] * factors).min(axis=1), out=firsts[i])
        bands = mix((firsts.reshape(n, keys, orders) * weights).sum(axis=2, dtype=np.uint64) ^ salts)
        offsets = np.arange(n + 1, dtype=np.int32) * keys
        made = [pa.array(sizes), pa.array(_signed(digest)), pa.array(_signed(check)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(bands).ravel()))]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, rest), *made], [*rest, "grams", "digest", "check", "bands"])


def _sets(batches, k: int):
    for batch in batches:
        stored = [np.ascontiguousarray(np.unique(x & np.uint64((1 << 8 * _STORED) - 1))).view(np.uint8).reshape(-1, 8)[:, :_STORED].tobytes()
                  for x in shingle_sets(batch.column("text"), k)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(stored, pa.binary())], ["id", "set"])


def _unpack(stored: bytes) -> np.ndarray:
    wide = np.zeros((len(stored) // _STORED, 8), np.uint8)
    wide[:, :_STORED] = np.frombuffer(stored, np.uint8).reshape(-1, _STORED)
    return wide.view(np.uint64).ravel()


def _linked(batches, percent: int):
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = _unpack(x.as_py()), _unpack(y.as_py())
            common = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    with_b = pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
    both = with_b.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
    return both.mapInArrow(partial(_linked, percent=percent), "a long, b long")


def _open_groups(members: DataFrame) -> tuple[DataFrame, int, float, float]:
    """Members of filter groups that hold several components; their number, that of pairs across, and of components."""
    members = members.drop("crowded")
    groups = members.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("inner"), F.count("*").alias("parts")).where("parts > 1")
    kept = staged(members.join(groups.select("band", ((F.col("all") * F.col("all") - F.col("inner")) / 2 / F.col("all")).alias("across"),
                                             (F.col("parts") / F.col("all")).alias("parts"),
                                             (F.col("all") > CROWD).alias("crowded")), "band"))
    rows, pairs, parts = kept.agg(F.count("*"), F.sum("across"), F.sum("parts")).first()
    return kept.drop("across", "parts"), rows, pairs or 0, parts or 0


def _cells(batches):
    for batch in batches:
        tokens = [_unpack(x.as_py()) % np.uint64(_CELLS) for x in batch.column("set")]
        cells, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *tokens]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(_signed(cells)), pa.array(counts)], ["cell", "n"])


def _rarest(batches, counts, percent: int):
    """The shingles of each set that a similar set can't lack altogether, rarest first.

    ``rest`` is the number of shingles from this one on.
    """
    counts = counts.value
    for batch in batches:
        for i, stored in enumerate(batch.column("set")):
            tokens = _unpack(stored.as_py())
            order = np.lexsort((tokens, counts[tokens % np.uint64(_CELLS)]))
            prefix = tokens[order[: len(tokens) - -(-percent * len(tokens) // 100) + 1]]
            row = batch.slice(i, 1).select(["id", "component"]).take(pa.array(np.zeros(len(prefix), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*row.columns, pa.array(np.full(len(prefix), len(tokens))), pa.array(len(tokens) - np.arange(len(prefix))),
                 pa.array(_signed(prefix))], ["id", "component", "grams", "rest", "token"])


def _rare_postings(crowd: DataFrame, percent: int) -> DataFrame:
    """``id, component, grams, rest, token`` for the rarest shingles of each set in ``crowd``.

    Any order of all shingles keeps this filter free of misses, so counts by
    hash cell do: a table of fixed size, whatever the input.
    """
    counted = crowd.select("set").mapInArrow(_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_CELLS, np.int64)
    counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return crowd.mapInArrow(partial(_rarest, counts=crowd.sparkSession.sparkContext.broadcast(counts), percent=percent),
                            "id long, component long, grams long, rest long, token long")


def _pairs(postings: DataFrame, shared: str, fits: str) -> DataFrame:
    """Pairs of different components that have a value of ``shared`` in common and meet ``fits``."""
    x, y = postings.alias("x"), postings.alias("y")
    return x.join(y, shared).where("x.component < y.component").where(fits).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _merge(members: DataFrame, labels: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join the components that ``links`` connect."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"part_{end}")), end)
    merged = staged(connected_components(ends.select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("joined")))

    def moved(frame):
        return frame.join(merged, "component", "left").withColumn(
            "component", F.coalesce("joined", "component")).drop("joined")

    return moved(members), staged(moved(labels))


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, key: list[str] | None = None,
                   stored: bool = False) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent``.

    A document's set are its distinct shingles of ``k`` words, A-Z read as a-z.
    Documents without words link with nothing; null reads as empty. Repeated
    rows and repeated or null ids are documents of their own.

    *Filter.* Every hash function puts all tokens (shingles) in one global
    order. Two similar documents probably start with the same token under any
    of them. A filter key holds a document's first token under several orders
    at once, so sharing it means passing all those filters; there are enough
    keys that a pair at the threshold is missed with a chance of one in a
    million, and more similar ones far less often.

    *Verification.* Equal sets are first reduced to one. Only connections
    matter, so pairs already connected are not looked at again: in each round
    every document meets one member of each of its groups, which joins a large
    group of near copies in a few rounds of linear size. Pairs left between
    different components are then compared in full. In large filter groups,
    whose members may all be a little less similar than asked for, a pair must
    also share one of its rarest shingles, which every linked pair does.

    Returns the key columns (see ``keyed``), ``doc_id, n_shingles, component_id``
    (the smallest ``doc_id`` of the group) and ``kept``, which is true for one
    row of each group and for every document without words.
    """
    rows, key = (docs, key) if key else keyed(docs, stored)
    types = dict(rows.dtypes)
    orders, keys = filter_shape(percent)
    marks = staged(in_batches(rows).select(*key, "doc_id", "text").mapInArrow(
        partial(_marks, k=k, orders=orders, keys=keys),
        ", ".join(f"`{c}` {types[c]}" for c in [*key, "doc_id"]) + ", grams long, digest long, check long, bands array<long>",
    ).withColumn("id", F.monotonically_increasing_id()))

    same = ["grams", "digest", "check"]
    classes = staged(marks.where("grams > 0").groupBy(*same).agg(F.min("id").alias("id")))
    postings = marks.join(classes.select("id"), "id").select("id", "grams", F.explode("bands").alias("band"))
    shared = postings.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = postings.join(shared, "band").withColumn("component", F.col("id"))
    members, size, across, parts = _open_groups(members)
    labels = staged(members.select("id", F.col("id").alias("component")).distinct())

    named = marks.join(labels.select("id"), "id").select("id", *key)
    sets = staged(rows.select(*key, "text").join(small(staged(named), 1_000_000), key).select("id", "text").mapInArrow(
        partial(_sets, k=k), "id long, set binary"))

    fits = F.expr(f"100 * least(grams, other.grams) >= {percent} * greatest(grams, other.grams)")
    turn = 0
    while across > 2 * size:
        before, turn = parts, turn + 1
        other = members.groupBy("band").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "component", "grams")).alias("other"))
        met = members.join(other, "band").where(F.col("component") != F.col("other.component")).where(fits)
        pairs = met.select(F.col("other.id").alias("a"), F.col("id").alias("b")).distinct()
        members, labels = _merge(members, labels, staged(_verified(pairs, sets, percent)))
        members, size, across, parts = _open_groups(members)
        if parts > 0.95 * before:  # what is left hardly links
            break
    pairs = _pairs(members.where("not crowded"), "band",
                   f"100 * least(x.grams, y.grams) >= {percent} * greatest(x.grams, y.grams)")
    crowd = staged(sets.join(members.where("crowded").select("id", "component").distinct(), "id"))
    if not crowd.isEmpty():
        # From their first common shingle on, both sets must hold enough for the overlap.
        pairs = pairs.unionAll(_pairs(staged(_rare_postings(crowd, percent)), "token",
                                      f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.grams + y.grams)"))
    pairs = staged(pairs.distinct())
    _, labels = _merge(members, labels, staged(_verified(pairs, sets, percent)))

    classes = staged(classes.join(labels, "id", "left").select(*same, F.coalesce("component", "id").alias("component")))
    placed = staged(marks.drop("bands").join(classes, same, "left").withColumn("component", F.coalesce("component", "id")))
    heads = staged(placed.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("head")))
    return placed.join(heads, "component").select(
        *key, "doc_id", F.col("grams").alias("n_shingles"), "component_id",
        (F.col("head.id") == F.col("id")).alias("kept"))


def drop_similar(docs: DataFrame, k: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """``docs`` with one document of each group of similar ones; all columns stay. ``stored``: see ``keyed``."""
    rows, key = keyed(docs, stored)
    kept = similar_groups(rows, k, percent, key).where("kept")
    return rows.join(kept.select(*key), key, "left_semi").select(*docs.columns)


def similar_counts(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_links`` for each row: how many other rows are similar, equal ones included.

    All pairs of different shingle sets that share one of their rarest shingles
    are compared, so no link is missed, also within a group.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = staged(in_batches(docs).select(F.col("doc_id").alias("id"), "text").mapInArrow(
        partial(_sets, k=k), f"id {kind}, set binary").select(F.col("id").alias("doc_id"), "set", F.sha2("set", 256).alias("digest")))
    sets = staged(rows.where("length(set) > 0").groupBy("digest").agg(F.first("set").alias("set"), F.count("*").alias("n")).withColumn(
        "id", F.monotonically_increasing_id()))
    pairs = _pairs(staged(_rare_postings(sets.select("id", F.col("id").alias("component"), "set"), percent)), "token",
                   f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.grams + y.grams)").distinct()
    links = staged(_verified(pairs, sets, percent))
    ends = links.select("a", "b").unionAll(links.select("b", "a"))
    others = ends.join(sets.select(F.col("id").alias("b"), "n"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    counts = sets.join(others, "id", "left").select("digest", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return rows.join(counts, "digest", "left").select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def ngram_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of documents that share at least 85 % of their four-word shingles."""
    groups = similar_groups(read_table(spark, base, "documents").select("doc_id", "text"), k=4, percent=85,
                            stored=True)
    return groups.select("doc_id", "n_shingles", "component_id")
