"""Near-duplicate embeddings by random-hyperplane sign hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.components import connected_components
from quaytrace.llm.staging import staged
from quaytrace.sources.tables import read_table

# Chance that a pair just at the threshold meets in no table.
MISS = 1e-6
# Vectors that one comparison takes from each of two blocks of a bucket.
BLOCK = 1024


def table_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes of each table and number of tables, for so many vectors that are compared with each other.

    More vectors get longer codes, so that buckets stay small, and more tables,
    so that pairs at the threshold still meet.
    """
    bits = min(30, max(8, math.ceil(math.log2(max(vectors, 2) / 8))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-agree))


def _codes(frames: Iterator[pd.DataFrame], bits: int, tables: int) -> Iterator[pd.DataFrame]:
    planes = {}
    for frame in frames:
        out = np.zeros((len(frame), tables), np.int64)
        sizes = frame["embedding"].map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            if size not in planes:
                planes[size] = np.random.default_rng(size).standard_normal((size, bits * tables))
            signs = np.stack(frame["embedding"].to_numpy()[rows]).astype(np.float64) @ planes[size] > 0
            out[rows] = signs.reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
        yield frame.assign(codes=list(out))


def _components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable inside each square of links."""
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(linked, label[:, None, :], np.iinfo(np.int64).max).min(axis=2))
        if (least == label).all():
            return label
        label = least


def _compare(batch: pa.RecordBatch, rows: np.ndarray, split: bool, threshold: float) -> pa.RecordBatch:
    """Links inside buckets of one size, or between two blocks of each; ``rows`` has a bucket's row numbers in every line."""
    taken = batch.take(pa.array(rows.ravel()))

    def column(name: str) -> np.ndarray:
        values = taken.column(name)
        return (values.flatten() if pa.types.is_list(values.type) else values).to_numpy().reshape(*rows.shape, -1)

    ids, copies = column("id")[:, :, 0], column("copies")
    unit = column("embedding").astype(np.float64)
    unit /= np.abs(unit).max(axis=2, keepdims=True)
    unit /= np.linalg.norm(unit, axis=2, keepdims=True)
    linked = unit @ unit.transpose(0, 2, 1) >= threshold
    linked &= ~np.eye(rows.shape[1], dtype=bool)
    component = _components(linked, ids)
    near = linked.any(axis=2)
    counted = linked
    if split:  # links inside a block are counted where the block meets itself
        block = column("block")
        counted = counted & (block != block.transpose(0, 2, 1))
    for code in np.moveaxis(column("earlier"), 2, 0):  # and those of an earlier table there
        counted = counted & (code[:, :, None] != code[:, None, :])
    return pa.RecordBatch.from_pydict({"id": ids[near], "links": (counted @ copies)[:, :, 0][near], "component": component[near]})


def _buckets(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare within each group of rows; rows come sorted by group, which may go on in the next batch."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        marks = np.stack([batch.column(c).to_numpy() for c in ("hash", "low", "high")])
        starts = np.flatnonzero(np.concatenate([[True], (marks[:, 1:] != marks[:, :-1]).any(axis=0)]))
        yield from _groups(batch, starts, threshold)
        rest = batch.slice(starts[-1])
    if rest is not None:
        yield from _groups(rest, np.array([0, len(rest)]), threshold)


def _groups(batch: pa.RecordBatch, bounds: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare within the groups between ``bounds``, many of the same shape at once, as most hold only a few vectors."""
    starts, first = bounds[:-1], batch.take(pa.array(bounds[:-1]))
    low, high = (first.column(c).to_numpy() for c in ("low", "high"))
    lengths = [pc.list_value_length(first.column(c)).to_numpy() for c in ("embedding", "earlier")]
    shapes = np.stack([np.diff(bounds), low != high, *lengths], axis=1)
    for shape in np.unique(shapes[shapes[:, 0] > 1], axis=0):
        size, split = shape[:2]
        alike = starts[(shapes == shape).all(axis=1)]
        most = max(1, 2 * BLOCK // size)  # no more vectors than two blocks have
        for i in range(0, len(alike), most):
            found = _compare(batch, alike[i:i + most, None] + np.arange(size), bool(split), threshold)
            if len(found):
                yield found


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and components of the vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id, embedding, label``. Only vectors of equal label and
    length are compared, in double precision. A vector that is null or zero, or
    holds null or non-finite components, and one without label link with
    nothing. Repeated ids are vectors of their own.

    Equal vectors are first reduced to one that carries their number. Signs
    against random hyperplanes give each vector a bucket in every table. Inside
    a bucket, exact cosines count the links that no earlier table has shown and
    connect the vectors, so what leaves a bucket is a row for each vector with
    links, not for each pair. Small buckets of equal size are compared together. A bucket beyond ``BLOCK`` vectors is dealt out as pairs of
    blocks, each compared by a task of its own.

    Returns ``vec_id, n_links, component_id, kept``.
    """
    rows = staged(vectors.select("vec_id", "embedding", "label").withColumn("id", F.monotonically_increasing_id()))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("valid", F.coalesce(valid, F.lit(False)))
    same = ["label", "embedding"]
    distinct = staged(rows.where("valid").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    # Other labels and lengths have buckets of their own, so the largest set that is compared decides.
    largest = distinct.groupBy("label", F.size("embedding")).count().agg(F.max("count")).first()[0]
    bits, tables = table_shape(largest or 0, threshold)
    coded = staged(distinct.mapInPandas(partial(_codes, bits=bits, tables=tables),
                                        ", ".join(f"{c} {t}" for c, t in distinct.dtypes) + ", codes array<bigint>"))
    placed = coded.select("*", F.posexplode("codes").alias("table", "code")).withColumn(
        "hash", F.xxhash64("label", F.size("embedding"), "table", "code"))
    sizes = placed.groupBy("hash").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    sizes = staged(sizes)
    if sizes.isEmpty():
        dealt = placed.withColumns({"block": F.lit(0), "low": F.lit(0), "high": F.lit(0)})
    else:
        blocks = F.coalesce("blocks", F.lit(1))
        dealt = placed.join(sizes, "hash", "left").withColumn(
            "block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    earlier = F.slice("codes", F.lit(1), F.col("table")).alias("earlier")
    found = staged(dealt.select("hash", "low", "high", "block", "table", "id", "copies", "embedding", earlier).repartition(
        "hash", "low", "high").sortWithinPartitions("table", "hash", "low", "high").mapInArrow(
        partial(_buckets, threshold=threshold), "id long, links long, component long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")))
    groups = staged(distinct.join(links, "id", "left").join(
        parts.withColumnRenamed("node", "id"), "id", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component")))
    known = rows.where("valid").join(groups, same).select("vec_id", "id", "n_links", "component")
    alone = rows.where("not valid").select("vec_id", "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    every = staged(known.unionAll(alone))
    heads = staged(every.groupBy("component").agg(F.min("vec_id").alias("component_id")))
    return every.join(heads, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Number of near neighbours and connected group of every stored embedding."""
    return near_vectors(read_table(spark, base, "embeddings"))
