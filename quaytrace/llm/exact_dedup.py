"""Exact removal of repeated texts by a tree-merge of sorted digest runs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.staging import keyed, staged
from quaytrace.sources.tables import read_table

# ASCII white space, which does not count when texts are compared.
SPACE = "[\\x20\\x09-\\x0D]+"
# Runs that one merge takes together.
FAN_IN = 8


def exact_groups(docs: DataFrame, key: list[str] | None = None, fan_in: int = FAN_IN, stored: bool = False) -> DataFrame:
    """The group of equal texts that each row belongs to, and the row that stays.

    Texts are equal when they are once white space is deleted; null reads as
    empty. Of a group, the longest original text stays, then the smallest
    ``doc_id`` (null after all others); of fully repeated rows, one stays.

    Every input partition is a run of digests. In each round ``fan_in``
    neighbouring runs are sorted by digest and merged, keeping the best row of
    each text so far and the number of rows it stands for, until one level
    covers all partitions. The work of a level stays spread over the cluster by
    digest, and a text that fills a third of the corpus is one row per run from
    the first level on. The outcome then travels back down the same tree, so
    no task ever gathers all copies of a text. Two texts count as equal only if
    their length and a second hash agree beside SHA-256.

    ``key`` names columns of ``docs`` that tell its rows apart; without it they
    are made by ``keyed``, which takes ``stored``. Returns them and ``doc_id, keep_id, group_size, kept,
    text_sha256``. An empty table gives an empty result.
    """
    rows, key = (docs, key) if key else keyed(docs, stored)
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, SPACE, "")
    leaves = staged(rows.select(
        *key, "doc_id", F.length(text).alias("points"), bare.alias("bare"), F.spark_partition_id().alias("run"),
    ).select(*key, "doc_id", "points", "run", F.unhex(F.sha2("bare", 256)).alias("digest"),
             F.xxhash64("bare").alias("check"), F.length("bare").alias("size")))
    same = ["digest", "check", "size"]
    best = F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", *key)
    level = leaves.select(*same, "run", best.alias("best"), F.lit(1).cast("long").alias("rows"))
    levels = []
    runs = (leaves.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        level = staged(level.groupBy(*same, "run").agg(F.min("best").alias("best"), F.sum("rows").alias("rows")))
        levels.append(level)
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
    found = levels.pop()
    while levels:
        below = levels.pop().select(*same, "run", F.floor(F.col("run") / fan_in).cast("int").alias("above"))
        found = staged(below.join(found.withColumnRenamed("run", "above"), [*same, "above"]).drop("above"))
    return leaves.join(found, [*same, "run"]).select(
        *key, "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("rows").alias("group_size"),
        reduce(and_, [F.col(k) == F.col(f"best.{k}") for k in key]).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` without the rows that repeat another row's text; all columns stay. ``stored``: see ``keyed``."""
    rows, key = keyed(docs, stored)
    kept = exact_groups(rows, key).where("kept")
    return rows.join(kept.select(*key), key, "left_semi").select(*docs.columns)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group, survivor and digest of every document, for exact de-duplication."""
    groups = exact_groups(read_table(spark, base, "documents"), stored=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
