"""Set-based merges into the keyed status tables.

A status table keeps one row per key. New events replace a stored row only
when they are strictly newer: the candidate with the greatest non-null
``BIZ_TIME`` wins, a tie goes to the stored row, then to the earliest
arrival, the smaller message id and the earlier element position. That order
is total, so the merge is idempotent and gives the same table whatever the
order of arrival or the cut into micro-batches.

The merge is one shuffle on the key: stored rows and candidates are unioned
and ranked per key. Spark plans the ``row_number() = 1`` filter with a
partial per-partition limit before the shuffle, so a hot key (for example
``'N/A'`` bills of one vessel call) is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bookkeeping columns every candidate row carries from its envelope. Where two messages make
# a row, ``_met_ts`` is the arrival of the later one, and ``_other`` the id of the one not named by ``_msgId``.
TRACE_COLUMNS = ["_ingest_ts", "_msgId", "_pos", "_gid", "_met_ts", "_other"]


def with_stored_trace(stored: DataFrame) -> DataFrame:
    """Mark stored rows: they come first among equal times.

    Rows that earlier micro-batches stored keep the trace they carry, so that they rank as in one batch.
    """
    if "_src" in stored.columns:
        return stored
    return (
        stored.withColumn("_src", F.lit(0))
        .withColumn("_ingest_ts", F.lit(None).cast("timestamp"))
        .withColumn("_msgId", F.lit(None).cast("string"))
        .withColumn("_pos", F.lit(None).cast("array<int>"))
        .withColumn("_gid", F.lit(None).cast("string"))
        .withColumn("_met_ts", F.lit(None).cast("timestamp"))
        .withColumn("_other", F.lit(None).cast("string"))
    )


def rank_latest(rows: DataFrame, key: Sequence[str | Column], keep_null_times: bool = False, last_null_wins: bool = False) -> DataFrame:
    """Keep the winning row per key of rows that carry ``_src`` and the trace columns.

    With ``last_null_wins``, the latest arrival (of a pair, its later message) wins where no row has a time.
    """
    t = F.col("BIZ_TIME")
    if keep_null_times:
        # Null times lose to any real time; among null times a new row replaces the stored one.
        tie = F.when(t.isNull(), 1 - F.col("_src")).otherwise(F.col("_src"))
    else:
        tie = F.col("_src")
    arrived = [F.when(t.isNull(), F.col("_met_ts")).desc_nulls_last()] if last_null_wins else []
    w = Window.partitionBy(*key).orderBy(
        t.desc_nulls_last(), tie.asc(), *arrived, F.col("_ingest_ts").asc_nulls_first(),
        F.col("_msgId").asc_nulls_first(), F.col("_pos").asc_nulls_first(),
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_candidates(candidates: DataFrame, key: Sequence[str], keep_null_times: bool = False) -> DataFrame:
    """The candidate that would win per ``key`` among the candidates themselves.

    Merging these winners gives the same table as merging all candidates,
    since the merge order depends only on the candidate. Fan-out jobs apply
    it on the item key before copying events to linked items, so a hot
    container (or vessel call) contributes one row per link, not one per event.
    """
    new = candidates.withColumn("_src", F.lit(1))
    if not keep_null_times:
        new = new.where(F.col("BIZ_TIME").isNotNull())
    return rank_latest(new, key, keep_null_times).drop("_src")


def merge_if_newer(
    stored: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    keep_null_times: bool = False,
    last_null_wins: bool = False,
) -> DataFrame:
    """The table after merging ``candidates`` into ``stored``, with ``columns``.

    Candidates without a time are dropped, except with ``keep_null_times``,
    where one may replace a stored row that has no time either.
    """
    new = candidates.select(*columns, *TRACE_COLUMNS).withColumn("_src", F.lit(1))
    if not keep_null_times:
        new = new.where(F.col("BIZ_TIME").isNotNull())
    old = with_stored_trace(stored.select(*columns))
    ranked = rank_latest(old.unionByName(new), key, keep_null_times, last_null_wins)
    return ranked.select(*columns)


def newer_than_stored(
    stored: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    keep_null_times: bool = False,
    last_null_wins: bool = False,
) -> DataFrame:
    """Candidate rows that win against the stored table: what a merge writes.

    Only stored rows whose key occurs among the candidates are read (a
    semi join), so a micro-batch touches a small slice of a large table.
    """
    new = candidates.select(*columns, *TRACE_COLUMNS).withColumn("_src", F.lit(1))
    if not keep_null_times:
        new = new.where(F.col("BIZ_TIME").isNotNull())
    touched = with_stored_trace(stored).join(new.select(*key).distinct(), list(key), "left_semi").select(
        *columns, *TRACE_COLUMNS, "_src", F.lit(False).alias("_new"))
    ranked = rank_latest(touched.unionByName(new.withColumn("_new", F.lit(True))), key, keep_null_times, last_null_wins)
    return ranked.where("_new").select(*columns, *TRACE_COLUMNS)


def upsert_last_wins(
    stored: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Insert-or-replace with no time guard: the last arriving candidate wins.

    Ties in arrival go to the larger message id; stored rows of keys without
    candidates stay as they are.
    """
    new = candidates.select(*columns, "_ingest_ts", "_msgId", "_pos")
    w = Window.partitionBy(*key).orderBy(
        F.col("_ingest_ts").desc(), F.col("_msgId").desc(), F.col("_pos").desc()
    )
    latest = new.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*columns)
    kept = stored.select(*columns).join(latest.select(*key), list(key), "left_anti").select(*columns)
    return kept.unionByName(latest).select(*columns)
