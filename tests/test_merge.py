"""Properties of the conditional merge: strictly newer wins, ties keep the stored row,
and the result does not depend on batch cuts or on replays."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quaytrace.operators.merge import merge_if_newer, newer_than_stored

COLS = ["K", "BIZ_TIME", "V"]
SCHEMA = "K string, BIZ_TIME timestamp_ntz, V string"
CAND = SCHEMA + ", _ingest_ts timestamp, _msgId string, _pos array<int>, _gid string, _met_ts timestamp, _other string"


def t(h):
    return None if h is None else dt.datetime(2026, 3, 1, h)


def cand(spark, rows):
    return spark.createDataFrame(
        [(k, t(h), v, dt.datetime(2026, 3, 2, 0, 0, i), f"m{i:03d}", [0], None,
          dt.datetime(2026, 3, 2, 0, 1, i), None) for i, (k, h, v) in enumerate(rows)],
        CAND)


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_newer_wins_ties_keep_stored(spark):
    stored = spark.createDataFrame([("a", t(5), "old"), ("b", t(5), "old"), ("c", None, "old")], SCHEMA)
    new = cand(spark, [("a", 6, "new"), ("b", 5, "tie"), ("c", 1, "new"), ("d", None, "x"), ("d", 2, "first"),
                       ("d", 2, "later")])
    got = dict((r[0], r[2]) for r in rows(merge_if_newer(stored, new, ["K"], COLS)))
    assert got == {"a": "new", "b": "old", "c": "new", "d": "first"}


def test_null_times_kept_when_asked(spark):
    stored = spark.createDataFrame([("a", None, "old"), ("b", t(3), "old")], SCHEMA)
    new = cand(spark, [("a", None, "new"), ("b", None, "new"), ("c", None, "new")])
    got = dict((r[0], r[2]) for r in rows(merge_if_newer(stored, new, ["K"], COLS, keep_null_times=True)))
    assert got == {"a": "new", "b": "old", "c": "new"}


def test_batch_cuts_and_replays_do_not_matter(spark):
    rnd = random.Random(7)
    events = [(rnd.choice("abcde"), rnd.choice([None, 1, 2, 3, 4]), f"v{i}") for i in range(60)]
    stored = spark.createDataFrame([("a", t(2), "s"), ("e", None, "s")], SCHEMA)
    all_at_once = rows(merge_if_newer(stored, cand(spark, events), ["K"], COLS))
    table = stored
    c = cand(spark, events).orderBy("_msgId").collect()
    for lo in range(0, len(c), 17):
        part = spark.createDataFrame(c[lo:lo + 17], CAND)
        for _ in range(2):  # a replayed batch changes nothing
            table = merge_if_newer(table, part, ["K"], COLS)
        table = spark.createDataFrame(table.collect(), SCHEMA)
    assert rows(table) == all_at_once


def test_last_arrival_wins_where_no_time_is_known(spark):
    stored = spark.createDataFrame([("a", None, "old"), ("b", t(3), "old")], SCHEMA)
    new = cand(spark, [("a", None, "first"), ("a", None, "last"), ("b", None, "new"), ("c", None, "first"), ("c", 2, "timed"),
                       ("c", None, "last")])
    got = dict((r[0], r[2]) for r in rows(merge_if_newer(stored, new, ["K"], COLS, keep_null_times=True, last_null_wins=True)))
    assert got == {"a": "last", "b": "old", "c": "timed"}


def test_newer_than_stored_writes_only_winners(spark):
    stored = spark.createDataFrame([("a", t(5), "old"), ("b", t(5), "old")], SCHEMA)
    new = cand(spark, [("a", 4, "stale"), ("b", 6, "fresh"), ("z", 1, "insert")])
    got = rows(newer_than_stored(stored, new, ["K"], COLS))
    assert [r[2] for r in got] == ["fresh", "insert"]
    assert newer_than_stored(stored, new, ["K"], COLS).where(F.col("V") == "stale").count() == 0
