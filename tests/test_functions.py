"""Column functions on small hand-made values, odd cases included."""

import datetime as dt

from pyspark.sql import functions as F

from quaytrace.functions import (
    clean_id,
    clean_imo,
    clean_keep_case,
    flag_effective,
    json_kind,
    midnight_of_date8,
    parse_by_length,
    parse_compact_minutes,
    parse_dashed_seconds,
    parse_millis17,
    parse_tenths15,
    parse_tenths_else_first14,
    transit_entry_desc,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_clean_id(spark):
    assert one(spark, clean_id, " ab\tc\r\n ") == "ABC"
    assert one(spark, clean_id, "   ") == "N/A"
    assert one(spark, clean_id, None) == "N/A"
    assert one(spark, clean_keep_case, " aB\tc ") == "aBc"


def test_clean_imo_removes_every_un(spark):
    assert one(spark, clean_imo, "UN9302905") == "9302905"
    assert one(spark, clean_imo, "un93un02") == "9302"
    assert one(spark, clean_imo, "UN") == "N/A"


def test_parse_millis17(spark):
    assert one(spark, parse_millis17, "20260310104942997") == dt.datetime(2026, 3, 10, 10, 49, 42, 997000)
    assert one(spark, parse_millis17, "20260310104960997") is None  # second 60
    assert one(spark, parse_millis17, "20260310104942") is None  # 14 digits
    assert one(spark, parse_millis17, "") is None
    assert one(spark, parse_millis17, "2026131010494299x") is None


def test_other_formats(spark):
    assert one(spark, parse_tenths15, "202603120833378") == dt.datetime(2026, 3, 12, 8, 33, 37, 800000)
    assert one(spark, parse_compact_minutes, "202603121033") == dt.datetime(2026, 3, 12, 10, 33)
    assert one(spark, parse_compact_minutes, "2026-03-12 10:33") is None
    assert one(spark, parse_dashed_seconds, "2026-02-22 07:58:21") == dt.datetime(2026, 2, 22, 7, 58, 21)
    assert one(spark, parse_dashed_seconds, "2026-02-30 07:58:21") is None
    assert one(spark, midnight_of_date8, "202603121530") == dt.datetime(2026, 3, 12)
    assert one(spark, lambda c: midnight_of_date8(c, first8=False), "202603121530") is None
    assert one(spark, parse_by_length, "20260314022808739") == dt.datetime(2026, 3, 14, 2, 28, 8, 739000)
    assert one(spark, parse_by_length, "20260314164602") == dt.datetime(2026, 3, 14, 16, 46, 2)
    assert one(spark, parse_tenths_else_first14, "20260221232103908") == dt.datetime(2026, 2, 21, 23, 21, 3)


def test_effective_and_transit(spark):
    df = spark.createDataFrame(
        [("01", None), ("01", "已删除"), ("02", "ok"), ("01", "ok")], "code string, text string")
    got = [r[0] for r in df.select(flag_effective("code", "text")).collect()]
    assert got == [1, 0, 0, 1]
    strict = [r[0] for r in df.select(flag_effective("code", "text", text_required=True)).collect()]
    assert strict == [0, 0, 0, 1]
    assert one(spark, transit_entry_desc, "0012345678901234567") == "转关"
    assert one(spark, transit_entry_desc, "1234567890123456") == "转关"
    assert one(spark, transit_entry_desc, "477537650878973447") == "N/A"


def test_json_kind(spark):
    rows = ['{"a":1}', '{"a":1,"a":2}', '[1,2]', '{"a":1', '{"a":1} x', '"s"', "", None]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = [r[0] for r in df.select(json_kind("v")).collect()]
    assert got == ["object", "object", "array", None, None, "scalar", None, None]


def test_audit_time_uses_the_given_clock_and_zone(spark):
    from quaytrace.functions import audit_time

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0),)], "c timestamp")
    got = df.select(audit_time(F.col("c"), "Asia/Shanghai").alias("t")).first().t
    assert got == dt.datetime(2026, 3, 1, 8, 0)


def test_parsing_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 2026-03-08 does not exist in New York (clocks skip an hour); wall clock is kept.
        assert one(spark, parse_compact_minutes, "202603080230") == dt.datetime(2026, 3, 8, 2, 30)
        assert one(spark, parse_millis17, "20260308023000500") == dt.datetime(2026, 3, 8, 2, 30, 0, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
