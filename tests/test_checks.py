"""Reports that compare tables, on small made-up rows with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quaytrace.operators import numbering
from quaytrace.operators.numbering import numbered
from quaytrace.plans import checks
from quaytrace.sources.tables import ENVELOPE_SCHEMA, Tables

RELATION = "VSL_IMO_NO string, VOYAGE string, BL_NO string, MASTER_BL_NO string, CTNR_NO string, I_E_MARK string, ISDELETED int"
STATUS = ("VSL_IMO_NO string, VOYAGE string, {} string, BIZ_STAGE_NO string, BIZ_STAGE_NAME string, BIZ_TIME timestamp_ntz, "
          "BIZ_STATUS_CODE string, BIZ_STATUS string, ISDELETED int, BIZ_STATUS_IFFECTIVE int")


def _at(hour):
    return None if hour is None else dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)


@pytest.fixture
def tables(spark, monkeypatch):
    """Put rows in the place of stored tables."""
    def put(**frames):
        for name, frame in frames.items():
            monkeypatch.setattr(Tables, name, frame)
    return put


def _links(spark, *rows):
    return spark.createDataFrame([("9", "1W", *r) for r in rows], RELATION)


def _events(spark, item, *rows):
    return spark.createDataFrame([("9", "1W", i, stage, "name", _at(h), "1", "done", deleted, 1) for i, stage, h, deleted in rows],
                                 STATUS.format(item))


def _rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_discharge_outcomes(spark, tables):
    calls = spark.createDataFrame([("9", "1W", "D3.3c", _at(9), 0), ("9", "2W", "D3.3c", None, 0)],
                                  "VSL_IMO_NO string, VOYAGE_IN string, BIZ_STAGE_NO string, BIZ_TIME timestamp_ntz, ISDELETED int")
    links = _links(spark, ("B1", "N/A", "landed", "I", 0), ("B2", "N/A", "landed", "I", 0), ("B1", "N/A", "short", "I", 0),
                   ("B1", "N/A", "gone", "I", 1), ("B1", "N/A", "N/A", "I", 0), ("B1", "N/A", "export", "E", 0))
    links = links.union(links.where("CTNR_NO = 'short'").withColumn("VOYAGE", F.lit("2W")))
    status = _events(spark, "CTNR_NO", ("landed", "D3.3", 1, 0), ("landed", "D3.3", 2, 0), ("over", "D3.3", 3, 0), ("short", "D3.3", None, 0),
                     ("short", "D3.3", 4, 1), ("short", "D7.7", 4, 0))
    tables(cargo_relation=links.union(links), container_status=status, vessel_status=calls)
    assert _rows(checks.discharge_reconciliation(spark, ""), "VOYAGE", "CTNR_NO", "bills", "discharged_at", "outcome") == [
        ("1W", "landed", 2, _at(2), "landed"), ("1W", "over", 0, _at(3), "over"), ("1W", "short", 1, None, "short"),
        ("2W", "short", 1, None, "pending")]


def test_shipment_time_line(spark, tables):
    links = _links(spark, ("H1", "M1", "C1", "I", 0), ("H2", "M1", "C1", "I", 0), ("M1", "N/A", "N/A", "I", 0), ("M2", None, "C1", "I", 0),
                   ("M3", "N/A", "C1", "I", 1))
    tables(cargo_relation=links, bill_status=_events(spark, "BL_NO", ("M1", "D6.1", 1, 0), ("H1", "D6a.3", 4, 0), ("M1", "D3.3", 9, 1)),
           container_status=_events(spark, "CTNR_NO", ("C1", "D3.3", 4, 0), ("C1", "D7.7", None, 0)))
    line = checks.shipment_history(spark, "")
    assert _rows(line, "shipment_no", "event_no", "item_type", "item", "BIZ_TIME") == [
        ("M1", 1, "bill", "M1", _at(1)), ("M1", 2, "bill", "H1", _at(4)), ("M1", 3, "container", "C1", _at(4)), ("M2", 1, "container", "C1", _at(4))]
    assert {(r.shipment_no, r.event_no): r.hours_since_previous for r in line.collect()} == {
        ("M1", 1): None, ("M1", 2): 3.0, ("M1", 3): 0.0, ("M2", 1): None}


@pytest.mark.parametrize("large", [500, 100_000])
def test_numbers_of_a_group_with_most_rows(spark, monkeypatch, large):
    monkeypatch.setattr(numbering, "LARGE", large)
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, "large").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"),
                                    (F.col("id") * 7919 % 3001).alias("t"))
    found = numbered(rows, ["g"], ["t"], "n", {"p": "t"}).collect()
    groups = {}
    for r in sorted(found, key=lambda r: (r.g, r.t)):
        before = groups.setdefault(r.g, [])
        assert (r.n, r.p) == (len(before) + 1, before[-1] if before else None)
        before.append(r.t)
    assert len(found) == 3000 and len(groups["large"]) == 2000
    assert numbered(rows.limit(0), ["g"], ["t"], "n").count() == 0


@pytest.mark.parametrize("large", [3, 60, 100_000])
def test_numbers_whatever_the_size_of_groups(spark, monkeypatch, large):
    monkeypatch.setattr(numbering, "LARGE", large)
    rows = spark.range(1500).select(F.when(F.col("id") % 3 > 0, F.lit("a")).alias("g"), F.nullif(F.col("id") % 40, F.lit(7)).alias("h"),
                                    (F.col("id") * 7919 % 400).alias("t"), F.col("id").cast("string").alias("u"))
    rows = rows.where("h is null or h < 20 or id < 100").unionAll(rows.where("id = 5"))
    found = numbered(rows, ["g", "h"], ["t", "u"], "n", {"p": "t"})
    want, last = [], {}
    for r in sorted(rows.collect(), key=lambda r: (r.t, r.u)):
        n, p = last.get((r.g, r.h), (0, None))
        last[r.g, r.h] = n + 1, r.t
        want.append((*r, n + 1, p))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "bigint", "string", "bigint", "bigint"]


def test_rows_move_once_to_be_numbered(spark):
    found = numbered(spark.range(100).selectExpr("id % 9 as g", "id as t"), ["g"], ["t"], "n", {"p": "t"})
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_follow_up(spark, odd, tables):
    def message(number, biz, hour, **head):
        code = {"Response": {"ResponseType": {"Code": head.pop("code", None)}}}
        return (f"m{number}", biz, "message_data", "u", "d", json.dumps({"Head": head} | code), _at(hour))

    rows = [message(1, "MT1101", 5, MessageID="a"), message(2, "MT1101", 5, MessageID=""), message(3, "MT2101", 5, MessageID="a"),
            message(4, "MT9999", 4, MessageID="a", MessageType="MT1101", SendTime="20260301090000000", code="x"),
            message(5, "MT9999", 8, MessageID="a", MessageType="MT1101", SendTime="20260301080000000", code="01"),
            message(6, "MT9999", 9, MessageID="a", MessageType="MT1101", SendTime="soon", code="02"),
            message(7, "MT9999", 9, MessageID="", MessageType="MT1101", code="02")]
    rows += [rows[0], rows[3][:-1] + (_at(20),), ("m8", "MT1101", "message_data", "u", "d", '{"Head": ', _at(1))]
    tables(port_messages=spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert _rows(checks.declaration_follow_up(spark, odd), "msgId", "answers", "wait_hours", "last_code", "last_status") == [
        ("m1", 3, -1.0, "x", "N/A"), ("m2", 0, None, None, None), ("m3", 0, None, None, None)]
