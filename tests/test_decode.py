"""Decoding edge cases on hand-made envelopes (made up for the test)."""

import datetime as dt
import json
import os
import tempfile

import pytest

from quaytrace.operators.decode import RECEIPT_SCHEMA, parse_object
from quaytrace.plans import audit, customs, decoding, terminal

TS = dt.datetime(2026, 3, 1, 8, 0, 0)

# Envelope rows are made up for the test; ids and names are invented.
RECEIPT = {
    "Head": {"MessageID": "SEA_1", "MessageType": "MT4101", "FunctionCode": "3", "SendTime": "20260301080000123"},
    "Response": {
        "BorderTransportMeans": {"ID": "UN9000001", "JourneyID": " v1\t"},
        "Consignment": [
            {"TransportContractDocument": {"ID": "bl-1 "}, "AssociatedTransportDocument": {"ID": ""},
             "ResponseType": {"Code": "01", "Text": None}},
            {"TransportContractDocument": {"ID": "BL-2"}, "AssociatedTransportDocument": {"ID": None},
             "ResponseType": {"Code": "01", "Text": "删除"}},
        ],
        "TransportEquipment": [],
    },
}
COARRI = {
    "HeadRecord": {"FileDesp": "LOAD"},
    "VesselVoyageInformation": {"VslName": "ship a", "Voyage": "V1", "IEFlag": "E", "LoadStartTime": "202603010100",
                                "LoadCmplTime": "bad"},
    "ContainerInformation": [{"CtnrNo": "c1", "ActualLoadDchgTime": "202603010200"},
                             {"CtnrNo": "c2", "ActualLoadDchgTime": "202603010300", "BillOfLadingInformation": []},
                             {"CtnrNo": "c3", "ActualLoadDchgTime": "202603010400",
                              "BillOfLadingInformation": [{"BlNo": "b1"}, {"BlNo": "b2"}]}],
}


def envelope(msg_id, biz, payload, seconds=0, msg_type="message_data"):
    text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    return (msg_id, biz, msg_type, "u" + msg_id, None, text, TS + dt.timedelta(seconds=seconds))


@pytest.fixture(scope="module")
def base(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    env = [
        envelope("1", "MT9999", RECEIPT),
        envelope("1", "MT9999", RECEIPT, seconds=30),  # resent copy
        envelope("2", "MT9999", '{"Head": {"MessageType": "MT4101"'),  # truncated
        envelope("3", "COARRI", COARRI),  # a lone object counts as one document
        envelope("4", "COARRI", [COARRI, COARRI]),
        envelope("5", "COARRI", '"just text"'),
        envelope("6", "MT9999", {"Head": {"MessageType": "MT4101"}}, msg_type="heartbeat"),
    ]
    cols = "msgId string, bizId string, msgType string, bizUniqueId string, destination string, parseData string, ingest_ts timestamp"
    spark.createDataFrame(env, cols).write.parquet(os.path.join(folder, "port_messages.parquet"))
    spark.createDataFrame([], cols).write.parquet(os.path.join(folder, "db_changes.parquet"))
    for name in ("bill_status", "container_status", "cargo_relation", "dim_entries", "subscriptions",
                 "vessel_status"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).limit(0).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def test_receipt_rows(spark, base):
    rows = decoding.decode_receipts(spark, base).orderBy("item_pos").collect()
    assert [(r.msgId, r.item_kind, r.item_pos, r.master) for r in rows] == [("1", "bill", 0, "bl-1 "), ("1", "bill", 1, "BL-2")]
    assert rows[0].send_time == dt.datetime(2026, 3, 1, 8, 0, 0, 123000)


def test_flagship_on_made_up_receipt(spark, base):
    rows = customs.mt4101_bill_status(spark, base).orderBy("BL_NO").collect()
    assert [(r.VSL_IMO_NO, r.VOYAGE, r.BL_NO, r.ISDELETED, r.BIZ_STATUS_IFFECTIVE, r.BIZ_STATUS_DESC) for r in rows] == [
        ("9000001", "V1", "BL-1", 1, 1, "N/A"), ("9000001", "V1", "BL-2", 1, 0, "删除")]
    assert all(r.VSL_NAME == "N/A" and r.BIZ_STATUS == "N/A" for r in rows)


def test_coarri_rows(spark, base):
    rows = decoding.decode_coarri(spark, base).where("msgId = '3'").orderBy("ctnr_pos", "bl_pos").collect()
    assert [(r.ctnr_no, r.bl_pos, r.bl_no) for r in rows] == [("c1", -1, None), ("c2", -1, None), ("c3", 0, "b1"),
                                                              ("c3", 1, "b2")]
    assert decoding.decode_coarri(spark, base).where("msgId = '4'").select("doc_pos").distinct().count() == 2
    bills = terminal.coarri_bill_status(spark, base).collect()
    assert sorted(r.BL_NO for r in bills) == ["B1", "B2"]
    vessel = terminal.coarri_vessel_status(spark, base).collect()
    assert {(r.BIZ_STAGE_NO, r.VOYAGE_OUT) for r in vessel} == {("C8.4t", "V1")}


def test_rejects_and_ingest(spark, base):
    rejects = {r.msgId: r.reason for r in audit.decode_rejects(spark, base).collect()}
    assert rejects == {"2": "malformed", "5": "shape"}
    ingest = {r.msgId: (r.copies, r.valid_json) for r in audit.envelope_ingest(spark, base).collect()}
    assert ingest["1"] == (2, True) and ingest["2"] == (1, False)


def test_replay_round_trip(spark, base):
    from pyspark.sql import functions as F

    back = audit.message_replay(spark, base).select(
        F.from_json("value", "msgId string, bizId string, msgType string, bizUniqueId string, destination string, parseData string").alias("v"))
    original = spark.read.parquet(os.path.join(base, "port_messages.parquet")).drop("ingest_ts")
    assert back.select("v.*").exceptAll(original).count() == 0
    assert original.exceptAll(back.select("v.*")).count() == 0
    assert '"destination":null' in audit.message_replay(spark, base).first().value


def test_a_payload_is_parsed_once(spark):
    env = spark.createDataFrame([('{"Head":{"MessageType":"MT5101"}}',), ("[1]",)], "parseData string")
    rows = parse_object(env, RECEIPT_SCHEMA).where("p.Head.MessageType = 'MT5101' and p.Response is null")
    assert rows.count() == 1
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
