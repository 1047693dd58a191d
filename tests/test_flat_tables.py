"""Flattened messages against nested loops over the parsed payloads, and departures by rule."""

import datetime as dt
import json
import os
import re

import pytest

from quaytrace.plans import decoding
from quaytrace.sources.tables import Tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def payloads(frame, kinds):
    """``msgId, bizId, parsed payload`` of every valid message, once each."""
    rows = frame.where(frame.bizId.isin(kinds) & frame.msgType.isin("message_data", "db_data")).collect()
    for r in {r["msgId"]: r for r in sorted(rows, key=lambda r: r["ingest_ts"], reverse=True)}.values():
        try:
            yield r, json.loads(r["parseData"])
        except json.JSONDecodeError:
            pass


def at(value, *path):
    for name in path:
        value = (value or {}).get(name)
    return value


def time(text, digits):
    form = {17: "%Y%m%d%H%M%S%f", 15: "%Y%m%d%H%M%S%f", 14: "%Y%m%d%H%M%S", 12: "%Y%m%d%H%M", 8: "%Y%m%d"}[digits]
    try:
        return dt.datetime.strptime(text, form) if re.fullmatch(rf"[0-9]{{{digits}}}", text or "") else None
    except ValueError:
        return None


def listed(items):
    """Places and elements; one empty element at place -1 where there are none."""
    return list(enumerate(items)) if items else [(-1, None)]


def head(p):
    vessel = at(p, "Declaration", "BorderTransportMeans")
    return (at(p, "Head", "MessageID"), at(p, "Head", "FunctionCode"), time(at(p, "Head", "SendTime"), 17),
            at(vessel, "ID"), at(vessel, "Name"), at(vessel, "JourneyID"))


def bills(c):
    return at(c, "TransportContractDocument", "ID"), at(c, "AssociatedTransportDocument", "ID")


def manifests(r, p):
    for i, c in enumerate(at(p, "Declaration", "Consignment") or []):
        boxes, sender = at(c, "TransportEquipment"), at(p, "ExtraInfo", "sender")
        if boxes is None:
            yield (r["msgId"], r["bizId"], i, -1, *head(p), *bills(c), "N/A", True, sender)
        for j, e in enumerate(boxes or []):
            yield (r["msgId"], r["bizId"], i, j, *head(p), *bills(c), at(e, "EquipmentIdentification", "ID"), False, sender)


def arrivals(r, p):
    day = time((at(p, "Declaration", "UnloadingLocation", "ArrivalDate") or "")[:8], 8)
    for i, c in enumerate(at(p, "Declaration", "Consignment") or []):
        yield (r["msgId"], r["bizId"], "bill", i, *head(p), day, *bills(c), None)
    for i, e in enumerate(at(p, "Declaration", "TransportEquipment") or []):
        yield (r["msgId"], r["bizId"], "container", i, *head(p), day, None, None, at(e, "EquipmentIdentification", "ID"))


def tallies(r, p):
    done = at(p, "Declaration", "BorderTransportMeans", "CompletedDateTime")
    for i, c in listed(at(p, "Declaration", "Consignment")):
        yield (r["msgId"], r["bizId"], i, *head(p), time(done, 15) or time(done, 14), *bills(c))


def packing(r, p):
    for i, h in enumerate(at(doc, "HeadRecord") for doc in p):
        v = at(h, "VesselVoyageInformation")
        for j, c in enumerate(at(h, "ContainerInformation") or []):
            for k, b in listed(at(c, "BillOfLadingInformation")):
                yield (r["msgId"], i, j, k, at(v, "VesselImoNo"), at(v, "VesselName"), at(v, "Voyage"), at(c, "ContainerNo"),
                       at(b, "MasterBLNo"), at(c, "DateOfPacking"), time(at(h, "FileCreateTime"), 12))


def gate_ins(r, p):
    for i, doc in enumerate(p):
        for n, h in enumerate(at(doc, "HeadRecord") or []):
            v = at(h, "VslVoyFields")
            for j, c in enumerate(at(h, "ContainerInformation") or []):
                for k, b in listed(at(c, "BlNo")):
                    yield (r["msgId"], i, n, j, k, at(h, "FileFunction"), at(v, "VesselImoNo"), at(v, "VesselName"),
                           at(v, "Voyage"), at(v, "ImportExportMark"), at(c, "ContainerNo"), at(b, "Master_BL_No"),
                           time(at(c, "InPortInfo", "TimeOfPort_In"), 12))


def weights(r, p):
    for i, doc in enumerate(p):
        v, boxes = at(doc, "VesselVoyageInformation"), at(doc, "ContainerDetail1")
        for j, c in enumerate((at(doc, "ContainerDetail") if boxes is None else boxes) or []):
            yield (r["msgId"], i, j, at(v, "VslName"), at(v, "Voyage"), at(c, "CtnrNo"), at(c, "VgmTime"),
                   time(at(doc, "HeadRecord", "FileCreateTime"), 12))


@pytest.mark.parametrize("job, kinds, flat", [
    (decoding.decode_manifests, ["MT1101", "MT2101"], manifests),
    (decoding.decode_arrivals, ["MT3101", "MT3102"], arrivals),
    (decoding.decode_tallies, ["MT5101", "MT5102"], tallies),
    (decoding.decode_costco, ["COSTCO"], packing),
    (decoding.decode_costrp, ["COSTRP"], gate_ins),
    (decoding.decode_vgm, ["IFTVGM"], weights),
], ids=lambda x: getattr(x, "__name__", ""))
def test_flattened_messages(spark, base, job, kinds, flat):
    rows = [repr(row) for r, p in payloads(Tables(spark, base).port_messages, kinds) for row in flat(r, p)]
    assert rows and sorted(repr(tuple(r)) for r in job(spark, base).collect()) == sorted(rows)


def test_change_fields(spark, base):
    rows = []
    for r, _ in payloads(Tables(spark, base).db_changes, ["ogg_data"]):
        fields = {}
        for name, value in json.loads(r["parseData"], object_pairs_hook=list, parse_int=str, parse_float=str):
            fields.setdefault(name, value)
        rows += [(r["msgId"], r["destination"], name, value) for name, value in fields.items()]
    assert rows and sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in decoding.change_feed_decode(spark, base).collect())
