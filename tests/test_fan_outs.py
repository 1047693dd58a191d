"""Milestones copied to linked bills, against plain loops over all events and relation rows."""

import os
from collections import defaultdict

import pytest

from quaytrace.plans import customs, terminal
from quaytrace.plans.common import BILL_COLUMNS
from quaytrace.sources.tables import Tables

CALL_AND_BOX = ("VSL_IMO_NO", "VOYAGE", "CTNR_NO")


def live(link):
    return link["ISDELETED"] == 0


def master(link):
    return link["MASTER_BL_NO"] == "N/A"


def house(link):
    return link["MASTER_BL_NO"] != "N/A"


def accepted(t):
    return customs.mt3101_container_events(t).where("BIZ_STATUS_CODE = '01'")


def transfers(t):
    return customs.mt3102_container_events(t, sub_manifest=True)


# Job; its source events; links it follows; columns of events and links that must agree; its stages.
JOBS = [
    (customs.mt3101_bill_from_container, accepted, live, CALL_AND_BOX, ["C6.11"]),
    (customs.mt3102_sub_bill_status, transfers, house, CALL_AND_BOX, ["D8.1"]),
    (customs.mt3102_arrival_bill, customs.mt3102_arrival_container_events, house, CALL_AND_BOX, ["D8.1a"]),
    (customs.mt5101_tally_bill_from_container, customs.mt5101_container_events, master, CALL_AND_BOX, ["D3.3m"]),
    (customs.mt5101_house_bill_from_container, customs.mt5101_container_events, house, CALL_AND_BOX, ["D3.3h"]),
    (customs.mt5102_tally_bill_from_container, customs.mt5102_container_events, live, CALL_AND_BOX, ["C10.11"]),
    (terminal.costrp_bill_from_relation, terminal.costrp_container_events, live, CALL_AND_BOX, ["C6.1"]),
    (terminal.vgm_bill_status, terminal.vgm_container_events, live, (*CALL_AND_BOX, "VSL_NAME"), ["C8.1"]),
    (terminal.coarri_house_bill_status, terminal.coarri_bill_events, house, ("VSL_NAME", "VOYAGE", "BL_NO"), ["C8.4", "D3.3"]),
]


def expected(t, events, follows, on, stages, wide):
    """The bill table after every copy has been offered to it, one at a time."""
    links = defaultdict(list)
    for link in filter(follows, (r.asDict() for r in t.cargo_relation.collect())):
        links[tuple(link["MASTER_BL_NO" if c == "BL_NO" else c] for c in on)].append(link)
    offers = []
    for row in (r.asDict() for r in events.collect()):
        for link in links[tuple(row[c] for c in on)]:
            offers.append(row | {c: link[c] for c in ("BL_NO", "MASTER_BL_NO")})
    offers.sort(key=lambda r: (r["_ingest_ts"], r["_msgId"], r["_pos"]))
    table = {}
    stored = [r.asDict() for r in t.bill_status.collect() if r["BIZ_STAGE_NO"] in stages]
    for row in stored + [r for r in offers if r["BIZ_TIME"] is not None]:
        key = (row["VSL_IMO_NO"], row["VOYAGE"], row["BL_NO"], row["BIZ_STAGE_NO"], wide and row["BIZ_STATUS_CODE"])
        old = table.get(key)
        if old is None or (row["BIZ_TIME"] is not None and (old["BIZ_TIME"] is None or row["BIZ_TIME"] > old["BIZ_TIME"])):
            table[key] = row
    return len(offers), sorted((repr([r[c] for c in BILL_COLUMNS]) for r in table.values()))


@pytest.mark.parametrize("job, source, follows, on, stages", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_copies_reach_linked_bills(spark, data_root, job, source, follows, on, stages):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    events = source(t)
    if stages == ["D3.3h"]:  # the copies belong to the dispatch stage
        dispatch = customs.mt5101_house_bill_events(t).first()
        for column in ("BIZ_STAGE_NO", "BIZ_STAGE_CODE", "BIZ_STAGE_NAME"):
            events = events.drop(column).selectExpr("*", f"'{dispatch[column]}' as {column}")
    offers, table = expected(t, events, follows, on, stages, wide=stages == ["C6.11"])
    assert offers
    assert sorted(repr([r[c] for c in BILL_COLUMNS]) for r in job(spark, base).collect()) == table
