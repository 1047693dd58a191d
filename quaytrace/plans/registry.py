"""Every milestone job described once: how it derives events, which table and
stages it writes, its merge key and the app it pushes to.

The batch rebuild, the push feed and the streaming runner all read this
list, so a job is defined in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from quaytrace.plans import customs as cu
from quaytrace.plans import terminal as te
from quaytrace.sources.tables import Tables


@dataclass(frozen=True)
class MilestoneJob:
    name: str
    events: Callable[[Tables], DataFrame]
    grain: str
    stages: tuple[str, ...]
    app: str
    topic: str = "message"
    wide: bool = False
    keep_null_times: bool = False
    last_null_wins: bool = False
    push_null_times: bool = False
    subscribe_type: str | None = None
    reads_status: bool = False
    # Events reduced to what the merge can keep (fan-out jobs); pushes always use ``events``.
    merge_events: Callable[[Tables], DataFrame] | None = None

    def for_merge(self, t: Tables) -> DataFrame:
        return (self.merge_events or self.events)(t)


def _fan(events, rel_scope, **kw):
    from quaytrace.operators.relation import fan_out_to_bills

    def run(t: Tables) -> DataFrame:
        return fan_out_to_bills(events(t), t.cargo_relation, scope=rel_scope, **kw)

    return run


def _fan_jobs(name, events, rel_scope, grain, stages, app, **kw):
    """A fan-out job: full copies for pushes, per-container winners for the merge."""
    return MilestoneJob(name, _fan(events, rel_scope, **kw), grain, stages, app,
                        wide=kw.get("wide", False),
                        merge_events=_fan(events, rel_scope, winners_only=True, **kw))


def _accepted_mt3101_containers(t: Tables) -> DataFrame:
    from pyspark.sql import functions as F

    return cu.mt3101_container_events(t).where(F.col("BIZ_STATUS_CODE") == "01")


def _coarri_houses(winners_only: bool):
    def run(t: Tables) -> DataFrame:
        from quaytrace.operators.relation import fan_out_master_to_house

        return fan_out_master_to_house(te.coarri_bill_events(t), t.cargo_relation, winners_only=winners_only)

    return run


def _liftoff(grain: str):
    def run(t: Tables) -> DataFrame:
        return te.finish(te.liftoff_rows(t), t.dims, "lift_off_status", grain)

    return run


MILESTONE_JOBS: list[MilestoneJob] = [
    MilestoneJob("mt4101_bill_status", cu.mt4101_bill_events, "bill", ("C8.5",), "MT4101"),
    MilestoneJob("mt1101_bill_status", cu.mt1101_bill_events, "bill", ("D6.1", "D6a.3"), "MT1101"),
    MilestoneJob("mt1101_container_status", cu.mt1101_container_events, "ctnr", ("D6.1",), "MT1101"),
    MilestoneJob("mt2101_bill_status", cu.mt2101_bill_events, "bill", ("C7.1",), "MT2101", wide=True,
                 keep_null_times=True, last_null_wins=True, push_null_times=True, subscribe_type="I"),
    MilestoneJob("mt2101_container_status", cu.mt2101_container_events, "ctnr", ("C7.1",), "MT2101", wide=True,
                 keep_null_times=True, push_null_times=True, subscribe_type="I"),
    MilestoneJob("mt3101_bill_status", cu.mt3101_bill_events, "bill", ("C6.11",), "MT3101", wide=True),
    MilestoneJob("mt3101_container_status", cu.mt3101_container_events, "ctnr", ("C6.11",), "MT3101", wide=True),
    _fan_jobs("mt3101_bill_from_container", _accepted_mt3101_containers, "live", "bill", ("C6.11",), "MT3101",
              wide=True),
    MilestoneJob("mt3101_bulk_gate_in", cu.mt3101_bulk_gate_in_events, "bill", ("C6.1s",), "COSTRPBULK"),
    MilestoneJob("mt3102_container_status", lambda t: cu.mt3102_container_events(t, False), "ctnr", ("D7.3",),
                 "MT3102"),
    MilestoneJob("mt3102_sub_container_status", lambda t: cu.mt3102_container_events(t, True), "ctnr", ("D8.1",),
                 "MT3102SUB"),
    _fan_jobs("mt3102_sub_bill_status", lambda t: cu.mt3102_container_events(t, True), "house", "bill", ("D8.1",),
              "MT3102SUB"),
    MilestoneJob("mt3102_arrival_container", cu.mt3102_arrival_container_events, "ctnr", ("D8.1a",),
                 "MT3102SUB_ARV"),
    _fan_jobs("mt3102_arrival_bill", cu.mt3102_arrival_container_events, "house", "bill", ("D8.1a",),
              "MT3102SUB_ARV"),
    MilestoneJob("mt5101_bulk_discharge", cu.mt5101_bulk_discharge_events, "bill", ("D3.3s",), "COARRIBULK"),
    MilestoneJob("mt5101_tally_container", cu.mt5101_container_events, "ctnr", ("D3.3m",), "MT5101"),
    MilestoneJob("mt5101_tally_bill", cu.mt5101_bill_events, "bill", ("D3.3m",), "MT5101"),
    _fan_jobs("mt5101_tally_bill_from_container", cu.mt5101_container_events, "master", "bill", ("D3.3m",),
              "MT5101"),
    MilestoneJob("mt5101_house_bill", cu.mt5101_house_bill_events, "bill", ("D3.3h",), "MT5101_DISPATCH"),
    MilestoneJob("mt5101_house_bill_from_container", cu.mt5101_house_bill_from_container_events, "bill", ("D3.3h",),
                 "MT5101_DISPATCH",
                 merge_events=lambda t: cu.mt5101_house_bill_from_container_events(t, winners_only=True)),
    MilestoneJob("mt5102_bulk_load", cu.mt5102_bulk_load_events, "bill", ("C8.4s",), "COARRIBULK"),
    MilestoneJob("mt5102_tally_container", cu.mt5102_container_events, "ctnr", ("C10.11",), "MT5102"),
    MilestoneJob("mt5102_tally_bill", cu.mt5102_bill_events, "bill", ("C10.11",), "MT5102"),
    _fan_jobs("mt5102_tally_bill_from_container", cu.mt5102_container_events, "live", "bill", ("C10.11",),
              "MT5102"),
    MilestoneJob("mt6102_bill_status", cu.mt6102_bill_events, "bill", ("D6a.5",), "MT6102"),
    MilestoneJob("coarri_container_status", te.coarri_container_events, "ctnr", ("C8.4", "D3.3"), "COARRI"),
    MilestoneJob("coarri_bill_status", te.coarri_bill_events, "bill", ("C8.4", "D3.3"), "COARRI"),
    MilestoneJob("coarri_house_bill_status", _coarri_houses(False), "bill", ("C8.4", "D3.3"), "COARRI",
                 merge_events=_coarri_houses(True)),
    MilestoneJob("costco_container_status", te.costco_container_events, "ctnr", ("C5.2",), "COSTCO"),
    MilestoneJob("costco_bill_status", te.costco_bill_events, "bill", ("C5.2",), "COSTCO"),
    MilestoneJob("costrp_container_status", te.costrp_container_events, "ctnr", ("C6.1",), "COSTRP"),
    _fan_jobs("costrp_bill_from_relation", te.costrp_container_events, "live", "bill", ("C6.1",), "COSTRP"),
    MilestoneJob("vgm_container_status", te.vgm_container_events, "ctnr", ("C8.1",), "VGM"),
    _fan_jobs("vgm_bill_status", te.vgm_container_events, "live", "bill", ("C8.1",), "VGM", match_name=True),
    MilestoneJob("liftoff_bill_status", _liftoff("bill"), "bill", ("D7.7",), "LIFTOFF"),
    MilestoneJob("liftoff_container_status", _liftoff("ctnr"), "ctnr", ("D7.7",), "LIFTOFF"),
]

JOBS_BY_NAME = {j.name: j for j in MILESTONE_JOBS}
