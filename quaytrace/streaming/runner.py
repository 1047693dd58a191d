"""Micro-batch runner for the milestone jobs and the bill-container relation.

``readStream`` over the exports of one or both topics (Parquet files with the declared
envelope schema) with offsets in a checkpoint folder. Both topics are one stream, so
their micro-batches have one order. Each micro-batch then, inside ``foreachBatch``:

1. drops copies of messages that have landed before, however long ago, and
   appends the rest to the landed envelope table (partitioned by ``batch``,
   ``topic`` and ``ingest_date``), so correlated jobs can find the other
   side of a join whichever side arrived first;
2. applies the manifests answered in this batch to the relation, and appends every
   altered row to the relation log; later batches copy milestones by the new links;
3. derives every job's events from the messages of this batch, joined jobs
   from the landed history restricted to the message ids this batch touches, without
   the pairs that earlier batches have seen;
4. merges them into the status tables, storing only rows newer than the
   current ones (a semi join reads just the touched keys), then marks the cargo
   of departed vessels, also what this batch has loaded;
5. writes the push messages of all events, gated by current subscriptions;
6. on request, writes the decoded messages as typed tables, those that cannot be
   decoded to a reject table, and all that were delivered as records to replay;
7. every so many batches, writes the tables as they stand, where later batches start reading.

Every write is keyed by the batch id and overwrites on replay, and a batch
reads only the state its predecessors left, so a batch that is retried after
an executor or driver failure recomputes exactly what it wrote before and
stores nothing twice; pushes are at least once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaytrace.operators.merge import TRACE_COLUMNS, newer_than_stored, upsert_last_wins
from quaytrace.operators.push import push_messages
from quaytrace.operators.upkeep import RELATION_COLUMNS, RELATION_KEY, relation_log, rows_after
from quaytrace.plans import audit, decoding
from quaytrace.plans.audit import utc_date
from quaytrace.plans.common import VESSEL_CALL_COLUMNS, VESSEL_CALL_KEY, columns_for, key_for
from quaytrace.plans.customs import mt1101_relation_changes
from quaytrace.plans.feeds import job_pushes
from quaytrace.plans.registry import MILESTONE_JOBS, MilestoneJob
from quaytrace.plans.terminal import coarri_vessel_events
from quaytrace.sources.envelope import CHANGE_FEED, ENVELOPE_COLUMNS, dedupe_envelopes
from quaytrace.sources.streams import envelope_file_stream
from quaytrace.sources.tables import Tables
from quaytrace.streaming.tables import LatestTable, StatusTable, path_exists

# Outputs of a decoding stream: typed tables, and what could not be decoded.
DECODED = {
    "receipts": decoding.decode_receipts,
    "manifests": decoding.decode_manifests,
    "arrivals": decoding.decode_arrivals,
    "tallies": decoding.decode_tallies,
    "coarri": decoding.decode_coarri,
    "costco": decoding.decode_costco,
    "costrp": decoding.decode_costrp,
    "vgm": decoding.decode_vgm,
    "liftoff": decoding.decode_liftoff,
    "change_fields": decoding.change_feed_decode,
    "rejects": audit.decode_rejects,
}

# Joined jobs need the other side from history; the rest work on one message.
CORRELATED = {
    "mt1101_container_status": ["MT1101", "MT9999"],
    "mt2101_bill_status": ["MT2101", "MT9999"],
    "mt2101_container_status": ["MT2101", "MT9999"],
    "mt3101_bill_status": ["MT3101", "MT9999"],
    "mt3101_container_status": ["MT3101", "MT9999"],
    "mt3101_bill_from_container": ["MT3101", "MT9999"],
    "mt3101_bulk_gate_in": ["MT3101", "MT9999"],
    "mt5101_bulk_discharge": ["MT5101", "MT9999"],
    "mt5102_bulk_load": ["MT5102", "MT9999"],
    "inspection_container_status": ["ogg_data"],
    "release_container_status": ["ogg_data"],
}


@dataclass
class StreamConfig:
    """Where a milestone stream reads, keeps state and writes.

    ``messages``, ``changes``: folders of envelope Parquet files of the two topics; either may be left out.
    ``reference``: folder of the stored tables (relation, dimensions, subscriptions, initial status tables).
    ``output``: folder for the landed envelopes, relation, status tables and pushes.
    ``checkpoint``: folder for stream offsets.
    ``decoded``: also write typed tables, rejects and replay records, one folder each below ``output``.
    ``snapshot_every``: number of batches after which the whole tables are written anew.
    """

    reference: str
    output: str
    checkpoint: str
    messages: str | None = None
    changes: str | None = None
    decoded: bool = False
    snapshot_every: int = 100


class MilestoneStream:
    def __init__(self, spark: SparkSession, cfg: StreamConfig, jobs: Sequence[MilestoneJob] | None = None,
                 vessel_calls: bool | None = None):
        self.spark = spark
        self.cfg = cfg
        topics = {"message": cfg.messages, "change": cfg.changes}
        self.jobs = [j for j in (MILESTONE_JOBS if jobs is None else jobs) if topics[j.topic]]
        # Manifests and terminal reports, which give relation changes and vessel calls, come as messages.
        self.vessel_calls = cfg.messages is not None if vessel_calls is None else vessel_calls
        stored = Tables(spark, cfg.reference)
        self.vessel = LatestTable(spark, f"{cfg.output}/vessel_status", VESSEL_CALL_KEY, VESSEL_CALL_COLUMNS, stored.vessel_status)
        self.relation = LatestTable(spark, f"{cfg.output}/cargo_relation", RELATION_KEY, RELATION_COLUMNS, stored.cargo_relation)
        self.status = {
            "bill": StatusTable(spark, f"{cfg.output}/bill_status", key_for("bill"), columns_for("bill"), stored.bill_status,
                                last_null_wins=True),
            "ctnr": StatusTable(spark, f"{cfg.output}/container_status", key_for("ctnr"), columns_for("ctnr"),
                                stored.container_status),
        }

    @property
    def landed_path(self) -> str:
        return f"{self.cfg.output}/envelopes"

    @property
    def log_path(self) -> str:
        return f"{self.cfg.output}/relation_log"

    def _tables(self, envelopes: DataFrame, batch_id: int, step: int = 0) -> Tables:
        """The tables that jobs read: ``envelopes`` as both topics, and the state that this step of the batch meets."""
        t = Tables(self.spark, self.cfg.reference)
        t.port_messages = t.db_changes = envelopes.select(*ENVELOPE_COLUMNS)
        t.cargo_relation = self.relation.current(before_batch=batch_id)
        t.vessel_status = self.vessel.current(before_batch=batch_id)
        t.bill_status = self.status["bill"].current(batch_id, step)
        t.container_status = self.status["ctnr"].current(batch_id, step)
        return t

    def _land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store what has not landed before, and return it."""
        changed = F.col("bizId") == CHANGE_FEED
        new = dedupe_envelopes(batch.where(~changed)).withColumn("topic", F.lit("message")).unionByName(
            dedupe_envelopes(batch.where(changed)).withColumn("topic", F.lit("change")))
        if path_exists(self.spark, self.landed_path):
            landed = self.spark.read.parquet(self.landed_path).where(F.col("batch") < batch_id)
            new = new.join(landed.select("topic", "msgId"), ["topic", "msgId"], "left_anti")
        folder = f"{self.landed_path}/batch={batch_id}"
        new.withColumn("join_key", _join_key()).withColumn("ingest_date", utc_date("ingest_ts")).write.mode("overwrite").partitionBy(
            "topic", "ingest_date").parquet(folder)
        return self._landed(F.col("batch") == batch_id)

    def _landed(self, which: Column) -> DataFrame:
        columns = ", ".join(f"{c} string" for c in ("msgId", "bizId", "msgType", "bizUniqueId", "destination", "parseData"))
        return self.spark.read.schema(
            f"{columns}, ingest_ts timestamp, join_key string, batch int, topic string, ingest_date date").parquet(self.landed_path).where(which)

    def _update_relation(self, t: Tables, ids: DataFrame, batch_id: int) -> None:
        """Apply the manifest changes that this batch completes, and log the rows they alter."""
        changes = mt1101_relation_changes(t).withColumn("_msgId", F.col("_seq.r_msgId")).withColumn("_other", F.col("_seq.msgId"))
        changes = _completed(changes, ids).persist()
        log = relation_log(t.cargo_relation, changes)
        if path_exists(self.spark, self.log_path):
            earlier = self.spark.read.parquet(self.log_path).where(F.col("batch") < batch_id).groupBy(*RELATION_KEY).agg(
                F.max("seq").alias("_earlier"))
            log = log.join(earlier, RELATION_KEY, "left").withColumn(
                "seq", F.col("seq") + F.coalesce("_earlier", F.lit(0))).drop("_earlier")
        folder = f"{self.log_path}/batch={batch_id}"
        log.write.mode("overwrite").parquet(folder)
        changes.unpersist()
        self.relation.append(batch_id, rows_after(self.spark.read.schema(log.schema).parquet(folder)))

    def _run_jobs(self, jobs: list[MilestoneJob], batch: DataFrame, related: DataFrame, batch_id: int, step: int) -> list[DataFrame]:
        """Merge the events of ``jobs`` into the status tables; returns their pushes."""
        one_batch, with_history = self._tables(batch, batch_id, step), self._tables(related, batch_id, step)
        stored = {grain: table.traced(batch_id, step) for grain, table in self.status.items()}
        pushes: list[DataFrame] = []
        writes: dict[str, list[DataFrame]] = {"bill": [], "ctnr": []}
        for job in jobs:
            joined = job.name in CORRELATED
            t, of_stage = with_history if joined else one_batch, F.col("BIZ_STAGE_NO").isin(list(job.stages))
            events = job.events(t).where(of_stage)
            if joined:
                events = _completed(events, batch.select("msgId"))
            to_merge = events if joined else job.for_merge(t).where(of_stage)
            won = newer_than_stored(stored[job.grain].where(of_stage), to_merge, key_for(job.grain, job.wide), columns_for(job.grain),
                                    job.keep_null_times, job.last_null_wins)
            writes[job.grain].append(won.select(*columns_for(job.grain), *TRACE_COLUMNS))
            pushes.append(job_pushes(job, t, events))
        for grain, parts in writes.items():
            if parts:
                self.status[grain].append(batch_id, reduce(DataFrame.unionByName, parts), step)
        return pushes

    def _write_decoded(self, delivered: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Typed tables and rejects of the ``new`` messages, and every delivered one as a record to replay."""
        t = Tables(self.spark, self.cfg.reference)
        t.port_messages, t.db_changes = (new.where(F.col("topic") == topic).select(*ENVELOPE_COLUMNS) for topic in ("message", "change"))
        for name, decode in DECODED.items():
            decode(self.spark, t).write.mode("overwrite").parquet(f"{self.cfg.output}/decoded/{name}/batch={batch_id}")
        audit.replay_records(delivered).select(F.to_json(F.struct("key", "value"))).write.mode("overwrite").text(
            f"{self.cfg.output}/replay/batch={batch_id}")

    def process_batch(self, delivered: DataFrame, batch_id: int) -> None:
        """Land, derive, merge and push one micro-batch (idempotent per batch id)."""
        batch = self._land(delivered, batch_id)
        if self.cfg.decoded:
            self._write_decoded(delivered, batch, batch_id)
        touched = batch.select("topic", "join_key").where(F.col("join_key").isNotNull()).distinct()
        related = self._landed(F.col("batch") <= batch_id).join(touched, ["topic", "join_key"], "left_semi")
        pushes = self._run_jobs([j for j in self.jobs if not j.reads_status], batch, related, batch_id, 0)
        pushes += self._run_jobs([j for j in self.jobs if j.reads_status], batch, related, batch_id, 1)
        if self.cfg.messages:
            self._update_relation(self._tables(related, batch_id), batch.select("msgId"), batch_id)
        if self.vessel_calls:
            t = self._tables(batch, batch_id)
            calls = coarri_vessel_events(t)
            latest = upsert_last_wins(calls.limit(0).select(*VESSEL_CALL_COLUMNS), calls, VESSEL_CALL_KEY, VESSEL_CALL_COLUMNS)
            self.vessel.append(batch_id, latest)
            pushes.append(push_messages(calls, t.subscriptions, "COARRIVESSEL", "ship", VESSEL_CALL_COLUMNS))
        if pushes:
            reduce(DataFrame.unionByName, pushes).write.mode("overwrite").parquet(f"{self.cfg.output}/pushes/batch={batch_id}")
        if (batch_id + 1) % self.cfg.snapshot_every == 0:
            for table in (self.vessel, self.relation, *self.status.values()):
                table.compact(batch_id)

    def start(self, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
        """Run the stream; ``files_per_batch`` holds for each topic."""
        topics = [envelope_file_stream(self.spark, p, files_per_batch) for p in (self.cfg.messages, self.cfg.changes) if p]
        writer = reduce(DataFrame.unionByName, topics).writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.cfg.checkpoint}/milestones")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()


def _join_key() -> Column:
    """The id that correlates messages: the customs message id, or the change-feed log id."""
    return F.when(F.col("topic") == "message", F.get_json_object("parseData", "$.Head.MessageID")).otherwise(
        F.coalesce(F.get_json_object("parseData", "$.MSGLOGID"), F.get_json_object("parseData", "$.PARENTLOGID")))


def _completed(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows made from a message of this batch; the others were complete before."""
    one, other = (ids.select(F.col("msgId").alias(f"_id{i}")) for i in (1, 2))
    found = pairs.join(one, F.col("_msgId") == F.col("_id1"), "left").join(other, F.col("_other") == F.col("_id2"), "left")
    return found.where("_id1 is not null or _id2 is not null").drop("_id1", "_id2")


def run_available(spark: SparkSession, cfg: StreamConfig, jobs: Sequence[MilestoneJob] | None = None,
                  files_per_batch: int | None = None, vessel_calls: bool | None = None) -> MilestoneStream:
    """Process everything currently in the source folders, then stop; a later call resumes."""
    ms = MilestoneStream(spark, cfg, jobs, vessel_calls)
    q = ms.start(available_now=True, files_per_batch=files_per_batch)
    q.awaitTermination()
    return ms
