"""Departures as a stream of their own, with notices thinned out by windows of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaytrace.operators.decode import parse_change_row
from quaytrace.operators.merge import TRACE_COLUMNS, newer_than_stored
from quaytrace.plans.changefeed import DEPARTURES, departure_events, notices_of
from quaytrace.plans.common import columns_for, key_for
from quaytrace.sources.envelope import route_changes
from quaytrace.sources.streams import envelope_file_stream
from quaytrace.sources.tables import Tables
from quaytrace.streaming.tables import StatusTable


def latest_notices(envelopes: DataFrame, window: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """The latest departure of each vessel and outbound voyage in every window of arrival.

    Equal departure times: the first to arrive, then the smaller message id. On a
    stream, a window is given out once, when a message that arrived ``delay`` after its end has been
    seen; its state is dropped then. Repeated deliveries fall into a window of their own at worst, which
    changes no merged table.
    """
    notices = notices_of(parse_change_row(route_changes(envelopes, [DEPARTURES]))).where("departed_at is not null")
    first = F.struct((-F.unix_micros(F.col("departed_at").cast("timestamp"))).alias("_recent"), "ingest_ts", "msgId",
                     *[c for c in notices.columns if c not in ("ingest_ts", "msgId", "imo", "voyage_out")])
    return notices.withWatermark("ingest_ts", delay).groupBy(F.window("ingest_ts", window), "imo", "voyage_out").agg(
        F.min(first).alias("_first")).select("imo", "voyage_out", "_first.*").drop("_recent")


class DepartureStream:
    """Marks loaded cargo as departed in status tables below ``output``; ``reference`` holds the stored tables."""

    def __init__(self, spark: SparkSession, reference: str, output: str):
        self.spark = spark
        self.tables = Tables(spark, reference)
        self.status = {
            grain: StatusTable(spark, f"{output}/{name}", key_for(grain), columns_for(grain), getattr(self.tables, name))
            for grain, name in (("bill", "bill_status"), ("ctnr", "container_status"))}

    def process_batch(self, notices: DataFrame, batch_id: int) -> None:
        """Store the departures of the windows that this batch has closed; a replayed batch overwrites its own rows."""
        for grain, table in self.status.items():
            stored = table.traced(before_batch=batch_id).where(F.col("BIZ_STAGE_NO").isin("C8.6", "C8.6s"))
            found = departure_events(self.tables, notices, grain, winners_only=True)
            new = newer_than_stored(stored, found, key_for(grain), columns_for(grain))
            table.append(batch_id, new.select(*columns_for(grain), *TRACE_COLUMNS))

    def start(self, changes: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Process what is in the folder ``changes``, then stop; a later call resumes."""
        notices = latest_notices(envelope_file_stream(self.spark, changes, files_per_batch))
        return notices.writeStream.outputMode("append").foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{checkpoint}/departures").trigger(availableNow=True).start()
