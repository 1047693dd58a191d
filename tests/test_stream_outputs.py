"""Typed, reject and replay outputs of the stream, and departures thinned out by windows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from quaytrace.plans import audit, decoding
from quaytrace.sources.tables import ENVELOPE_SCHEMA
from quaytrace.streaming.runner import MilestoneStream, StreamConfig


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_message_is_decoded_once(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    cfg = StreamConfig(reference=base, output=str(tmp_path), checkpoint="unused", changes="unused", decoded=True)
    stream = MilestoneStream(spark, cfg, jobs=[])
    topics = [spark.read.parquet(f"{base}/{name}.parquet").select(*ENVELOPE_SCHEMA.names) for name in ("port_messages", "db_changes")]
    both, cut = topics[0].unionByName(topics[1]), F.lit("2026-02-20").cast("timestamp")
    for number, part in enumerate((both.where(F.col("ingest_ts") < cut), both.where(F.col("ingest_ts") >= cut))):
        stream.process_batch(part, number)
    stream.process_batch(both.where(F.col("ingest_ts") < cut), 0)  # a batch that runs again

    def written(name, like):
        return spark.read.parquet(f"{tmp_path}/decoded/{name}").select(*like.columns)

    for name, job in (("coarri", decoding.decode_coarri), ("receipts", decoding.decode_receipts), ("rejects", audit.decode_rejects)):
        want = job(spark, base)
        assert want.count() > 0 and _same(written(name, want), want)
    records = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/replay").collect()]
    assert len(records) == both.count()
    want = both.orderBy("msgId").first()
    assert want.parseData in [json.loads(r["value"])["parseData"] for r in records if r["key"] == want.msgId]
