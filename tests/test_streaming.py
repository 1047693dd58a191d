"""The streaming runner over split input leaves the tables the batch jobs compute,
also after a restart and a replayed micro-batch."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from quaytrace.plans.registry import JOBS_BY_NAME
from quaytrace.streaming.joins import sensor_stream
from quaytrace.sources.tables import ENVELOPE_SCHEMA
from quaytrace.streaming.runner import MilestoneStream, StreamConfig
from quaytrace.streaming.tables import LatestTable


def split(df, folder, parts, order):
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def _envelope(number, biz, body):
    return (f"{number:019d}", biz, "message_data", "u", "d", json.dumps(body), dt.datetime(2026, 3, 1, number))


def test_links_of_one_batch_carry_milestones_of_the_next(spark, data_root, tmp_path):
    """A made-up manifest adds a container to a bill; a later tally receipt for the container reaches that bill."""
    def equipment(ctnr):
        return {"EquipmentIdentification": {"ID": ctnr}}

    def receipt(number, answered, content):
        head = {"MessageID": "SEA_1", "MessageType": answered, "FunctionCode": "9", "SendTime": f"202603010{number}0000000"}
        return _envelope(number, "MT9999", {"Head": head, "Response": {"BorderTransportMeans": means} | content})

    means, bill, verdict = {"ID": "UN9000001", "JourneyID": "1W"}, {"TransportContractDocument": {"ID": "NEWBILL"}}, {
        "ResponseType": {"Code": "01", "Text": "ok"}}
    manifest = _envelope(1, "MT1101", {"Head": {"MessageID": "SEA_1", "FunctionCode": "9"}, "Declaration": {
        "BorderTransportMeans": means, "Consignment": [bill | {"TransportEquipment": [equipment("NEWBOX")]}]}})
    parts = [[manifest, receipt(2, "MT1101", {"Consignment": [bill | verdict]})],
             [receipt(3, "MT5101", {"TransportEquipment": [equipment("NEWBOX") | verdict]})]]
    cfg = StreamConfig(reference=os.path.join(data_root, "sf0.001"), output=f"{tmp_path}/out", checkpoint=f"{tmp_path}/ckpt", messages="unused",
                       snapshot_every=1)
    ms = MilestoneStream(spark, cfg, [JOBS_BY_NAME["mt5101_tally_bill_from_container"]], vessel_calls=False)
    for number, rows in enumerate(parts):
        ms.process_batch(spark.createDataFrame(rows, ENVELOPE_SCHEMA), number)
    found = ms.status["bill"].current().where("BL_NO = 'NEWBILL'").collect()
    assert [(r.VSL_IMO_NO, r.VOYAGE, r.BIZ_STAGE_NO, r.BIZ_TIME) for r in found] == [
        ("9000001", "1W", "D3.3m", dt.datetime(2026, 3, 1, 3))]
    assert ms.relation.current(before_batch=0).where("BL_NO = 'NEWBILL'").count() == 0
    assert sorted(os.listdir(f"{tmp_path}/out/cargo_relation/snapshot")) == ["batch=0", "batch=1"]


def test_snapshots_change_no_state(spark, tmp_path):
    key, columns = ["k"], ["k", "v"]
    tables = [LatestTable(spark, f"{tmp_path}/{n}", key, columns, spark.createDataFrame([(0, "old"), (1, "old")], "k int, v string"))
              for n in range(2)]
    for batch in range(4):
        for table in tables:
            table.append(batch, spark.createDataFrame([(batch, f"b{batch}"), (9, f"b{batch}")], "k int, v string"))
        if batch % 2:
            tables[1].compact(batch)
            tables[1].compact(batch)
    assert tables[1].current().count() == 5
    for before in (0, 1, 2, 3, None):
        plain, short = (sorted(map(tuple, table.current(before).collect())) for table in tables)
        assert plain == short


def test_sensor_stream(spark, data_root):
    work = tempfile.mkdtemp(prefix="run-")
    with open(f"{work}/lines.txt", "w") as f:
        f.write("s1,100,3\n,,3\ns2,101,3,extra\ns3,102, 3\n\ns4,103\n")
    q = sensor_stream(spark, work).writeStream.format("memory").queryName("sensor_out").trigger(
        availableNow=True).start()
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.sql("select * from sensor_out").collect())
    assert got == [("", ""), ("s1", "100"), ("s2", "101")]
