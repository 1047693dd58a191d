"""IMO numbers recovered from the relation, and bill numbers of change-feed rows, on made-up rows."""

import datetime as dt
import json

from quaytrace.operators.relation import imo_by_name_and_voyage, with_imo_from_relation
from quaytrace.operators.merge import with_stored_trace
from quaytrace.streaming.tables import StatusTable

DAY = dt.datetime(2026, 2, 1)


def _relation(spark):
    rows = [("9111111", DAY, 0), ("N/A", DAY + dt.timedelta(days=1), 0), ("9222222", DAY + dt.timedelta(days=2), 1)]
    return spark.createDataFrame(
        [("Vela ", "001E", imo, imo, "VELA", at, deleted) for imo, at, deleted in rows],
        "VSL_NAME string, VOYAGE string, VSL_IMO_NO string, ACCURATE_IMONO string, ACCURATE_VSLNAME string,"
        " LASTUPDATEDDT timestamp_ntz, ISDELETED int")


def test_newest_live_row_answers_even_without_a_number(spark):
    calls = spark.createDataFrame([("VELA", "001E")], "VSL_NAME string, VOYAGE string")
    assert with_imo_from_relation(calls, _relation(spark)).first()["VSL_IMO_NO"] == "N/A"
    assert imo_by_name_and_voyage(_relation(spark), known_only=True).first()["vsl_imo_no"] == "9111111"


def test_batches_of_a_status_table_on_a_uri(spark, tmp_path):
    columns = "BL_NO string, BIZ_STAGE_NO string, BIZ_STATUS_CODE string, BIZ_TIME timestamp_ntz"
    names = [c.split()[0] for c in columns.split(", ")]

    def rows(bill, days):
        return spark.createDataFrame([(bill, "C8.5", "1", DAY + dt.timedelta(days=days))], columns)

    def days(**cut):
        return {(r["BL_NO"], r["BIZ_TIME"].day) for r in table.current(**cut).collect()}

    table = StatusTable(spark, f"file://{tmp_path}/bills", ["BL_NO", "BIZ_STAGE_NO"], names, rows("a", 0))
    for step, new in enumerate((rows("a", 1), rows("b", 1))):
        table.append(0, with_stored_trace(new), step)
    table.append(1, with_stored_trace(rows("a", 2)))
    assert days() == {("a", 3), ("b", 2)}
    # A batch that runs again sees neither what it wrote itself nor what came later.
    assert days(before_batch=1) == {("a", 2), ("b", 2)} and days(before_batch=0) == {("a", 1)}
    assert days(before_batch=0, before_step=1) == {("a", 2)}
