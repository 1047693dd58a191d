"""Repair of rows that were stored without a vessel id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.functions import clean_text
from quaytrace.functions.ids import MISSING
from quaytrace.operators.dimensions import with_vessel_by_name
from quaytrace.operators.relation import imo_by_name_and_voyage
from quaytrace.sources.tables import Tables

# Per table: what names a row beside the vessel, and the column with its time.
REPAIRED = {
    "bill_status": (["VOYAGE", "BL_NO", "BIZ_STAGE_NO", "BIZ_STATUS_CODE"], "BIZ_TIME"),
    "cargo_relation": (["VOYAGE", "BL_NO", "CTNR_NO"], "RSP_CREATE_TIME"),
    "container_status": (["VOYAGE", "CTNR_NO", "BIZ_STAGE_NO", "BIZ_STATUS_CODE"], "BIZ_TIME"),
}
KEY_COLUMNS = ["VOYAGE", "BL_NO", "CTNR_NO", "BIZ_STAGE_NO", "BIZ_STATUS_CODE"]


def orphans(t: Tables, name: str) -> DataFrame:
    """The rows of a table without a vessel id, with their ``new_imo``, how it was found, and their ``outcome``.

    The vessel comes from live relation rows of the same vessel name and voyage, else from the vessel dimension
    by name. An orphan is ``kept`` if no vessel is found, ``moved`` if the vessel has no such row yet, ``replaced`` if it
    takes the place of an older or untimed one, and ``dropped`` otherwise.
    """
    key, time = REPAIRED[name]
    table = getattr(t, name)
    known = F.nullif(F.nullif(clean_text("VSL_NAME"), F.lit("")), F.lit(MISSING))
    rows = table.where(F.col("VSL_IMO_NO") == MISSING).withColumn("_name", known)
    answers = imo_by_name_and_voyage(t.cargo_relation, known_only=True).select(
        F.col("vsl_name").alias("_name"), F.col("voyage").alias("VOYAGE"), F.col("vsl_imo_no").alias("_by_relation"))
    rows = with_vessel_by_name(rows.join(answers, ["_name", "VOYAGE"], "left"), t.dims, "_name")
    rows = rows.withColumn("new_imo", F.coalesce("_by_relation", "_dim_imo", F.lit(MISSING))).withColumn(
        "found_by", F.when(F.col("_by_relation").isNotNull(), "relation").when(F.col("_dim_imo").isNotNull(), "dimension").otherwise("none"))
    places = table.where(F.col("VSL_IMO_NO") != MISSING).select(F.col("VSL_IMO_NO").alias("new_imo"), *key, F.col(time).alias("_there"),
                                                               F.lit(True).alias("_taken"))
    newer = F.col(time).isNotNull() & (F.col("_there").isNull() | (F.col(time) > F.col("_there")))
    outcome = F.when(F.col("found_by") == "none", "kept").when(F.col("_taken").isNull(), "moved").when(newer, "replaced").otherwise("dropped")
    return rows.join(places, ["new_imo", *key], "left").select(*table.columns, "new_imo", "found_by", outcome.alias("outcome"))


def repaired(t: Tables, name: str) -> DataFrame:
    """A whole table with its orphans moved, replaced or dropped."""
    key, _ = REPAIRED[name]
    table, found = getattr(t, name), orphans(t, name)
    replaced = found.where("outcome = 'replaced'").select(F.col("new_imo").alias("VSL_IMO_NO"), *key)
    rest = table.where(F.col("VSL_IMO_NO") != MISSING).join(replaced, ["VSL_IMO_NO", *key], "left_anti").select(*table.columns)
    return rest.unionByName(found.where("outcome != 'dropped'").withColumn("VSL_IMO_NO", F.col("new_imo")).select(*table.columns))


def vessel_id_repair(spark: SparkSession, base: str) -> DataFrame:
    """What becomes of every bill, container and relation row that was stored without a vessel id."""
    t = Tables(spark, base)

    def report(name):
        key, _ = REPAIRED[name]
        shown = [F.col(c) if c in key else F.lit(MISSING).alias(c) for c in KEY_COLUMNS]
        return orphans(t, name).select(F.lit(name).alias("table_name"), *shown, "new_imo", "found_by", "outcome")

    return reduce(DataFrame.unionByName, map(report, REPAIRED))
