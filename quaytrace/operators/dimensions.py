"""Dimensions from the key/field/value export and the lookups that use them.

The export holds hash entries such as ``<ns>:DIM_SHIP:IMO_NO=<imo>`` with
fields ``IMO_NO`` and ``VSL_NAME_EN``. They are turned into small typed
tables, one row per lookup key, so that every lookup is a plain left join
that cannot multiply rows. The tables are of fixed size (one row per known
vessel, stage and code); Spark broadcasts them on its own size estimate and
falls back to a shuffle join should one ever grow past the threshold.
A miss, and an empty value, give ``'N/A'``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaytrace.functions.ids import MISSING


@dataclass(frozen=True)
class Dimensions:
    """Typed dimension tables.

    ``ship``: lookup_by ('IMO_NO' or 'VSL_NAME_EN'), lookup_value, imo_no, vsl_name_en.
    ``stage_by_no_code``: stage_no, stage_code_uc, stage_name.
    ``stage_by_no``: stage_no, stage_code, stage_name.
    ``codes``: dictionary, type_code, type_name.
    """

    ship: DataFrame
    stage_by_no_code: DataFrame
    stage_by_no: DataFrame
    codes: DataFrame

    def ship_by(self, lookup_by: str) -> DataFrame:
        return self.ship.where(F.col("lookup_by") == lookup_by).drop("lookup_by")


def _value(field_name: str) -> Column:
    """Non-empty ``res`` of one field, for use inside an aggregation."""
    return F.max(F.when((F.col("hashkey") == field_name) & (F.col("res") != ""), F.col("res")))


def load_ship_dimension(dim_entries: DataFrame) -> DataFrame:
    """One row per vessel lookup key, by IMO number or by English name."""
    ship = dim_entries.where(F.col("key").contains("DIM_SHIP:")).select(
        F.regexp_extract("key", r"DIM_SHIP:(IMO_NO|VSL_NAME_EN)=", 1).alias("lookup_by"),
        F.regexp_extract("key", r"DIM_SHIP:(?:IMO_NO|VSL_NAME_EN)=(.*)$", 1).alias("lookup_value"),
        "hashkey",
        "res",
    )
    return (
        ship.where((F.col("lookup_by") != "") & (F.col("lookup_value") != ""))
        .groupBy("lookup_by", "lookup_value")
        .agg(_value("IMO_NO").alias("imo_no"), _value("VSL_NAME_EN").alias("vsl_name_en"))
    )


def load_dimensions(dim_entries: DataFrame) -> Dimensions:
    """Build all typed dimensions from the raw export."""
    stage = dim_entries.where(F.col("key").contains("DIM_BIZ_STAGE:SUB_STAGE_NO="))
    with_code = stage.where(F.col("key").contains("&SUB_STAGE_CODE=")).select(
        F.regexp_extract("key", r"SUB_STAGE_NO=([^&]*)&", 1).alias("stage_no"),
        F.upper(F.regexp_extract("key", r"&SUB_STAGE_CODE=(.*)$", 1)).alias("stage_code_uc"),
        "hashkey",
        "res",
    )
    stage_by_no_code = with_code.groupBy("stage_no", "stage_code_uc").agg(
        _value("SUB_STAGE_NAME").alias("stage_name")
    )
    by_no = stage.where(~F.col("key").contains("&")).select(
        F.regexp_extract("key", r"SUB_STAGE_NO=(.*)$", 1).alias("stage_no"), "hashkey", "res"
    )
    stage_by_no = by_no.groupBy("stage_no").agg(
        _value("SUB_STAGE_CODE").alias("stage_code"), _value("SUB_STAGE_NAME").alias("stage_name")
    )
    codes = (
        dim_entries.where(F.col("key").contains("DIM_COMMON_MINI:COMMON_CODE="))
        .select(
            F.regexp_extract("key", r"COMMON_CODE=([^&]*)&", 1).alias("dictionary"),
            F.regexp_extract("key", r"&TYPE_CODE=(.*)$", 1).alias("type_code"),
            "hashkey",
            "res",
        )
        .groupBy("dictionary", "type_code")
        .agg(_value("TYPE_NAME").alias("type_name"))
    )
    return Dimensions(load_ship_dimension(dim_entries), stage_by_no_code, stage_by_no, codes)


def _or_missing(c: Column) -> Column:
    return F.coalesce(c, F.lit(MISSING))


def with_vessel_by_imo(df: DataFrame, dims: Dimensions, imo: str = "VSL_IMO_NO",
                       name_fallback: str | None = None) -> DataFrame:
    """Add ``ACCURATE_IMONO`` and ``ACCURATE_VSLNAME``.

    Looked up by IMO number; with ``name_fallback`` each attribute missing
    from the IMO entry is then taken from the entry of that (cleaned) name.
    """
    by_imo = dims.ship_by("IMO_NO").select(
        F.col("lookup_value").alias("_imo_key"), F.col("imo_no").alias("_i_imo"),
        F.col("vsl_name_en").alias("_i_name"),
    )
    out = df.join(by_imo, F.col(imo) == F.col("_imo_key"), "left")
    if name_fallback is None:
        return out.withColumn("ACCURATE_IMONO", _or_missing(F.col("_i_imo"))).withColumn(
            "ACCURATE_VSLNAME", _or_missing(F.col("_i_name"))
        ).drop("_imo_key", "_i_imo", "_i_name")
    by_name = dims.ship_by("VSL_NAME_EN").select(
        F.col("lookup_value").alias("_name_key"), F.col("imo_no").alias("_n_imo"),
        F.col("vsl_name_en").alias("_n_name"),
    )
    out = out.join(by_name, F.col(name_fallback) == F.col("_name_key"), "left")
    return (
        out.withColumn("ACCURATE_IMONO", _or_missing(F.coalesce("_i_imo", "_n_imo")))
        .withColumn("ACCURATE_VSLNAME", _or_missing(F.coalesce("_i_name", "_n_name")))
        .drop("_imo_key", "_i_imo", "_i_name", "_name_key", "_n_imo", "_n_name")
    )


def with_vessel_by_name(df: DataFrame, dims: Dimensions, name: str = "VSL_NAME") -> DataFrame:
    """Add ``_dim_imo`` and ``_dim_name`` (null on a miss) looked up by vessel name."""
    by_name = dims.ship_by("VSL_NAME_EN").select(
        F.col("lookup_value").alias("_name_key"), F.col("imo_no").alias("_dim_imo"),
        F.col("vsl_name_en").alias("_dim_name"),
    )
    return df.join(by_name, F.col(name) == F.col("_name_key"), "left").drop("_name_key")


def with_stage_name(df: DataFrame, dims: Dimensions) -> DataFrame:
    """Add ``BIZ_STAGE_NAME`` by stage number and code, the code compared in any case."""
    stage = dims.stage_by_no_code.select(
        F.col("stage_no").alias("_s_no"), F.col("stage_code_uc").alias("_s_code"),
        F.col("stage_name").alias("_s_name"),
    )
    cond = (F.col("BIZ_STAGE_NO") == F.col("_s_no")) & (F.upper(F.col("BIZ_STAGE_CODE")) == F.col("_s_code"))
    return (
        df.join(stage, cond, "left")
        .withColumn("BIZ_STAGE_NAME", _or_missing(F.col("_s_name")))
        .drop("_s_no", "_s_code", "_s_name")
    )


def stage_name_of(dims: Dimensions, stage_no: str, stage_code: str) -> Column:
    """Name of a constant stage as a scalar subquery (``'N/A'`` on a miss).

    For a job whose stage is a constant, a lookup join would have its keys
    folded into a filter and turn into a nested-loop join; a one-row scalar
    subquery needs no join at all.
    """
    hit = dims.stage_by_no_code.where(
        (F.col("stage_no") == stage_no) & (F.col("stage_code_uc") == stage_code.upper()))
    return hit.select(F.coalesce(F.max("stage_name"), F.lit(MISSING))).scalar()


def status_name_of(dims: Dimensions, dictionary: str, code: str) -> Column:
    """Name of a constant status code in a dictionary, as a scalar subquery (``'N/A'`` on a miss)."""
    hit = dims.codes.where((F.col("dictionary") == dictionary) & (F.col("type_code") == code))
    return hit.select(F.coalesce(F.max("type_name"), F.lit(MISSING))).scalar()


def with_stage_by_number(df: DataFrame, dims: Dimensions) -> DataFrame:
    """Add ``BIZ_STAGE_CODE`` and ``BIZ_STAGE_NAME`` by stage number alone."""
    stage = dims.stage_by_no.select(
        F.col("stage_no").alias("_s_no"), F.col("stage_code").alias("_s_code"),
        F.col("stage_name").alias("_s_name"),
    )
    return (
        df.join(stage, F.col("BIZ_STAGE_NO") == F.col("_s_no"), "left")
        .withColumn("BIZ_STAGE_CODE", _or_missing(F.col("_s_code")))
        .withColumn("BIZ_STAGE_NAME", _or_missing(F.col("_s_name")))
        .drop("_s_no", "_s_code", "_s_name")
    )


def with_status_name(df: DataFrame, dims: Dimensions, dictionary: str | Column,
                     code: str = "BIZ_STATUS_CODE") -> DataFrame:
    """Add ``BIZ_STATUS``: the name of the status code in a code dictionary.

    ``dictionary`` is a dictionary name or a column naming it per row.
    """
    dict_col = F.lit(dictionary) if isinstance(dictionary, str) else dictionary
    codes = dims.codes.select(
        F.col("dictionary").alias("_c_dict"), F.col("type_code").alias("_c_code"),
        F.col("type_name").alias("_c_name"),
    )
    cond = (dict_col == F.col("_c_dict")) & (F.col(code) == F.col("_c_code"))
    return (
        df.join(codes, cond, "left")
        .withColumn("BIZ_STATUS", _or_missing(F.col("_c_name")))
        .drop("_c_dict", "_c_code", "_c_name")
    )


def vessel_dimension(dim_entries: DataFrame) -> DataFrame:
    """The vessel dimension as a table: lookup_by, lookup_value, imo_no, vsl_name_en."""
    return load_ship_dimension(dim_entries).select("lookup_by", "lookup_value", "imo_no", "vsl_name_en")
