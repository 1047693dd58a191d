"""Decoding of message payloads into typed rows.

Each payload family has one declared schema (a DDL string) listing only the fields the jobs
use, so ``from_json`` parses each envelope once and prunes everything else.
Object payloads carry a ``_corrupt_record`` field: a payload that does not
parse fills it and is routed to the reject output instead of producing rows.
Array payloads (terminal messages) accept a lone object as a one-element
array, and a payload that does not parse decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaytrace.functions.jsonshape import STRICT, looks_like_json_container, quoted_numbers

CORRUPT = "_corrupt_record"

_ID = "struct<ID: string>"
_VERDICT = "struct<Code: string, Text: string>"
_HEAD = (
    "struct<MessageID: string, MessageType: string, FunctionCode: string, SendTime: string, "
    "SenderID: string, ReceiverID: string, Version: string>"
)
_EXTRA = "struct<sender: string, receiver: string>"
_VESSEL = "struct<ID: string, Name: string, JourneyID: string, CompletedDateTime: string>"

# MT9999 receipt: the answered message, a verdict per bill and per container.
RECEIPT_SCHEMA = (
    f"struct<Head: {_HEAD}, ExtraInfo: {_EXTRA}, Response: struct<"
    f"BorderTransportMeans: {_VESSEL}, ResponseType: {_VERDICT}, "
    f"Consignment: array<struct<TransportContractDocument: {_ID}, AssociatedTransportDocument: {_ID}, "
    f"ResponseType: {_VERDICT}>>, "
    f"TransportEquipment: array<struct<EquipmentIdentification: {_ID}, ResponseType: {_VERDICT}>>>, "
    f"{CORRUPT}: string>"
)

# Customs declarations (MT1101, MT2101, MT3101, MT3102, MT5101, MT5102) share one
# envelope; the union of their bodies is declared once. Manifests nest containers
# under consignments; arrival reports list them as siblings.
DECLARATION_SCHEMA = (
    f"struct<Head: {_HEAD}, ExtraInfo: {_EXTRA}, Declaration: struct<"
    f"BorderTransportMeans: {_VESSEL}, UnloadingLocation: struct<ArrivalDate: string>, "
    f"Consignment: array<struct<TransportContractDocument: {_ID}, AssociatedTransportDocument: {_ID}, "
    f"TransportEquipment: array<struct<EquipmentIdentification: {_ID}>>>>, "
    f"TransportEquipment: array<struct<EquipmentIdentification: {_ID}>>>, "
    f"{CORRUPT}: string>"
)

# COARRI load/discharge report: documents, containers, bills.
COARRI_SCHEMA = (
    "array<struct<HeadRecord: struct<FileDesp: string>, "
    "VesselVoyageInformation: struct<VslName: string, Voyage: string, IEFlag: string, "
    "DchgStartTime: string, DchgCmplTime: string, LoadStartTime: string, LoadCmplTime: string>, "
    "ContainerInformation: array<struct<CtnrNo: string, ActualLoadDchgTime: string, "
    "BillOfLadingInformation: array<struct<BlNo: string>>>>>>"
)

# COSTCO packing list: HeadRecord is an object holding vessel and containers.
COSTCO_SCHEMA = (
    "array<struct<HeadRecord: struct<FileCreateTime: string, "
    "VesselVoyageInformation: struct<VesselImoNo: string, VesselName: string, Voyage: string>, "
    "ContainerInformation: array<struct<ContainerNo: string, DateOfPacking: string, "
    "BillOfLadingInformation: array<struct<MasterBLNo: string>>>>>>>"
)

# COSTRP gate-in report: HeadRecord is an array.
COSTRP_SCHEMA = (
    "array<struct<HeadRecord: array<struct<FileFunction: string, "
    "VslVoyFields: struct<VesselImoNo: string, VesselName: string, Voyage: string, ImportExportMark: string>, "
    "ContainerInformation: array<struct<ContainerNo: string, InPortInfo: struct<TimeOfPort_In: string>, "
    "BlNo: array<struct<Master_BL_No: string>>>>>>>>"
)

# IFTVGM gross-mass declaration; the container array has two spellings.
_VGM_CTNR = "array<struct<CtnrNo: string, VgmTime: string>>"
IFTVGM_SCHEMA = (
    f"array<struct<HeadRecord: struct<FileCreateTime: string>, "
    f"VesselVoyageInformation: struct<VslName: string, Voyage: string>, "
    f"ContainerDetail1: {_VGM_CTNR}, ContainerDetail: {_VGM_CTNR}>>"
)

# ECL300 lift-off notice.
ECL300_SCHEMA = (
    "struct<DataInfo: struct<DockInfoList: array<struct<DockInfo: struct<SHIP_CODE: string, "
    "SHIP_NAME_EN: string, VOYAGE: string, BL_NO: string, CNTR_NO: string, STATUS_CODE: string, "
    f"OPER_TIME: string>>>>, {CORRUPT}: string>"
)

# Flat change-feed row read as a map; JSON null stays null, numbers keep their text.
CHANGE_ROW_SCHEMA = "map<string,string>"

# Root kind each routed message type must have.
OBJECT_TYPES = ("MT9999", "MT1101", "MT2101", "MT3101", "MT3102", "MT5101", "MT5102", "ECL300")
ARRAY_TYPES = ("COARRI", "COSTCO", "COSTRP", "IFTVGM")


def _parsed_once(env: DataFrame, text: Column | str, schema: str, out: str) -> DataFrame:
    """Rows whose ``text`` parses, with the parsed value as ``out``.

    Spark copies the expression of a computed column into every filter on it, here and in the jobs,
    and would parse each payload once per condition. It does not do so with a column that ``explode`` gives.
    """
    value = F.from_json(text, schema, STRICT)
    return env.select("*", F.explode(F.array(value)).alias(out)).where(F.col(out).isNotNull())


def parse_object(env: DataFrame, schema: str, out: str = "p") -> DataFrame:
    """Parse object payloads; keeps only rows that decoded cleanly."""
    objects = env.where(F.ltrim(F.col("parseData")).startswith("{") & looks_like_json_container("parseData"))
    return _parsed_once(objects, "parseData", schema, out).where(F.col(f"{out}.{CORRUPT}").isNull())


def parse_array(env: DataFrame, schema: str, out: str = "p") -> DataFrame:
    """Parse array payloads (a lone object counts as one element); drops bad payloads."""
    return _parsed_once(env.where(looks_like_json_container("parseData")), "parseData", schema, out)


def parse_change_row(env: DataFrame, out: str = "m") -> DataFrame:
    """Parse flat change-feed objects to ``map<string,string>``; drops bad payloads.

    A repeated key keeps both entries in the map and lookups return the first.
    """
    objects = env.where(F.ltrim(F.col("parseData")).startswith("{") & looks_like_json_container("parseData"))
    return _parsed_once(objects, quoted_numbers("parseData"), CHANGE_ROW_SCHEMA, out)


def field(m: str, name: str) -> Column:
    """Value of a change-feed field (first occurrence), null when absent or JSON null."""
    return F.element_at(F.col(m), F.lit(name))


def has_field(m: str, name: str) -> Column:
    return F.map_contains_key(F.col(m), F.lit(name))

