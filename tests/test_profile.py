"""The field profile on made-up payloads, and against the decoders on stored ones."""

import datetime as dt
import json
import os

import pyarrow as pa

from quaytrace.plans import decoding, profile
from quaytrace.sources.tables import ENVELOPE_SCHEMA


def test_paths_and_kinds(spark):
    payloads = ['{"a": {"b": [1, "é🚢", null, {"c": true}]}, "a b": ""}', '{"a": "text", "a": 5}', '[{"x": 1e999}, [2]]', '{"n": NaN}', '{"cut": ', '7',
                '{"big": ' + "9" * 5000 + "}"]
    rows = [(f"m{i}", "T", "message_data", "u", "d", p, dt.datetime(2026, 3, 1)) for i, p in enumerate(payloads)]
    rows += [rows[0], ("m1", "T", "message_data", "u", "d", '{"later": 1}', dt.datetime(2026, 3, 2)),
             ("m9", "ogg_data", "db_data", "u", "TABLE", '{"a": null}', dt.datetime(2026, 3, 2))]
    got = {(r.message_type, r.path): tuple(r)[2:] for r in profile.field_profile(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()}
    # messages, nulls, strings, numbers, booleans, objects, arrays, longest string
    assert got == {
        ("T", "a"): (2, 0, 1, 0, 0, 1, 0, 4), ("T", "a.b"): (1, 0, 0, 0, 0, 0, 1, None), ("T", "a.b[]"): (1, 1, 1, 1, 0, 1, 0, 2),
        ("T", "a.b[].c"): (1, 0, 0, 0, 1, 0, 0, None), ("T", "a b"): (1, 0, 1, 0, 0, 0, 0, 0), ("T", "[]"): (1, 0, 0, 0, 0, 1, 1, None),
        ("T", "[].x"): (1, 0, 0, 1, 0, 0, 0, None), ("T", "[][]"): (1, 0, 0, 1, 0, 0, 0, None), ("T", "big"): (1, 0, 0, 1, 0, 0, 0, None),
        ("TABLE", "a"): (1, 1, 0, 0, 0, 0, 0, None)}


def _profiled(*payloads, kind="T"):
    batch = pa.RecordBatch.from_pydict({"message_type": pa.array([kind] * len(payloads), pa.string()), "parseData": payloads})
    return {r["path"]: r for r in pa.Table.from_batches(profile._counted(iter([batch]))).to_pylist()}


def test_different_ways_to_one_path():
    got = _profiled('{"a": {"b": 1}, "a.b": "x", "[]": 2}', '[{"": {"a": "long", "": []}}, 3]', '{"a": 5, "": null}', '{"\\ud800": 1, "é": 2}', "", kind=None)
    kinds = {path: tuple(r[c] for c in [*profile.COUNTS, "max_length"]) for path, r in got.items()}
    assert kinds == {
        "a": (2, 0, 0, 1, 0, 1, 0, None), "a.b": (1, 0, 1, 1, 0, 0, 0, 1), "[]": (2, 0, 0, 2, 0, 1, 0, None), "[].": (1, 0, 0, 0, 0, 1, 0, None),
        "[]..a": (1, 0, 1, 0, 0, 0, 0, 4), "[]..": (1, 0, 0, 0, 0, 0, 1, None), "": (1, 1, 0, 0, 0, 0, 0, None), "?": (1, 0, 0, 1, 0, 0, 0, None),
        "é": (1, 0, 0, 1, 0, 0, 0, None)}
    assert {r["message_type"] for r in got.values()} == {None} and _profiled("{}", "[]", "null") == {}


def test_each_path_is_named_once(monkeypatch):
    named, below = [], profile._below
    monkeypatch.setattr(profile, "_below", lambda *given: named.append(1) or below(*given))
    got = _profiled(*[json.dumps({"a": [{"b": i}, {"b": str(i)}]}) for i in range(100)])
    assert got["a[].b"]["numbers"] == got["a[].b"]["strings"] == 100 and len(named) == len(got) == 3


def test_profile_agrees_with_decoded_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = {r.path: r for r in profile.payload_field_profile(spark, base).where("message_type = 'COARRI'").collect()}
    containers = decoding.decode_coarri(spark, base).select("msgId", "doc_pos", "ctnr_pos").distinct().count()
    assert found["[].ContainerInformation[]"].objects == containers > 0
