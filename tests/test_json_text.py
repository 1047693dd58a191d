"""Payload texts as they arrive: strictness, and numbers kept as written. All payloads are made up."""

from quaytrace.functions.jsonshape import json_kind
from quaytrace.operators.decode import parse_change_row


def test_numbers_keep_their_text(spark):
    text = r'{"A":1.50, "B": 1E3,"C":-0.1234567890123456789012,"D":":5,","E":"x\" 7","F":null,"G":"1.0","H":12}'
    row = parse_change_row(spark.createDataFrame([(text,)], "parseData string")).first()["m"]
    assert row == {"A": "1.50", "B": "1E3", "C": "-0.1234567890123456789012", "D": ":5,", "E": 'x" 7', "F": None,
                   "G": "1.0", "H": "12"}


def test_bad_rows_are_dropped(spark):
    bad = [('{"A":01}',), ("{'A':1}",), ('{"A":1.2.3}',), ('{"A":"x\ty"}',), ('{"A":1',), ('{"A":1} {"A":2}',)]
    assert parse_change_row(spark.createDataFrame(bad, "parseData string")).count() == 0


def test_kind_of_strict_json_only(spark):
    texts = ['{"a":{"b":[1]}}', '[{"a":1},2]', "{'a':1}", '{"a":"x\ty"}', '["x\ty"]', '{"a":1,"a":2}', "{}", "[]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, c string").select("n", json_kind("c").alias("k")).collect()
    assert [r["k"] for r in sorted(rows)] == ["object", "array", None, None, None, "object", "object", "array"]


def test_a_payload_is_one_document(spark):
    texts = ['{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] [{"a":2}', '[1] [2]', '{"a":NaN}', "1 2", ' {"a":"}{"} \n', "[[1],[2]]", "7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, c string").select("n", json_kind("c").alias("k")).collect()
    assert [r["k"] for r in sorted(rows)] == [None] * 6 + ["object", "array", "scalar"]
