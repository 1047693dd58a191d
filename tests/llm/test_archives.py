"""Web archives against plain loops; all pages are made up here."""

import base64
import hashlib

from quaytrace.llm import warc

# Pages that hold a record's first line, or end like a record, are made to confuse a reader.
HTML = ["", None, "a\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\nx", "WARC/1.1\r\n" * 5, "q\r\n", "q\r\n\r\n", "é" * 9, "word " * 40_000]
PAGE = "page_id long, url string, html string, row_file string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "own") for i, u, h in rows], PAGE)


def _captured(spark, pages, **options):
    folder = warc.new_folder(spark)
    warc.write_archives(pages, folder, **options)
    return warc.captures(warc.read_archives(spark, folder)).collect()


def test_pages_come_back_whole(spark):
    rows = [(None if i == 7 else i % 20, None if i % 3 else f"http://example.org/{i} b\r\nX: 1", h) for i, h in enumerate(HTML * 3)]
    got = _captured(spark, _pages(spark, rows))
    first = {r.capture_id: r.response for r in got if r.response.record_type == "response"}
    assert len(got) == len(rows) and sorted(bytes(r.content) for r in first.values()) == sorted({(h or "").encode() for h in HTML})
    assert all(len(r.requests) == 1 and len(r.metadata) == 1 for r in got)
    want = sorted((len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for p in ((h or "").encode() for _, _, h in rows))
    assert sorted((r.response.payload_bytes, r.response.payload_digest) for r in got) == want
    for row in got:
        if row.response.record_type == "revisit":
            assert first[row.response.refers_to].payload_digest == row.response.payload_digest
    assert {r.response.target_uri for r in got if r.response.target_uri} == {
        f"http://example.org/{i}%20b%20X:%201" for i in range(0, len(rows), 3)}


def test_smallest_page_is_the_response(spark):
    rows = [(5, None, "same page"), (3, None, "same page"), (9, None, "same page"), (1, None, "no"), (2, None, "no")]
    pages = _pages(spark, rows)
    again = warc.revisits(pages.withColumn("key", pages.page_id), ["key"], least_bytes=4).collect()
    assert sorted((r.key, r.first_id) for r in again) == [(5, 3), (9, 3)]
    kinds = [r.response.record_type for r in _captured(spark, pages, least_bytes=4)]
    assert sorted(kinds) == ["response"] * 3 + ["revisit"] * 2


def test_no_pages(spark):
    assert _captured(spark, _pages(spark, [])) == []
