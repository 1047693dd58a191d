"""Web archives: pages written as WARC records, and captures put together from them."""

from __future__ import annotations

import base64
import datetime
import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.staging import keyed, new_folder, staged
from quaytrace.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
# Ends the fields of a record, and the record itself.
GAP = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, content binary")


def base32(digest: Column) -> Column:
    """A SHA-1 digest in hexadecimal digits as upper-case base 32 (A-Z, 2-7)."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, key: list[str], least_bytes: int = 0) -> DataFrame:
    """The rows of ``pages`` whose payload an earlier row has too: ``key``, and that row's ``first_id`` and ``first_key``.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` comes first (null last, repeated ids by ``key``). Payloads
    that make up more than a thousandth of all rows, of which there are less
    than a thousand, are looked up without gathering their rows.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = staged(pages.where(F.octet_length(payload) >= least_bytes).select(
        *key, "page_id", F.octet_length(payload).alias("size"), F.unhex(F.sha2(payload, 256)).alias("digest")))
    same, place = ["size", "digest"], F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", *key)
    groups = staged(rows.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    frequent = F.broadcast(groups.where(F.col("copies") * 1000 > rows.count()))
    others = rows.join(frequent, same, "left_anti").join(groups, same)
    found = rows.join(frequent, same).unionByName(others).where(place != F.col("first"))
    return found.select(*key, F.col("first.page_id").alias("first_id"), F.struct(*[f"first.{k}" for k in key]).alias("first_key"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, stored: bool = False) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files into ``folder``, a new one.

    Every row becomes three records: the response with the page in UTF-8 (null:
    empty), and the request and metadata that are concurrent to it. Repeated
    payloads (see ``revisits``) are stored once; further ones become revisit
    records that refer to the first. Rows that repeat a ``page_id`` are captures of
    their own. White space and control characters in a URL are escaped, so that
    they end no field; a null URL gives a record without one. ``stored`` says that ``pages``
    reads files as they are (see ``keyed``).
    """
    rows, key = keyed(pages, stored)
    again = revisits(rows, key, least_bytes)
    rows = rows.select(*key, "page_id", "url", F.coalesce("html", F.lit("")).alias("html")).join(again, key, "left")
    revisit = F.col("first_key").isNotNull()
    capture, page = _record_id(*key), F.col("page_id").cast("string")
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(GAP))

    def record(kind, name, media, block, *fields):
        lines = [_field("WARC-Type", kind), _field("WARC-Record-ID", name),
                 _field("WARC-Date", F.lit(date)), _field("WARC-Target-URI", uri), *fields, _field("Content-Type", F.lit(media)),
                 _field("Content-Length", F.octet_length(block).cast("string"))]
        return F.concat(F.lit(VERSION), F.concat_ws("\r\n", *lines), F.lit(GAP), block)

    response = record(
        F.when(revisit, "revisit").otherwise("response"), capture, "application/http; msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "html")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.sha1("html")))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(*[f"first_key.{k}" for k in key]))),
        _field("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))))
    path = F.coalesce(F.nullif(F.regexp_extract(uri, r"^[^:/]*://[^/]*(/.*)$", 1), F.lit("")), F.lit("/"))
    request = record(F.lit("request"), _record_id(*key, F.lit("request")), "application/http; msgtype=request",
                     F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1"), F.lit(GAP)), _field("WARC-Concurrent-To", capture))
    metadata = record(F.lit("metadata"), _record_id(*key, F.lit("metadata")), "application/warc-fields",
                      F.concat_ws("\r\n", _field("page-id", page), _field("first-page-id", F.col("first_id").cast("string")), F.lit("")),
                      _field("WARC-Concurrent-To", capture))
    rows.select(F.concat_ws(GAP, request, response, metadata)).write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def _field(name: str, value: Column) -> Column:
    """A header line, or null for a null value."""
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(*parts: Column | str) -> Column:
    """The same identifier whenever a row is written again after a lost task."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws("/", *[
        (F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])),
        "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def read_archives(spark: SparkSession, folder: str, content: bool = True, version: str = VERSION) -> DataFrame:
    """The records of all gzipped WARC files in ``folder``, one row each.

    ``payload_digest`` (base 32) and ``payload_bytes`` of a response are taken from the
    payload as read; those of a revisit from its header. ``content`` is the payload, or the
    block of another record; null if not asked for.

    Spark reads the text between two version lines as one piece. A file is read by one task from
    start to end, so a page that holds such a line itself is put together
    again by its length. A record cut off at the end of a damaged file is left out.
    """
    pieces = spark.read.option("lineSep", version).text(folder)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(
        partial(_records, content=content, version=version.encode()), RECORD)


def _records(batches, content: bool, version: bytes):
    file, parts, missing = None, None, 0
    for batch in batches:
        found = []
        for path, piece in zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist()):
            if path != file:  # what comes before the first record
                file, parts = path, None
                continue
            if parts is None:
                head, _, block = piece.partition(GAP.encode())
                fields = _fields(head)
                parts, missing = [block], int(fields.get("content-length", 0)) - len(block)
            else:
                parts += [version, piece]
                missing -= len(version) + len(piece)
            if missing <= 0:
                block = b"".join(parts)
                found.append(_record(fields, block[: len(block) + missing], content))
                parts = None
        yield pa.RecordBatch.from_pylist(found, _SCHEMA)


_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                     for name, kind in (f.split() for f in RECORD.split(", "))])


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(fields: dict[str, str], block: bytes, content: bool) -> dict:
    kind = fields.get("warc-type")
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
    if kind in ("response", "revisit"):
        http, _, block = block.partition(GAP.encode())
        if kind == "response":
            digest, size = base64.b32encode(hashlib.sha1(block).digest()).decode(), len(block)
        else:
            length = _fields(http).get("content-length", "")
            size = int(length) if length.isdecimal() else None
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": size, "content": block if content or kind == "metadata" else None}


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture: ``capture_id`` and the nested ``response``, ``requests`` and ``metadata``.

    Requests and metadata name the response or revisit that they are
    concurrent to. A capture without one of the three has null or an empty list there.
    """
    whole = F.struct(*records.columns)
    kind = F.col("record_type")
    return records.where(kind.isin("response", "revisit", "request", "metadata")).groupBy(
        F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(F.when(kind.isin("response", "revisit"), whole), ignorenulls=True).alias("response"),
        F.collect_list(F.when(kind == "request", whole)).alias("requests"),
        F.collect_list(F.when(kind == "metadata", whole)).alias("metadata"))


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """All stored pages archived and read back: size, digest and kind of each capture."""
    folder = new_folder(spark)
    write_archives(read_table(spark, base, "pages"), folder, stored=True)
    found = captures(read_archives(spark, folder, content=False))

    def page(field):
        notes = F.col("metadata")[0]["content"].cast("string")
        return F.nullif(F.regexp_extract(notes, rf"(?m)^{field}: (.*?)\r?$", 1), F.lit("")).cast("long")

    return found.select(page("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                        "response.record_type", page("first-page-id").alias("refers_to"))
