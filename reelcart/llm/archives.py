"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a version block that says which fields its header
lines have. Each record is such a line, whose last field is the length of the
content behind it. ARC has no record identifiers, types or digests; they are
derived from the place and the content of a record, so a repeated run writes
the same archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.tables import stored

#: Number of fields of a header line in each version of ARC: address, IP address, date and type come first, the length last.
ARC_FIELDS = {b"1": 5, b"2": 10}
#: Records are handed to Spark in batches of about this many bytes.
BATCH_BYTES = 8 << 20
#: Shorter payloads are stored again each time.
REVISIT_BYTES = 1000

_CAPTURE = re.compile(rb"\d{14}|\d{12}")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """One record of an archive; ``kind`` is its WARC type."""

    offset: int
    kind: str
    url: str | None
    ip: str | None
    date: str | None
    mime: str | None
    truncated: bool
    http_head: bytes
    payload: bytes


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP status line and headers, blank line included, and what follows them."""
    end = _HEAD_END.search(content) if content.startswith(b"HTTP/") else None
    return (content[: end.end()], content[end.end():]) if end else (b"", content)


def _fields(line: bytes, count: int) -> list[bytes] | None:
    """The fields of a header line, or None if it is none; only the address may hold spaces."""
    fields = line.rstrip(b"\r\n").rsplit(b" ", count - 1)
    return fields if len(fields) == count and _CAPTURE.fullmatch(fields[2]) and fields[-1].isdigit() else None


def read_arc(stream: BinaryIO) -> Iterator[Capture]:
    """The records of an ARC file of version 1 or 2.

    The version block becomes a ``warcinfo`` record. Bytes where a header line
    should be, up to the next one, become a ``metadata`` record. Content that
    ends before its declared length is marked as truncated.
    """
    count, offset, lost = ARC_FIELDS[b"1"], 0, []
    for line in iter(stream.readline, b""):
        start, offset = offset, offset + len(line)
        if line.startswith(b"filedesc:"):
            count = len(line.split())
        fields = _fields(line, count)
        if not fields:
            if lost or line.strip():
                lost.append((start, line))
            continue
        if lost:
            yield Capture(lost[0][0], "metadata", None, None, None, None, False, b"", b"".join([x for _, x in lost]))
            lost = []
        length = int(fields[-1])
        content = stream.read(length)
        offset += len(content)
        url, ip, date, mime = (f.decode("utf-8", "replace") for f in fields[:4])
        if line.startswith(b"filedesc:"):
            count = ARC_FIELDS.get(content.split(b" ", 1)[0], count)
            kind, head, payload = "warcinfo", b"", content
        else:
            head, payload = split_http(content)
            kind = "response" if head else "resource"
        yield Capture(start, kind, url, ip, date.ljust(14, "0"), mime, len(content) < length, head, payload)
    if lost:
        yield Capture(lost[0][0], "metadata", None, None, None, None, False, b"", b"".join([x for _, x in lost]))


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each WARC record."""
    for line in iter(stream.readline, b""):
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
            continue
        headers = {}
        for line in iter(stream.readline, b""):
            if not line.strip():
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _parsed(spark: SparkSession, path: str, parse: Callable[[str, BinaryIO], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``parse`` makes from each archive below ``path``, compressed or not.

    A task holds the compressed files of one partition, and one record at a time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
    types = spark.createDataFrame([], schema).toArrow().schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                raw = io.BytesIO(content.as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b" else raw
                for row in parse(file.as_py(), stream):
                    rows.append(row)
                    size += sum([len(v) for v in row if isinstance(v, bytes)])
                    if size > BATCH_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], types.names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], types.names)

    return files.mapInArrow(read, schema)


def arc_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ARC files below ``path``, each with an identifier and the SHA-1 of its payload."""
    def parse(file: str, stream: BinaryIO) -> Iterator[tuple]:
        for c in read_arc(stream):
            name = hashlib.sha1(f"{file} {c.offset}".encode()).hexdigest()
            record_id = f"urn:uuid:{name[:8]}-{name[8:12]}-5{name[13:16]}-a{name[17:20]}-{name[20:32]}"
            digest = "sha1:" + base64.b32encode(hashlib.sha1(c.payload).digest()).decode()
            yield (record_id, c.kind, c.url, c.ip, c.date, c.mime, c.truncated, c.http_head, digest, len(c.payload),
                   c.payload if payloads else b"")

    return _parsed(spark, path, parse, "record_id string, kind string, url string, ip string, date string, mime string, "
                                       "truncated boolean, http_head binary, digest string, n_bytes bigint, payload binary")


def _warc_text(captures: DataFrame) -> DataFrame:
    """Each capture as a WARC record, up to the line end that the writer adds."""
    date = lambda c: F.regexp_replace(c, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    revisit = F.col("kind") == "revisit"
    block = F.concat("http_head", "payload")
    mime = F.when(F.octet_length("http_head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))
    headers = {
        "WARC-Type": F.col("kind"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": date(F.coalesce("date", F.lit("19700101000000"))),
        "WARC-Target-URI": F.when(F.col("kind") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when(~F.col("ip").isin("", "-", "0.0.0.0"), F.col("ip")),
        "WARC-Truncated": F.when(F.col("truncated"), F.lit("unspecified")),
        "WARC-Payload-Digest": F.when(F.col("kind").isin("response", "revisit", "resource"), F.col("digest")),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Refers-To": F.concat(F.lit("<"), "response.record_id", F.lit(">")),
        "WARC-Refers-To-Target-URI": F.col("response.url"),
        "WARC-Refers-To-Date": date(F.col("response.date")),
        "Content-Type": F.coalesce(mime, F.lit("application/octet-stream")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(name + ": "), value) for name, value in headers.items()]  # NULL without a value, and then left out
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return captures.select(F.concat(F.encode(head, "UTF-8"), block, F.lit(b"\r\n")).cast("string").alias("value"))


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, prefer: Column, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write every record of the ARC files below ``arc_path`` to compressed WARC files in the new folder ``warc_path``.

    Of HTTP responses with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest ``prefer``
    (an expression over url, date, ip, mime and http_head) is stored whole. The others become revisit records, which
    have their own HTTP headers and point to it. NULL comes before any value, and ties go to the larger identifier.

    Equal payloads are found by their SHA-1. Only records without payloads are shuffled, unless there are so many
    revisits that Spark cannot send their identifiers to all tasks. Archives may have up to 2 GB. An empty folder gives
    an empty folder; a file without a version block is read as version 1.
    """
    heads = stored(arc_captures(spark, arc_path, payloads=False), "capture-heads")
    candidates = heads.where(F.col("n_bytes") >= revisit_bytes).where("kind = 'response'")
    order = F.struct(prefer, F.col("record_id"))
    wholes = stored(candidates.groupBy("digest").agg(
        F.max_by(F.struct("record_id", "url", "date"), order).alias("response"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "repeated-payloads")
    revisits = stored(candidates.join(wholes, "digest").where("record_id != response.record_id"), "revisits")
    responses = arc_captures(spark, arc_path).join(revisits.select("record_id"), "record_id", "left_anti")
    records = responses.unionByName(revisits.withColumn("kind", F.lit("revisit")), allowMissingColumns=True)
    _warc_text(records).write.option("lineSep", "\r\n").option("compression", "gzip").text(warc_path)


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``, without their payloads.

    Returns ``record_id, record_type, url, date, refers_to, http_head, payload_bytes`` (NULL for revisits, which have
    none) and ``payload_digest`` (hexadecimal SHA-1). Payloads that do not have the digest of their record are an error.
    """
    def parse(file: str, stream: BinaryIO) -> Iterator[tuple]:
        for headers, block in read_warc(stream):
            head, payload = split_http(block)
            declared = headers.get("warc-payload-digest")
            digest = base64.b32decode(declared.removeprefix("sha1:")) if declared else None
            revisit = headers["warc-type"] == "revisit"
            if declared and not revisit and hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"{headers['warc-record-id']} in {file} does not have the payload of its digest")
            yield (headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-target-uri"), headers["warc-date"],
                   headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
                   head.decode("utf-8", "replace"), None if revisit else len(payload), digest.hex() if digest else None)

    return _parsed(spark, path, parse, "record_id string, record_type string, url string, date string, refers_to string, "
                                       "http_head string, payload_bytes bigint, payload_digest string")


def resolved_responses(records: DataFrame, key: Column) -> DataFrame:
    """All HTTP captures with ``key``, and for revisits the length and the key of the response they refer to."""
    records = stored(records.where("record_type IN ('response', 'revisit')").withColumn("key", key), "web-captures")
    wholes = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("whole_key"), F.col("payload_bytes").alias("whole_bytes"))
    return records.join(wholes, "refers_to", "left").select(
        "key", "url", F.coalesce("payload_bytes", "whole_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("whole_key").alias("refers_to"))
