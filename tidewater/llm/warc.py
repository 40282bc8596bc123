"""WARC archives: writing captures as records, and a reader that salvages damaged files.

The writer stores a payload once: later captures of an equal payload become revisit
records that name the first one. Each record is a gzip member of its own, so damage to one
costs no other. Spark's committed text writer writes the members; see ``compress_records``.

The reader takes plain and gzip-compressed archives. Each record must have a version line,
a length that leads to the blank line after it, and a payload that matches its digest. When
a check fails, the reader searches for the next gzip member or version line that starts a
valid record, goes on from there and logs the bytes in between. Inside a gzip member it
searches the inflated bytes. Whole records that came out of a damaged member before the
damage are kept.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, in_pieces

END = "\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
# A new file starts after so many records or compressed bytes, so one file fits into memory.
RECORDS_PER_FILE = 5000
FILE_BYTES = 64 << 20
CHUNK = 1 << 16
GZIP = 31  # zlib's window bits for gzip members
# Digits of base 32 as SQL's conv() writes them, and as archives do.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four digits of base 32."""
    digest = F.sha1(payload)
    return F.translate(F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]), CONV_DIGITS, BASE32_DIGITS)


def one_line(text: Column) -> Column:
    """Header values can't hold line breaks."""
    return F.translate(text.cast("string"), "\r\n", "")


def compress_records(records: DataFrame, file_bytes: int) -> DataFrame:
    """Each ``value`` as a gzip member without its last byte, which is zero, and its ``volume``.

    A text writer needs a line separator, and that byte serves as one. It is the highest of
    the record's size, so after a record of 16 MB or more an empty member provides it. A task
    opens a new volume once the last one holds ``file_bytes``.
    """
    empty = zlib.compress(b"", wbits=GZIP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume, held = 0, 0
        for batch in in_pieces(batches, "value"):
            members, volumes = [], []
            for record in columns(batch, "value")[0].cast(pa.binary()):
                member = zlib.compress(record.as_buffer(), wbits=GZIP)
                members.append((member if member[-1] == 0 else member + empty)[:-1])
                if held >= file_bytes:
                    volume, held = volume + 1, 0
                held += len(members[-1])
                volumes.append(volume)
            yield pa.record_batch([pa.array(members, pa.binary()), pa.array(volumes, pa.int32())], ["value", "volume"])

    return records.mapInArrow(run, "value binary, volume int").select(F.col("value").cast("string"), "volume")


def write_archives(pages: DataFrame, path: str, min_payload: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write (id, url, payload) rows as WARC files under ``path``.

    A null payload is empty. Of payloads of at least ``min_payload`` bytes that are equal,
    the one with the smallest id is stored. A row without an id is stored in full, and rows
    that share an id keep their own payloads. No file holds more than ``file_bytes`` and one
    record.
    """
    rows = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    first = rows.where((F.octet_length("payload") >= min_payload) & F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("origin"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    # Only ids and digests meet here; the payloads stay out of the join of equal pages.
    later = rows.select("id", "digest", F.octet_length("payload").alias("bytes")).join(first, "digest").where((F.col("id") > F.col("origin")) & (F.col("bytes") >= min_payload)).select("id", "digest", "origin").distinct()
    marked = rows.join(later, ["id", "digest"], "left")
    revisit = F.col("origin").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Record-ID: <urn:capture:"), F.col("id").cast("string"), F.lit(">")), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), one_line(F.col("url"))), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:capture:"), F.col("origin").cast("string"), F.lit(">")), F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(END),
    )
    records = marked.withColumn("block", block).select(F.concat(header, "block", F.lit(END)).alias("value"))
    compress_records(records, file_bytes).write.partitionBy("volume").option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


@dataclass
class Record:
    """One record of an archive; ``start`` is where it, or its member, begins in the file."""

    start: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if "application/http" in self.headers.get("content-type", "") else self.block


@dataclass
class Gap:
    """Bytes of a file, from ``start`` to ``end``, that hold no readable record."""

    start: int
    end: int
    reason: str


def read_record(data: bytes, start: int) -> tuple[Record, int]:
    """The plain record at ``start`` and the place after it; ValueError says what is wrong."""
    if data[start : start + len(VERSION)] != VERSION:
        raise ValueError("no version line")
    edge = data.find(b"\r\n\r\n", start)
    if edge < 0:
        raise ValueError("header without end")
    lines = data[start:edge].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = edge + 4
    end = begin + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("length does not lead to the end of the record")
    record = Record(start, headers, data[begin:end])
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1" and headers.get("warc-type") != "revisit" and base64.b32encode(hashlib.sha1(record.payload).digest()).decode() != digest:
        raise ValueError("payload does not match its digest")
    return record, end + 4


def read_member(data: bytes, start: int) -> tuple[list[Record | Gap], int, str]:
    """Records of the gzip member at ``start``, the place after it, and what is wrong with it.

    Inflated bytes without a readable record are a gap that spans the member; its reason
    says which bytes they are. Only the last ones of a damaged member are left to the caller.
    """
    inflate, parts, fed, wrong = zlib.decompressobj(wbits=GZIP), [], start, ""
    try:
        while not inflate.eof and fed < len(data):
            parts.append(inflate.decompress(data[fed : fed + CHUNK]))
            fed = min(fed + CHUNK, len(data))
        wrong = "" if inflate.eof else "member without end"
    except zlib.error as error:
        wrong = f"damaged member: {error}"
    after = fed - len(inflate.unused_data)
    plain, found, at, lost, reason = b"".join(parts), [], 0, None, ""
    while at < len(plain):
        try:
            record, end = read_record(plain, at)
        except ValueError as error:
            if lost is None:
                lost, reason = at, str(error)
            at = plain.find(VERSION, at + 1)
            if at < 0:
                break
            continue
        if lost is not None:
            found.append(Gap(start, after, f"{reason} (inflated bytes {lost} to {at})"))
            lost = None
        found.append(Record(start, record.headers, record.block))
        at = end
    if lost is not None and not wrong:
        found.append(Gap(start, after, f"{reason} (inflated bytes {lost} to {len(plain)})"))
    return found, after, wrong


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """Every readable record of an archive, and a gap for each stretch that is not."""
    at, lost, reason = 0, None, ""
    while at < len(data):
        records, after, wrong = [], at, ""
        if data[at : at + 3] == MEMBER:
            records, after, wrong = read_member(data, at)
        else:
            try:
                record, after = read_record(data, at)
                records = [record]
            except ValueError as error:
                wrong = str(error)
        if wrong:
            yield from records
            if lost is None:
                lost, reason = at, wrong
            nexts = [p for p in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if p >= 0]
            at = min(nexts, default=len(data))
            continue
        if lost is not None:
            yield Gap(lost, at, reason)
            lost = None
        yield from records
        at = after
    if lost is not None:
        yield Gap(lost, len(data), reason)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``.

    Columns: file, start, record_id, record_type, refers_to, url, digest, payload_bytes,
    payload, and for a gap only file, start, gap_end and gap_reason. A revisit has no
    payload; its size is that of the capture it stands for.
    """

    def fields(file: str, x: Record | Gap) -> tuple:
        if isinstance(x, Gap):
            return (file, x.start, None, None, None, None, None, None, None, x.end, x.reason)
        kind, get = x.headers.get("warc-type"), x.headers.get
        size = len(x.payload)
        if kind == "revisit":
            http = dict(line.lower().split(b": ", 1) for line in x.block.split(b"\r\n") if b": " in line)
            size = int(http.get(b"content-length", b"0"))
        return (file, x.start, get("warc-record-id"), kind, get("warc-refers-to"), get("warc-target-uri"), get("warc-payload-digest"), size, None if kind == "revisit" else x.payload, None, None)

    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), *((n, pa.string()) for n in ("record_id", "record_type", "refers_to", "url", "digest")), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("gap_end", pa.int64()), ("gap_reason", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*columns(batch, "path", "content"), strict=True):
                held: list[tuple] = []
                for item in salvage(content.as_py()):
                    held.append(fields(file.as_py(), item))
                    if len(held) == 500:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
                        held = []
                if held:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, start long, record_id string, record_type string, refers_to string, url string, digest string, payload_bytes long, payload binary, gap_end long, gap_reason string")
