"""WARC archives: write pages as records, and read archives back even where they are damaged.

Archives hold one gzip member per record, or plain records. The reader checks every
record's length and digest. Where that fails it looks for the next gzip member that opens, or the
next version line, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.tables import stored
from tracelake.session import run_dir

END = "\r\n\r\n"
LEAST_REVISITED = 100  # bytes; smaller payloads are written again
PER_FILE = 1000
DIGESTS = ("md5", "sha1", "sha256", "sha512")
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
RECORD = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("damaged", pa.bool_()),
                    ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
RECORD_TYPE = ("archive string, start long, stop long, damaged boolean, headers map<string,string>, payload binary")


def _members(records: pa.Array) -> pa.Array:
    """One gzip member per record, without its last byte."""
    out = []
    for record in records.cast(pa.binary()):
        data = zlib.compress(record.as_py(), 6, 31)
        out.append((data if data[-1] == 0 else data + zlib.compress(b"", 6, 31))[:-1])
    return pa.array(out, pa.binary())


def write_archives(pages: DataFrame, folder: str, when: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
                   compress: bool = True) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    Of pages with equal html of at least 100 bytes, the one with the smallest id is a
    response and the others are revisits that refer to it and carry no payload. Null html is
    an empty payload. Rows that repeat an id are records of their own; a row without an id never
    stands for others. Blanks and control characters in addresses are percent-encoded.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("page"), F.col("page_id").cast("long").alias("id"),
                        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    repeated = stored(rows.where(F.col("size") >= LEAST_REVISITED).groupBy("digest")
                      .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
                      .drop("n"), "repeated")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    body = F.when(revisit, "").otherwise(F.col("payload"))
    url = F.regexp_replace(F.regexp_replace("url", "%(?![0-9A-Fa-f]{2})", "%25"), r"[\x00-\x20\x7f]+", "%20")

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("page", F.lit("")), F.lit(">"))),
        header("WARC-Date", F.lit(when.strftime("%Y-%m-%dT%H:%M:%SZ"))), header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("X-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))))
        .otherwise(""), header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    if compress:
        # Spark's text files put a separator behind every row. A member ends with its length as four
        # little-endian bytes, of which the last is zero below 16 MB: so that byte is the separator.
        # A longer record gets an empty member behind it, which ends with zeros too.
        separator = "\0"
        record = F.arrow_udf(_members, "binary")(F.concat(record, F.lit(END))).cast("string")
    else:
        separator = END
    (rows.select(record.alias("value")).write.option("lineSep", separator)
     .option("maxRecordsPerFile", PER_FILE).text(folder))


def _has_digest(data: bytes, digest: str) -> bool:
    """Whether ``digest`` (algorithm:value in hex or base32) belongs to ``data``; unknown algorithms prove nothing wrong."""
    name, _, value = digest.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in DIGESTS:
        return True
    found = hashlib.new(name, data, usedforsecurity=False).digest()
    return value.strip().rstrip("=").lower() in (found.hex(), b32encode(found).decode().rstrip("=").lower())


def _is_intact(headers: dict[str, str], block: bytes) -> bool:
    """Check a record's block by its own digest or else by that of the payload.

    The payload of a crawled page begins behind its HTTP headers. Its digest says nothing
    about the block of a revisit, a segment or a truncated record, nor about a page with a
    transfer coding, which some crawlers remove before they take the digest.
    """
    if "warc-block-digest" in headers:
        return _has_digest(block, headers["warc-block-digest"])
    digest = headers.get("warc-payload-digest")
    if not digest or headers.get("warc-type") == "revisit" or headers.keys() & {"warc-segment-number", "warc-truncated"}:
        return True
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, block = block.partition(END.encode())
        if b"\r\ntransfer-encoding:" in http.lower():
            return True
    return _has_digest(block, digest)


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and length of the record at the start of ``data``, or None if it isn't whole."""
    first = VERSION.match(data)
    end = data.find(END.encode())
    if not first or end < 0:
        return None
    headers = {}
    for line in data[first.end():end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return None
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    stop = end + 4 + int(length) if length.isdigit() else -1
    if stop < 0 or data[stop:stop + 4] != END.encode():
        return None
    block = data[end + 4:stop]
    return (headers, block, stop + 4) if _is_intact(headers, block) else None


def _open(data: memoryview) -> tuple[bytes, int] | None:
    """Content and length of the gzip member at the start of ``data``, or None if it is damaged."""
    opener = zlib.decompressobj(31)
    try:
        content = opener.decompress(data)
    except zlib.error:
        return None
    return (content, len(data) - len(opener.unused_data)) if opener.eof else None


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """(start, stop, headers, payload) of every whole record, and (start, stop, None, None) of every gap."""
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found = None
        if data[at:at + 3] == MEMBER:
            # Most members are small: try a little first, so that opening one doesn't copy the rest.
            opened = _open(view[at:at + 65536]) or _open(view[at:])
            if opened and not opened[0]:  # an empty member is padding
                at += opened[1]
                continue
            if opened and (parsed := _parse(opened[0])) and parsed[2] == len(opened[0]):
                found = (at + opened[1], parsed[0], parsed[1])
        elif VERSION.match(data, at):
            parsed = _parse_at(data, at)
            if parsed:
                found = (at + parsed[2], parsed[0], parsed[1])
        if found:
            if gap is not None:
                yield gap, at, None, None
                gap = None
            yield at, *found
            at = found[0]
            continue
        gap = at if gap is None else gap
        member, version = data.find(MEMBER, at + 1), VERSION.search(data, at + 1)
        at = min((x for x in (member, version.start() if version else -1) if x >= 0), default=len(data))
    if gap is not None:
        yield gap, len(data), None, None


def _parse_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """``_parse`` of the record at ``at``, copying no more than that record."""
    end = data.find(END.encode(), at)
    length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", data[at:end]) if end >= 0 else None
    return _parse(data[at:end + 8 + int(length[1])]) if length else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            rows, size = [], 0
            for start, stop, headers, payload in records(content.as_py()):
                rows.append({"archive": path.as_py(), "start": start, "stop": stop, "damaged": headers is None,
                             "headers": list((headers or {}).items()), "payload": payload})
                size += len(payload or b"")
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, and a row with ``damaged`` for every gap that could not be read.

    Returns archive, start and stop (the record's bytes in the archive), damaged,
    headers (names in lower case) and payload (all behind those headers, so with the HTTP
    headers of a crawled page). Archives are read whole, one at a time; keep them to some
    hundred megabytes. An empty archive has no rows.
    """
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_read, RECORD_TYPE)


def new_archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives under the shared checkpoint location."""
    return run_dir(spark, "archives")
