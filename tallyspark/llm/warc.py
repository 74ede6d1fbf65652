"""WARC archives of web pages: written by partition, read back record by record.

Every record is one gzip member, so a reader can start at any member and a damaged
one does not spoil the rest.  The first page with some payload is stored as a
``response``; later pages with the same payload become ``revisit`` records that keep
the HTTP header and point to the first.

Null html counts as an empty payload and a null url is left out.  Rows that repeat
the first page's id are all responses.  Other columns are ignored, and an empty
table gives no archives and no rows.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.files import locate, new_file
from tallyspark.llm.text import utf8
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

_CHUNK = 1 << 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class WarcError(ValueError):
    """A record breaks the format or does not match its digest."""


@dataclass
class Record:
    headers: dict[str, str]
    http_headers: dict[str, str]


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _lines(first: str, headers: dict[str, object]) -> bytes:
    rows = [first, *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return "\r\n".join(rows).encode() + b"\r\n\r\n"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, first_id: int | None = None) -> bytes:
    """One record as a gzip member; ``first_id`` names the page that it revisits."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = first_id is not None
    block = http if revisit else http + payload
    head = _lines(
        "WARC/1.1",
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _page_uri(page_id),
            "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": None if url is None else " ".join(url.split()),
            "WARC-Payload-Digest": "sha1:" + digest_text(hashlib.sha1(payload).digest()),
            "WARC-Refers-To": _page_uri(first_id) if revisit else None,
            "WARC-Profile": _REVISIT_PROFILE if revisit else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
    )
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _members(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The content of each gzip member, as it is decompressed."""
    rest = source.read(_CHUNK)

    def content() -> Iterator[bytes]:
        nonlocal rest
        unpack = zlib.decompressobj(wbits=31)
        while not unpack.eof:
            if not rest and not (rest := source.read(_CHUNK)):
                raise WarcError("the archive ends within a record")
            yield unpack.decompress(rest, _CHUNK)
            rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
        rest = rest or source.read(_CHUNK)

    while rest:
        yield content()


def _header(seen: bytes, more: Iterator[bytes]) -> tuple[dict[str, str], int, bytes]:
    """The fields up to an empty line, the bytes they took, and what was read beyond them."""
    while b"\r\n\r\n" not in seen:
        part = next(more, None)
        if part is None:
            raise WarcError("a header does not end")
        seen += part
    head, _, rest = seen.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, len(head) + 4, rest


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Every record of an archive in turn; holds one chunk of it at a time.

    Each record's length must be as stated, and a response's payload must have the
    stated digest; else WarcError is raised.
    """
    for content in _members(source):
        headers, _, seen = _header(b"", content)
        http, taken, seen = _header(seen, content)
        expected = int(headers["content-length"]) - taken
        sha1, size, tail = hashlib.sha1(), 0, b""
        for part in chain([seen], content):
            own = part[: max(0, expected - size)]
            sha1.update(own)
            size += len(own)
            tail = (tail + part[len(own) :])[:5]
        if size != expected or tail != b"\r\n\r\n":
            raise WarcError(f"{headers.get('warc-record-id')}: its length is not as stated")
        if headers["warc-type"] == "response" and headers["warc-payload-digest"] != "sha1:" + digest_text(sha1.digest()):
            raise WarcError(f"{headers.get('warc-record-id')}: its payload does not match the digest")
        yield Record(headers, http)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> list[str]:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their paths.

    Payloads of fewer than ``least_bytes`` bytes are always stored in full.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", utf8("html").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (
        rows.filter(F.length("payload") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("sha1", "first_id")
    )
    stored = rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "payload", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).alias("first_id")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = "", None
        for batch in batches:
            if out is None:
                path = new_file(folder, "warc.gz")
                system, inner = locate(path)
                out = system.open_output_stream(inner, compression=None)
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "first_id")), strict=True):
                out.write(record_bytes(*(v.as_py() for v in row)))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return sorted(r.path for r in stored.mapInArrow(write, "path string").collect())


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to."""

    def rows(path: str) -> Iterator[tuple]:
        system, inner = locate(path)
        with system.open_input_stream(inner, compression=None) as source:
            for r in read_records(source):
                yield (
                    _page_id(r.headers["warc-record-id"]),
                    int(r.http_headers["content-length"]),
                    r.headers["warc-payload-digest"].removeprefix("sha1:"),
                    r.headers["warc-type"],
                    _page_id(r.headers.get("warc-refers-to")),
                )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"].to_pylist():
                found = rows(path)
                while some := [row for _, row in zip(range(10_000), found, strict=False)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names)

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInArrow(read, _RECORDS)


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as the archives hold them."""
    paths = write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(spark, paths)
