"""Web archives in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames with some WARC records each,
followed by a seek table in a skippable frame. Any Zstandard tool reads it as one
stream of records; with the index, a record costs one frame. A page whose payload
another page has already is written as a ``revisit`` record without the payload.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.llm import words
from boxrate.llm.files import new_file, open_file
from boxrate.llm.scratch import bound_batches, stored

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 128 << 20
#: Magic numbers of the seekable Zstandard format: the skippable frame, and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string"


def write_archive(pages: DataFrame, folder: str, date: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    smallest id holds the payload and the others refer to it. A null ``html`` is an
    empty payload. A page without an id is always written whole; repeated rows get a
    record each. ``date`` is the time of the records, as in 2024-01-31T00:00:00Z.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = pages.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    pages = pages.join(stored(shared.select("digest", "first_id"), "shared"), "digest", "left")
    first = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
    return stored(pages.select("page_id", "url", "html", first.alias("first_id")).mapInArrow(_writer(folder, date), INDEX), "index")


def read_archive(index: DataFrame, payloads: bool = False) -> DataFrame:
    """All records of the bundles that ``index`` names, with ``payload`` on request (null for revisits)."""
    bundles = stored(index.select("bundle").distinct(), "bundles")
    # A given number of partitions stays as it is; the names are small, the bundles are not.
    return bundles.repartitionByRange(max(1, bundles.count()), "bundle").mapInArrow(_reader(payloads), RECORD + ", payload binary" * payloads)


def read_records(index: DataFrame, page_ids: DataFrame) -> DataFrame:
    """The records of some pages (``page_id``) with their payloads, reading only the frames that hold them."""
    wanted = index.join(page_ids.select("page_id").distinct(), "page_id", "left_semi")
    return wanted.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start").mapInArrow(_picked, RECORD + ", payload binary")


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in words.slices(batches, "html"):
            bundle = bundle or _Bundle(folder)
            for row in batch.to_pylist():
                bundle.add(row["page_id"], _record(row, date))
            if bundle.size >= BUNDLE_BYTES:
                yield bundle.close()
                bundle = None
        if bundle:
            yield bundle.close()

    return write


class _Bundle:
    """A bundle while it is written."""

    def __init__(self, folder: str):
        self.uri, self.file = new_file(folder, ".warc.zst")
        self.size, self.frames, self.index, self.open, self.open_bytes = 0, [], [], [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.open.append((page_id, record))
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(b"".join(r for _, r in self.open))
        at = 0
        for page_id, record in self.open:
            self.index.append((page_id, self.uri, self.size, len(frame), at, len(record)))
            at += len(record)
        self.file.write(frame)
        self.frames.append((len(frame), at))
        self.size += len(frame)
        self.open, self.open_bytes = [], 0

    def close(self) -> pa.RecordBatch:
        """End the file with its seek table and return its part of the index."""
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        names = [c.split()[0] for c in INDEX.split(", ")]
        types = [pa.string() if c.endswith("string") else pa.int64() for c in INDEX.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*self.index), types)], names)


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": name(row["page_id"]), "WARC-Date": date, "WARC-Target-URI": url,
               "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(), "Content-Type": "application/http;msgtype=response"}
    if row["first_id"] is not None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": name(row["first_id"])}
        payload = b""
    headers["Content-Length"] = str(len(http) + len(payload))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """Named header lines from ``at``, after the first line, and where what follows them begins."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def _parsed(data: bytes, payloads: bool) -> Iterator[tuple]:
    """Rows of the records in ``data``. A payload that doesn't match its digest raises an error."""
    at = 0
    page = lambda name: int(name[len("<urn:page:"):-1]) if name and name != "<urn:page:>" else None
    while at < len(data):
        headers, block = _headers(data, at)
        at = block + int(headers["Content-Length"]) + 4
        http, start = _headers(data, block)
        payload, digest = data[start:at - 4], headers["WARC-Payload-Digest"].removeprefix("sha1:")
        whole = headers["WARC-Type"] == "response"
        if whole and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
        row = page(headers["WARC-Record-ID"]), headers["WARC-Type"], page(headers.get("WARC-Refers-To")), headers["WARC-Target-URI"], int(http["Content-Length"]), digest
        yield row + (payload if whole else None,) * payloads


def _batch(rows: list[tuple], payloads: bool) -> pa.RecordBatch:
    names = [c.split()[0] for c in RECORD.split(", ")] + ["payload"] * payloads
    types = [pa.string() if c.endswith("string") else pa.int64() for c in RECORD.split(", ")] + [pa.binary()] * payloads
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def _reader(payloads: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["bundle"].to_pylist():
                with open_file(uri) as file:
                    for size in frame_sizes(file):
                        yield _batch(list(_parsed(zstandard.ZstdDecompressor().decompress(file.read(size)), payloads)), payloads)

    return read


def frame_sizes(file) -> list[int]:
    """Compressed sizes of the frames of a bundle, from its seek table; the file is left at its start."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(end - 9 - 8 * count)
    sizes = [compressed for compressed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    file.seek(0)
    return sizes


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, data = None, b""
    for batch in batches:
        for row in batch.to_pylist():
            if last != (last := (row["bundle"], row["frame_start"])):
                with open_file(row["bundle"]) as file:
                    file.seek(row["frame_start"])
                    data = zstandard.ZstdDecompressor().decompress(file.read(row["frame_bytes"]))
            yield _batch(list(_parsed(data[row["record_start"]:row["record_start"] + row["record_bytes"]], True)), True)
