"""Archives and token files: exact round trips of small tables with odd rows."""

from __future__ import annotations

import hashlib
import io
import os
import zlib
from base64 import b32encode

import pytest
import zstandard
from boxrate.llm import token_records, warc
from boxrate.llm.files import open_file
from boxrate.llm.scratch import shared_folder
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Made-up pages, some with equal payloads, and one whose address could break a header.
PAGES = [(4, "http://a/1", "<p>é</p>", 0), (2, "http://a/2\r\nX: 1", "<p>é</p>", 0), (9, None, None, 0), (8, "u", "", 0), (7, "u", "\r\n\r\nWARC/1.1", 0), (2, "again", "<p>é</p>", 0), (None, "u", "<p>é</p>", 0), (11, "u", "long " * 200_000, 0)]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").repartition(3)
    index = warc.write_archive(pages, shared_folder(spark, "archive"), "2024-01-01T00:00:00Z")
    found = sorted((tuple(r) for r in warc.read_archive(index, payloads=True).collect()), key=str)
    expected = []
    for page_id, url, html, _ in PAGES:
        payload = (html or "").encode()
        first = min(p for p, _, h, _ in PAGES if p is not None and (h or "") == (html or ""))
        refers = first if page_id is not None and first < page_id else None
        address = (url or "").replace("\r\nX: 1", "%0D%0AX:%201")
        expected.append((page_id, "revisit" if refers else "response", refers, address, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), None if refers else payload))
    assert found == sorted(expected, key=str)
    picked = warc.read_records(index, spark.createDataFrame([(7,), (11,), (3,)], "page_id long")).collect()
    assert {(r["page_id"], bytes(r["payload"])) for r in picked} == {(7, PAGES[4][2].encode()), (11, PAGES[7][2].encode())}


def test_each_bundle_is_read_in_a_task_of_its_own(spark):
    pages = spark.range(40).selectExpr("id page_id", "'u' url", "string(id) html").repartition(5)
    index = warc.write_archive(pages, shared_folder(spark, "archive"), "2024-01-01T00:00:00Z")
    tasks = warc.read_archive(index).select(F.spark_partition_id()).distinct().count()
    assert tasks == index.select("bundle").distinct().count() > 1


def test_bundles_are_plain_zstandard_and_large_payloads_may_stay_whole(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").coalesce(1)
    index = warc.write_archive(pages, shared_folder(spark, "archive"), "2024-01-01T00:00:00Z", least_revisit_bytes=100)
    assert {r["record_type"] for r in warc.read_archive(index).collect()} == {"response"}
    with open_file(index.first()["bundle"]) as file:
        stream = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert stream.count(b"WARC/1.1\r\nWARC-Type") == len(PAGES)
    assert warc.read_archive(warc.write_archive(pages.limit(0), shared_folder(spark, "archive"), "x")).collect() == []


def test_token_files_round_trip(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = ["Hello there,  world!\n\nIt's 12 o'clock_", None, "", "日本 é\t x", "a <|endoftext|> b", "word " * 3000, " lead", "Hello"]
    docs = spark.createDataFrame([(50 - i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x"), (50, texts[0], "x")], "doc_id long, text string, part string")
    index = token_records.write_tokens(docs.repartition(3), path, 2, shared_folder(spark, "tokens"))
    found = sorted(map(tuple, token_records.read_tokens(index).collect()), key=lambda r: r[1])
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    for row, (doc_id, at, count, crc) in zip(rows, found, strict=True):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert (doc_id, at, count, crc) == (row["doc_id"], start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    one = token_records.read_documents(index.where("doc_id = 43")).collect()
    assert [r["ids"] for r in one] == [tokenizer.encode("Hello").ids + [2]]
    assert token_records.read_tokens(token_records.write_tokens(docs.limit(0), path, 2, shared_folder(spark, "tokens"))).collect() == []


def test_checksums_are_crc32c():
    masked = token_records.masked_crc32c([b"123456789", b"\0" * 32, b"123456789" * 100])
    value = (masked[0] - 0xA282EAD8) % 2**32
    assert (value << 15 | value >> 17) % 2**32 == 0xE3069283
    value = (masked[1] - 0xA282EAD8) % 2**32
    assert (value << 15 | value >> 17) % 2**32 == 0x8A9136AA
    record = token_records.framed([b"some data"])[0]
    with pytest.raises(ValueError):
        token_records.unframed([record[:14] + b"?" + record[15:]])
