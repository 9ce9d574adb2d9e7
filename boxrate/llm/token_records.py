"""Token ids in length-delimited binary records, with an index for reads in any order.

A file is a row of records in the TFRecord framing: the length of the data (8
bytes), its masked CRC-32C, the data, and the masked CRC-32C of that. The data is
the document's id, whether it has one, whether token ids take two bytes, and the token ids.
All numbers are little-endian; ids take two bytes where the vocabulary allows.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.llm import words
from boxrate.llm.files import new_file, open_file
from boxrate.llm.scratch import bound_batches, stored
from boxrate.llm.units import Encoder

HEAD = struct.Struct("<q??")
INDEX = "doc_id long, part long, file string, record_start long, record_bytes long, n_tokens long"
TOKENS = "doc_id long, part long, part_start long, n_tokens long, ids_crc32 long"
BLOCK = 256


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the token ids of every row of ``docs`` (``doc_id``, ``text``) in the order of the ids, and return the index.

    ``tokenizer`` is a file of the tokenizers library that all executors can read.
    ``end_id`` follows every document; a null or empty text has nothing else. Null ids
    come first; repeated rows get a record each.
    """
    bound_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_writer(tokenizer, end_id, folder), INDEX), "index")


def read_tokens(index: DataFrame) -> DataFrame:
    """What the files of ``index`` hold: ``doc_id``, ``start`` (tokens before it in all files), ``n_tokens``, ``ids_crc32``."""
    parts = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = stored(parts.select("part", "file", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")), "parts")
    # A given number of partitions stays as it is; the rows are small, the files they name are not.
    found = before.select("part", "file").repartitionByRange(max(1, before.count()), "part").mapInArrow(_totals, TOKENS)
    # One row per file.
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(index: DataFrame) -> DataFrame:
    """``doc_id``, ``ids`` of the rows of ``index``, in their order within each partition."""
    return index.mapInArrow(_picked, "doc_id long, ids array<long>")


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """An encoder for a tokenizer file; ids take two bytes where all of them fit.

    Byte-level tokenizers never join a letter or digit to other characters after it, nor
    a space before a letter to what precedes it, so their texts can be cut there.
    Others get whole texts, as do texts that spell a special token.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    kind = json.loads(tokenizer.to_str()).get("pre_tokenizer") or {}
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    split = re.compile(r" ?[^\W_]+|[\W_]+?(?= [^\W_])|[\W_]+[^\W_]*").findall
    cuttable = kind.get("type") == "ByteLevel" and not kind.get("add_prefix_space")
    cut = lambda text: split(text) if cuttable and not any(s in text for s in special) else [text]
    encode = lambda units: [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
    return Encoder(cut, encode, "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _writer(tokenizer: str, end_id: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        part, file, at = TaskContext.get().partitionId(), None, 0
        for batch in words.slices(batches, "text"):
            if file is None:
                uri, file = new_file(folder, ".tokens")
            documents = batch["doc_id"].to_pylist()
            ids = [np.append(own, own.dtype.type(end_id)) for own in encoder.ids([t or "" for t in batch["text"].to_pylist()])]
            records = framed([_data(d, own) for d, own in zip(documents, ids)])
            file.write(b"".join(records))
            sizes = np.array([len(r) for r in records])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([part] * len(ids), pa.int64()), pa.array([uri] * len(ids)), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([len(i) for i in ids], pa.int64())], [c.split()[0] for c in INDEX.split(", ")])
            at += int(sizes.sum())
        if file:
            file.close()

    return write


def framed(data: list[bytes]) -> list[bytes]:
    """Records with lengths and masked checksums around the data."""
    lengths = [struct.pack("<Q", len(d)) for d in data]
    return [n + struct.pack("<I", a) + d + struct.pack("<I", b) for n, a, d, b in zip(lengths, masked_crc32c(lengths), data, masked_crc32c(data))]


def unframed(records: list[bytes]) -> list[bytes]:
    """The data of whole records; wrong checksums raise an error."""
    data = [r[12:-4] for r in records]
    if framed(data) != records:
        raise ValueError("a record doesn't match its length or checksum")
    return data


def _data(doc_id: int | None, ids: np.ndarray) -> bytes:
    return HEAD.pack(doc_id or 0, doc_id is not None, ids.itemsize == 2) + ids.tobytes()


def _ids(data: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, known, short = HEAD.unpack_from(data)
    return doc_id if known else None, np.frombuffer(data, "<u2" if short else "<u4", offset=HEAD.size)


def _records(file) -> Iterator[list[bytes]]:
    """All records of a file, some megabytes at a time."""
    records, size = [], 0
    while head := file.read(12):
        records.append(head + file.read(struct.unpack_from("<Q", head)[0] + 4))
        size += len(records[-1])
        if size > words.SLICE_BYTES:
            yield records
            records, size = [], 0
    yield records


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            start = 0
            with open_file(row["file"]) as file:
                for records in _records(file):
                    rows = []
                    for doc_id, ids in map(_ids, unframed(records)):
                        rows.append((doc_id, row["part"], start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 5, [c.split()[0] for c in TOKENS.split(", ")])


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            with open_file(row["file"]) as file:
                file.seek(row["record_start"])
                found += map(_ids, unframed([file.read(row["record_bytes"])]))
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()), pa.array([i.astype(np.int64) for _, i in found], pa.list_(pa.int64()))], ["doc_id", "ids"])


@lru_cache(maxsize=1)
def _tables() -> np.ndarray:
    """What a byte adds to the CRC-32C of a block, by its distance from the end."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, first >> 1 ^ np.uint32(0x82F63B78), first >> 1).astype(np.uint32)
    tables = [first]
    for _ in range(BLOCK - 1):
        tables.append(tables[-1] >> np.uint32(8) ^ first[tables[-1] & 255])
    return np.array(tables)


def masked_crc32c(data: list[bytes]) -> list[int]:
    """Masked CRC-32C of strings of 4 bytes or more, all computed together, a column of their blocks at a time."""
    tables, sizes = _tables(), np.array([len(d) for d in data], np.int64)
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    whole = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    for d, end in zip(data, ends * BLOCK):
        whole[end - len(d):end] = np.frombuffer(d, np.uint8)
    starts = ends * BLOCK - sizes
    for k in range(4):
        whole[starts + k] ^= 255
    sums = np.zeros(len(whole) // BLOCK, np.uint32)
    for table, column in zip(tables[::-1], np.ascontiguousarray(whole.reshape(-1, BLOCK).T)):
        sums ^= table[column]
    state = np.zeros(len(data), np.uint32)
    for k in range(int(blocks.max(initial=0))):
        now = np.flatnonzero(blocks > k)
        s = state[now]
        moved = tables[-1][s & 255] ^ tables[-2][s >> 8 & 255] ^ tables[-3][s >> 16 & 255] ^ tables[-4][s >> 24]
        state[now] = moved ^ sums[(ends - blocks)[now] + k]
    crc = (~state).astype(np.uint64)
    return (((crc >> np.uint64(15) | crc << np.uint64(17)) + np.uint64(0xA282EAD8)) & np.uint64(0xFFFFFFFF)).tolist()
