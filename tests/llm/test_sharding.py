"""Shards of row numbers: a permutation that can be computed both ways."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from boxrate.llm import sharding
from pyspark.sql import functions as F


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation_and_its_inverse(spark, count):
    rows = spark.range(count).withColumn("place", sharding.permuted(F.col("id"), count, 9))
    rows = rows.withColumn("back", sharding.permuted(F.col("place"), count, 9, back=True)).collect()
    assert sorted(r["place"] for r in rows) == list(range(count))
    assert all(r["back"] == r["id"] for r in rows)
    assert count < 1000 or sum(r["place"] == r["id"] for r in rows) < 20


def test_shards_are_even_and_reproducible(spark):
    docs = [(i * 7, f"text {i} é", i) for i in range(150)] + [(7, "text 1 é", 1), (None, None, 0), (None, "", 0), (-5, None, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, slot int")
    runs = [sorted(map(tuple, sharding.text_shards(frame.repartition(parts), 16, 1).collect()), key=str) for parts in (1, 9)]
    assert runs[0] == runs[1] and len(runs[0]) == len(docs)
    slots = defaultdict(list)
    for _, _, _, law, shard, slot, grown in runs[0]:
        slots[shard].append(slot)
        assert law == "rows" and grown is None
    assert set(slots) == set(range(16)) and {len(s) for s in slots.values()} <= {9, 10}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in docs}
    assert {r[:3] for r in runs[0]} == text


def test_no_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.text_shards(frame, 16, 1).collect() == []
