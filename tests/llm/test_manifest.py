"""Manifests: roots, proofs and altered rows against a plain computation of the whole tree."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

from boxrate.llm import manifest
from pyspark.sql import functions as F


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> str:
    out = ""
    for nodes in levels[:-1]:
        run = place - place % 16
        out += "".join(nodes[run:place] + nodes[place + 1:run + 16])
        place //= 16
    return out


def _expected(rows: list[tuple]) -> dict[tuple, tuple]:
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    trees = [list(own) for _, own in groupby(rows, key=lambda r: r[1])]
    built = [_levels([r[2] for r in own]) for own in trees]
    top = _levels([levels[-1][0] for levels in built])
    return {row: (levels[-1][0], top[-1][0], _siblings(levels, i) + _siblings(top, t)) for t, (own, levels) in enumerate(zip(trees, built)) for i, row in enumerate(own)}


def test_proofs_equal_those_of_the_whole_tree(spark):
    sizes = {None: 3, "": 1, "one": 16, "two": 17, "é": 257, "z": 700}
    rows = [(i * 3 - 5, source, _digest(f"{source} {i}")) for source, n in sizes.items() for i in range(n)] + [(None, "one", _digest("no id"))]
    frame = spark.createDataFrame(rows, "doc_id long, place string, leaf string").repartition(5)
    found = manifest.with_proofs(frame, "place", "doc_id", "leaf").withColumn("siblings", manifest.witness_text(F.col("witness"))).withColumn("folded", manifest.folded(F.col("leaf"), F.col("witness"))).collect()
    expected = _expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["siblings"]) == expected[r["doc_id"], r["place"], r["leaf"]]
        assert r["folded"] == r["root"]


def test_trees_of_more_than_one_block(spark):
    rows = [(i, source, _digest(f"{source}{i}")) for source, n in (("a", 4097), ("b", 9000), ("c", 5)) for i in range(n)]
    found = manifest.with_proofs(spark.createDataFrame(rows, "doc_id long, source string, leaf string"), "source", "doc_id", "leaf")
    found = found.withColumn("siblings", manifest.witness_text(F.col("witness"))).withColumn("folded", manifest.folded(F.col("leaf"), F.col("witness"))).collect()
    expected = _expected(rows)
    assert len(found) == len(rows)
    assert all((r["subroot"], r["root"], r["siblings"]) == expected[r["doc_id"], r["source"], r["leaf"]] and r["folded"] == r["root"] for r in found)


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, source string, leaf string"
    found = manifest.with_proofs(spark.createDataFrame([(1, "a", _digest("x"))] * 3, schema), "source", "doc_id", "leaf").collect()
    assert len(found) == 3 and {r["root"] for r in found} == {_digest(_digest("x") * 3)}
    assert manifest.with_proofs(spark.createDataFrame([], schema), "source", "doc_id", "leaf").collect() == []


def test_row_digest(spark):
    row = spark.createDataFrame([(5, None, "é:", "")], "a long, b string, c string, d string").select(manifest.row_digest("a", "b", "c", "d")).first()[0]
    assert row == _digest("1:5-3:é:0:")
