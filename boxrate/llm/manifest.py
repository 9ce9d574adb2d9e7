"""Merkle manifests: one digest for a dataset, and a proof for each of its rows.

The rows of each tree (a source, say) are leaves in a fixed order. Sixteen nodes
become one, level by level, until a tree has a single node; the trees' nodes then
form the tree of the whole dataset in the same way.

Leaves are appended one after another, as to a growing dataset. Each open subtree
holds a partial witness, the siblings it has so far, and every sibling that is
completed later extends it. Tasks append aligned blocks of leaves on their own, and
the nodes of blocks are appended further up like any others. No task sees more than a
block, whatever the size of a tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxrate.llm.scratch import stored
from boxrate.llm.sharding import with_row_numbers

FAN_OUT = 16
#: Levels that a task builds at once, and the nodes of such a block.
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
#: Rows of output that are handed over at once; each has a witness of some kilobytes.
ROWS_AT_ONCE = 512

WITNESS = "array<struct<before: string, after: string>>"
_WITNESS_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns in order: each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    def framed(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def with_proofs(leaves: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """``leaves`` with ``subroot`` (the node of the row's tree), ``root`` (that of all trees) and ``witness``.

    ``tree`` names the column that says which tree a row is in, ``order`` the one that
    orders its leaves, ``digest`` that of the leaves (hexadecimal text). Nulls are a
    tree of their own, which comes first, and come first in a tree. Rows with equal
    ``order`` follow their digests. The witness lists, level by level up to the root,
    the siblings before and after the row's node. ``leaves`` shouldn't have columns of
    the three names above, nor be expensive to compute: store it first.
    """
    numbered, _ = with_row_numbers(leaves, [tree, order, digest])
    numbered = stored(numbered, "numbered")
    sizes = numbered.groupBy(tree).agg(F.min("row_number").alias("first"), F.count("*").alias("total"))
    trees = stored(with_row_numbers(sizes, ["first"])[0].withColumnRenamed("row_number", "tree_number"), "trees")
    same = numbered[tree].eqNullSafe(trees[tree])
    nodes = numbered.join(trees, same).select(
        F.col("tree_number").alias("tree"), (F.col("row_number") - F.col("first")).alias("place"), "total",
        F.col(digest).alias("digest"), F.struct(*(numbered[c] for c in leaves.columns)).alias("row"))

    blocks = stored(_blocks(nodes), "blocks")
    above = _above(_nodes_of(blocks)).withColumnRenamed("root", "subroot")
    tops = stored(above, "subroots")
    count = trees.count()
    subroots = tops.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("total"), F.col("subroot").alias("digest"))
    whole = _above(subroots).select(F.col("place").alias("tree"), "root", F.col("witness").alias("last"))
    tops = tops.join(whole, "tree").select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("witness", "last").alias("above"))
    row = leaves.schema.simpleString()
    found = blocks.join(tops, ["tree", "block"]).mapInArrow(_witnessed, f"row {row}, subroot string, root string, witness {WITNESS}")
    return found.select("row.*", "subroot", "root", "witness")


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def witness_text(witness: Column) -> Column:
    """All siblings of a witness in a row."""
    return F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), "")


def _above(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``root`` and ``witness`` of every node, by appending blocks to blocks until each tree has one node."""
    nodes = stored(nodes, "nodes")
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    blocks = stored(_blocks(nodes.withColumn("row", F.struct("place"))), "blocks")
    above = _above(_nodes_of(blocks)).select("tree", F.col("place").alias("block"), F.lit("").alias("subroot"), "root", F.col("witness").alias("above"))
    found = blocks.join(above, ["tree", "block"]).mapInArrow(_witnessed, f"row struct<place: long>, subroot string, root string, witness {WITNESS}, tree long")
    return found.select("tree", "row.place", "root", "witness")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block of a tree, with its nodes in order."""
    items = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    return nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(items.alias("items"))


def _nodes_of(blocks: DataFrame) -> DataFrame:
    """The node that each block becomes."""
    return blocks.select("tree", "block", "total", F.transform("items", lambda x: x["digest"]).alias("digests")).mapInArrow(_closed, "tree long, place long, total long, digest string")


def levels_of(total: int) -> int:
    """Levels that a block of a tree of ``total`` nodes gets: as many as a block has, or fewer if one node is left before."""
    levels = 0
    while levels < BLOCK_LEVELS and total > FAN_OUT ** levels:
        levels += 1
    return levels


class Appender:
    """A tree that grows leaf by leaf, with a witness for each leaf.

    ``witnesses`` has a list per leaf with the siblings of its node on each level, as
    two texts: those before it and those after it. Leaves below one node share them.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[list[str]]] = []
        self._open: list[list[tuple[str, list[str], range]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._complete(digest, range(len(self.witnesses) - 1, len(self.witnesses)), 0)

    def close(self, levels: int) -> str:
        """End short runs as well, and return the node that is left after ``levels`` levels."""
        for level in range(levels):
            if self._open[level]:
                self._end(level)
        return self._open[levels][0][0]

    def _complete(self, digest: str, leaves: range, level: int) -> None:
        """Add a node to the open run of its level: its witness starts with the siblings before it, and theirs grow by it."""
        run = self._open[level]
        siblings = ["".join(node for node, _, _ in run), ""]
        for _, earlier, _ in run:
            earlier[1] += digest
        for leaf in leaves:
            self.witnesses[leaf].append(siblings)
        run.append((digest, siblings, leaves))
        if len(run) == FAN_OUT:
            self._end(level)

    def _end(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        if len(self._open) == level + 1:
            self._open.append([])
        self._complete(_joined(node for node, _, _ in run), range(run[0][2].start, run[-1][2].stop), level + 1)


def _joined(digests: Iterator[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = []
        for total, digests in zip(batch["total"].to_pylist(), batch["digests"]):
            level = digests.as_py()
            for _ in range(levels_of(total)):
                level = [_joined(level[i:i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
            nodes.append(level[0])
        above = [-(-total // BLOCK) for total in batch["total"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(above, pa.int64()), pa.array(nodes, pa.string())], ["tree", "place", "total", "digest"])


def _witnessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per node of each block: what came with it, and its siblings in the block and above."""
    for batch in batches:
        for i in range(len(batch)):
            tree, total, subroot, root, above = (batch[c][i].as_py() for c in ("tree", "total", "subroot", "root", "above"))
            items = batch["items"][i].values
            grown, levels = Appender(), levels_of(total)
            for digest in items.field("digest").to_pylist():
                grown.append(digest)
            grown.close(levels)
            rest = [(level["before"], level["after"]) for level in above]
            for at in range(0, len(items), ROWS_AT_ONCE):
                own = [witness[:levels] + rest for witness in grown.witnesses[at:at + ROWS_AT_ONCE]]
                columns = [items.field("row").slice(at, len(own)), pa.array([subroot] * len(own), pa.string()), pa.array([root] * len(own), pa.string()), _witness_array(own), pa.array([tree] * len(own), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "subroot", "root", "witness", "tree"])


def _witness_array(witnesses: Sequence[Sequence[Sequence[str]]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, witnesses)]).astype(np.int32)
    sides = [pa.array([level[side] for witness in witnesses for level in witness], pa.string()) for side in (0, 1)]
    levels = pa.StructArray.from_arrays(sides, fields=list(_WITNESS_ARROW.value_type))
    return pa.ListArray.from_arrays(pa.array(ends), levels, type=_WITNESS_ARROW)
