"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
0.75. Candidates come from prefixes: with all shingles in one global order, rare
ones first, two similar sets must share something among their first shingles.
A rare shingle is indexed by itself. Frequent ones are dealt into classes and
indexed as pairs within a class, and the prefix is extended until a similar set
must share a rare shingle or such a pair.

Groups of near copies never become all pairs. Each document is first compared with
the smallest document that it shares most with, and only signatures whose
documents are still in different groups count after that. Small groups then give
pairs of documents. A large group is cut into blocks instead, and the documents that
may be similar to it are compared with whole blocks: one that shares too little with
all words of a block together is settled at once. The same goes for crowds, which are
documents of small groups that share a signature with many others, such as those
around a common passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxrate.llm import words
from boxrate.llm.components import components
from boxrate.llm.scratch import bound_batches, stored

SHINGLE_WORDS = 5
#: Counters for shingle frequencies; a fixed number, so that they can be sent to every task.
CELL_BITS = 18
#: Bits that mark the documents whose sets are needed; a fixed number as well.
MARK_BITS = 22
#: Groups from this many documents on are compared in blocks of about so many shingles.
LARGE_GROUP = 16
BLOCK_SHINGLES = 1 << 16
#: Signatures that so many documents of small groups share give no pairs; their documents are compared in blocks as well.
CROWD = 32


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A text shorter than a shingle is one shingle; without words (or null) it has an
    empty set and links with nothing, so its component is its own id. A null
    ``doc_id`` is dropped. Rows that repeat an id should repeat its text.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    profile = stored(docs.mapInArrow(_profiles, "doc_id long, n_shingles long, identity long, cell int, n long"), "shingles")
    sizes = profile.where("cell is null").select("doc_id", "n_shingles", "identity")
    same = sizes.where("n_shingles > 0").groupBy("identity").agg(F.min("doc_id").alias("same_id"))
    members = stored(sizes.join(same, "identity", "left").select("doc_id", "n_shingles", F.coalesce("same_id", "doc_id").alias("same_id")), "members")

    signatures = docs.mapInArrow(_signer(_frequent_cells(profile)), "signature long, doc_id long, size int")
    shared = signatures.groupBy("signature").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    # An outer join stays behind the first join; an anti-join would move before it and shuffle all signatures once more.
    surplus = stored(members.where("doc_id <> same_id").select("doc_id", F.lit(True).alias("again")).distinct(), "surplus")
    posts = stored(signatures.join(shared.drop("n"), "signature").join(surplus, "doc_id", "left").where("again is null").drop("again"), "posts")

    links = _similar(_nearest(posts), docs)
    groups = components(links)
    posts = posts.join(groups, posts["doc_id"] == groups["id"], "left").select("signature", "doc_id", "size", F.coalesce("component_id", "doc_id").alias("group_id"))
    groups = components(links.union(_across(posts, docs)))
    found = members.join(groups, members["same_id"] == groups["id"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "same_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id stays."""
    surplus = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(surplus, "surplus"), "doc_id", "left_anti").select(docs.columns)


def _nearest(posts: DataFrame) -> DataFrame:
    """Each document with the one that comes first in most of its signatures, if that is half of its prefix.

    These pairs only spare work: whatever they miss is found across the groups.
    """
    counted = posts.where("doc_id <> first_id").groupBy("doc_id", "first_id", "size").count().where("size < 0 or 8 * count >= size")
    best = counted.groupBy("doc_id").agg(F.max_by("first_id", F.struct("count", -F.col("first_id"))).alias("b"))
    return best.select(F.col("doc_id").alias("a"), "b")


def _across(posts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between groups: all those of small groups, and of a large group enough to join it with every group it links to."""
    mixed = posts.groupBy("signature").agg(F.min("group_id").alias("least"), F.max("group_id").alias("most")).where("least < most")
    posts = stored(posts.join(mixed.select("signature"), "signature", "left_semi"), "mixed")
    members = posts.select("group_id", "doc_id", F.abs("size").alias("size")).distinct()
    large = members.groupBy("group_id").agg(F.count("*").alias("n"), F.min("size").alias("least"), F.max("size").alias("most"), _blocks().alias("blocks"))
    large = stored(large.where(F.col("n") >= LARGE_GROUP).drop("n"), "large")
    small = posts.join(large, "group_id", "left_anti")
    crowds = small.groupBy("signature").agg(_large_id("crowd", F.min("doc_id")), F.count("*").alias("n"))
    crowds = stored(crowds.where(F.col("n") >= CROWD).drop("n"), "crowds")
    # All signatures with the same first document make one crowd, so two documents seldom meet twice.
    crowded = small.join(crowds, "signature").select("large_id", "doc_id", "group_id", F.abs("size").alias("size")).distinct()
    crowded = stored(crowded, "crowded")
    pairs = _pairs(small.join(crowds, "signature", "left_anti"))
    members, near = _near_large(posts, large)
    return _similar(pairs, docs).union(_in_blocks(members.union(crowded), near.union(crowded.drop("group_id")), docs))


def _large_id(kind: str, number: Column) -> Column:
    """What is compared in blocks: a ``group`` or a ``crowd``, and the document that it is named after."""
    return F.struct(F.lit(kind).alias("kind"), number.alias("number")).alias("large_id")


def _blocks() -> Column:
    """How many blocks documents with these sizes fill."""
    return F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int")


def _near_large(posts: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of large groups, and those outside that may be similar to them."""
    marked = posts.join(large, "group_id", "left")
    members = marked.where("blocks is not null").select(_large_id("group", F.col("group_id")), "doc_id", "group_id", F.abs("size").alias("size")).distinct()
    inside = marked.where("blocks is not null").select("signature", F.col("group_id").alias("large_id"), F.col("least").alias("low"), F.col("most").alias("high")).distinct()
    size = F.abs("size")
    near = (marked.join(inside, "signature").where((F.col("group_id") < F.col("large_id")) | F.col("blocks").isNull() & (F.col("group_id") != F.col("large_id")))
            .where((4 * F.col("high") >= 3 * size) & (4 * size >= 3 * F.col("low"))).select(_large_id("group", F.col("large_id")), "doc_id", size.alias("size")).distinct())
    return members, near


def _in_blocks(members: DataFrame, near: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between ``members`` and ``near`` documents with the same ``large_id``: enough to join all groups that are linked."""
    near = stored(near, "near")
    parts = near.groupBy("large_id").agg(_blocks().alias("blocks_near"))
    parts = stored(members.groupBy("large_id").agg(_blocks().alias("blocks_members")).join(parts, "large_id"), "parts")
    members = stored(members.join(parts.select("large_id"), "large_id", "left_semi"), "members")

    ids = members.select("doc_id").union(near.select("doc_id"))
    sets = stored(docs.mapInArrow(_setter(_marks(ids)), "doc_id long, low binary, high binary").dropDuplicates(["doc_id"]), "sets")
    tasks = parts.select("large_id", "blocks_near", F.explode(F.sequence(F.lit(0), F.col("blocks_members") - 1)).alias("block_members"))
    tasks = tasks.select("large_id", "block_members", F.explode(F.sequence(F.lit(0), F.col("blocks_near") - 1)).alias("block_near"))
    for name, rows, columns in (("members", members, ["doc_id", "group_id"]), ("near", near, ["doc_id"])):
        block = F.pmod(F.xxhash64("doc_id"), f"blocks_{name}").cast("int").alias(f"block_{name}")
        filled = rows.join(parts, "large_id").select("large_id", *columns, block).join(sets, "doc_id").groupBy("large_id", f"block_{name}").agg(
            F.collect_list(F.struct(*columns, "low", "high")).alias(name))
        tasks = tasks.join(filled, ["large_id", f"block_{name}"])
    return stored(tasks.select("members", "near").mapInArrow(_linked, "a long, b long"), "similar")


def _pairs(posts: DataFrame) -> DataFrame:
    """Pairs of documents in different groups that may be similar by their sizes and by what their prefixes share."""
    groups = posts.groupBy("signature", "group_id").agg(F.min(F.abs("size")).alias("least"), F.max(F.abs("size")).alias("most"))
    a, b = (groups.select("signature", *(F.col(c).alias(f"{c}_{end}") for c in ("group_id", "least", "most"))) for end in "ab")
    pairs = (a.join(b, "signature").where("group_id_a < group_id_b and 4 * most_a >= 3 * least_b and 4 * most_b >= 3 * least_a")
             .select("signature", "group_id_a", "group_id_b"))
    for end in "ab":
        side = posts.select("signature", *(F.col(c).alias(f"{c}_{end}") for c in ("group_id", "doc_id", "size")))
        pairs = pairs.join(side, ["signature", f"group_id_{end}"])
    size_a, size_b = F.abs("size_a"), F.abs("size_b")
    beyond = F.greatest(size_a - F.floor(size_a / 4), size_b - F.floor(size_b / 4)) - 1
    enough = (F.col("size_a") < 0) | (F.col("size_b") < 0) | (7 * (F.col("shared") + beyond) >= 3 * (size_a + size_b))
    return (pairs.where((4 * size_a >= 3 * size_b) & (4 * size_b >= 3 * size_a))
            .groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "size_a", "size_b").agg(F.count("*").alias("shared"))
            .where(enough).select("a", "b"))


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole sets reach the similarity.

    The low bits of the shingles go first: they overstate what two sets share, and
    leave few pairs that need all bits.
    """
    pairs = stored(pairs, "pairs")
    ends = lambda: pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(docs.mapInArrow(_setter(_marks(ends())), "doc_id long, low binary, high binary"), "sets")
    for bits in (["low"], ["low", "high"]):
        if "high" in bits:
            sets = sets.join(stored(ends().distinct(), "ends"), "doc_id", "left_semi")
        for end in "ab":
            pairs = pairs.join(sets.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in bits)), end)
        pairs = stored(pairs.mapInArrow(_verified, "a long, b long"), "similar")
    return pairs


def _frequent_cells(profile: DataFrame) -> np.ndarray:
    """Count of each cell whose shingles stand out from chance, else 0."""
    rows = profile.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    usual = np.median(counts)
    return np.where(counts > usual + 8 * np.sqrt(usual) + 8, counts, 0)


def _marks(ids: DataFrame) -> np.ndarray:
    """Bits of the documents in ``ids``; other documents may share them."""
    cells = ids.select(F.pmod("doc_id", F.lit(1 << MARK_BITS)).cast("int").alias("cell")).distinct().toArrow()
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[cells["cell"].to_numpy()] = True
    return np.packbits(marks)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and sorted shingle sets of slices of the documents."""
    for batch in words.slices(batches, "text"):
        split = words.split(batch["text"], letters=words.LOWER)
        runs = words.windows(split.hashes, SHINGLE_WORDS)
        sets = []
        for at, to in zip(split.first[:-1], split.first[1:]):
            if to - at >= SHINGLE_WORDS:
                sets.append(np.unique(runs[at:to - SHINGLE_WORDS + 1]))
            else:
                sets.append(words.windows(split.hashes[at:to], int(to - at)) if to > at else runs[:0])
        yield batch["doc_id"].to_numpy(), sets


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, then the shingle counts of all of them by cell."""
    counts = np.zeros(1 << CELL_BITS, np.int64)
    names = ["doc_id", "n_shingles", "identity", "cell", "n"]
    for ids, sets in _shingle_sets(batches):
        if sets:
            counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(counts))
        identity = np.array([int(np.bitwise_xor.reduce(words.mixed(s * np.uint64(words.BASE)))) + len(s) & 2**64 - 1 for s in sets], np.uint64)
        none = pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array(identity.view(np.int64)), *none], names)
    cells = np.flatnonzero(counts)
    none = [pa.nulls(len(cells), pa.int64())] * 3
    yield pa.RecordBatch.from_arrays([*none, pa.array(cells.astype(np.int32)), pa.array(counts[cells])], names)


def _signer(frequent: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingle_sets(batches):
            signed = [signatures(s, frequent) for s in sets]
            lengths = [len(s) for s, _ in signed]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([s for s, _ in signed] or [np.empty(0, np.uint64)]).view(np.int64)), pa.array(np.repeat(ids, lengths)),
                pa.array(np.repeat(np.array([len(s) if alone else -len(s) for s, (_, alone) in zip(sets, signed)], np.int32), lengths))], ["signature", "doc_id", "size"])

    return sign


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, bool]:
    """What a sorted shingle set is indexed by, and whether that is rare shingles alone.

    ``errors`` shingles of the set may be missing from a similar one. A class with
    ``c`` shingles in the prefix keeps a common pair unless ``c - 1`` are missing, so
    the prefix grows until these and the rare shingles outnumber the errors. The
    number of classes follows the size of the sets, in powers of two; a set near the
    next power is indexed for both, as similar sets may lie beyond it.
    """
    errors = len(shingles) // 4
    weight = frequent[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    rare = shingles[weight == 0]
    if len(rare) > errors or len(shingles) < 3:
        return rare[:errors + 1] if len(shingles) >= 3 else shingles[:0], True
    often = shingles[weight > 0]
    often = often[np.lexsort((often, weight[weight > 0]))]
    band = len(shingles).bit_length() - 1
    out = [rare]
    for b in (band, band + 1) if 2 * len(shingles) >= 3 << band else (band,):
        kind = often % np.uint64(max(1, (1 << b) // 4))
        gain = np.ones(len(often), np.int64)
        gain[np.unique(kind, return_index=True)[1]] = 0
        size = int(np.searchsorted(len(rare) + np.cumsum(gain), errors, "right")) + 1
        order = np.lexsort((often[:size], kind[:size]))
        token, kind = often[:size][order], kind[:size][order]
        for step in range(1, len(token)):
            alike = kind[step:] == kind[:-step]
            if not alike.any():
                break
            out.append(words.mixed(token[:-step][alike] * np.uint64(words.BASE) + token[step:][alike] + np.uint64(b)))
    return np.concatenate(out), False


def _setter(marks: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(marks).astype(bool)
        for ids, sets in _shingle_sets(batches):
            chosen = [(i, s >> np.uint64(16)) for i, s in zip(ids, sets) if wanted[i % len(wanted)]]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in chosen], pa.int64()), pa.array([s.astype(np.uint16).tobytes() for _, s in chosen], pa.binary()),
                pa.array([(s >> np.uint64(16)).astype(np.uint32).tobytes() for _, s in chosen], pa.binary())], ["doc_id", "low", "high"])

    return emit


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that reach the similarity by the bits at hand."""
    def read(row: dict, end: str) -> np.ndarray:
        low = np.frombuffer(row[f"low_{end}"], np.uint16)
        return np.frombuffer(row[f"high_{end}"], np.uint32).astype(np.int64) << 16 | low if f"high_{end}" in row else low

    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for i in range(len(batch)):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            a, b = read(row, "a"), read(row, "b")
            common = min(np.isin(a, b).sum(), np.isin(b, a).sum())
            keep[i] = 4 * common >= 3 * (len(a) + len(b) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each near document, one similar document of each group in the block at hand that no link has joined yet."""
    for batch in batches:
        links = []
        for members, near in zip(batch["members"], batch["near"]):
            ids, sizes, shingles = _laid_out(members.values)
            groups = members.values.field("group_id").to_numpy().copy()
            known, place = np.unique(shingles, return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            others, lengths, wanted = _laid_out(near.values)
            for other, tokens in zip(others, np.split(wanted, np.cumsum(lengths)[:-1])):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                at = at[known[at] == tokens]
                if 7 * len(at) < 3 * (len(tokens) + sizes.min()):
                    continue
                shared = np.zeros(len(known), np.int64)
                shared[at] = 1
                similar = np.flatnonzero(7 * np.add.reduceat(shared[place], starts) >= 3 * (len(tokens) + sizes))
                joined, first = np.unique(groups[similar], return_index=True)
                links += [(x, other) for x in ids[similar[first]] if x != other]
                if len(joined) > 1:
                    groups[np.isin(groups, joined)] = joined[0]
        yield pa.RecordBatch.from_arrays([pa.array([x[end] for x in links], pa.int64()) for end in (0, 1)], ["a", "b"])


def _laid_out(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and set sizes of documents, and their shingles one after another."""
    low, high = rows.field("low").to_pylist(), rows.field("high").to_pylist()
    shingles = np.frombuffer(b"".join(high), np.uint32).astype(np.int64) << 16 | np.frombuffer(b"".join(low), np.uint16)
    return rows.field("doc_id").to_numpy(), np.array([len(x) // 2 for x in low]), shingles
