"""Near-duplicate embeddings: cross-polytope hashing, then exact cosines.

Random rotations, made of sign flips and fast Hadamard transforms, turn a vector;
its hash is the axis that it then lies closest to. Two rotations make a bucket, and
more if there are so many vectors that buckets would fill up. Each vector is stored in
one bucket per table and looks for others in that bucket and in those of its next
closest axes. Pairs that meet are checked by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.llm.components import components
from boxrate.llm.scratch import stored

LEAST_COSINE = 0.93
TABLES = 6
#: Axes that each rotation of a table looks at, so that two rotations look into the square of this many buckets.
PROBES = 3
#: Vectors for each bucket of a table, on average, from which on another rotation divides the buckets.
FULL_BUCKET = 16
SEED = 20


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``; others are ignored) with equal labels.

    Returns ``vec_id``, ``n_links`` (rows linked directly), ``component_id`` (smallest id
    within reach) and ``kept`` (whether that is its own). Vectors that are null, empty,
    zero or hold null or non-finite numbers, and those with a null label, link with
    nothing; so do vectors of different lengths. Equal vectors are compared once and
    counted as often as they occur. A null ``vec_id`` has no component.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # 128 bits of hash stand for a label and a vector.
    identity = F.when(usable, F.struct(F.xxhash64(F.lit(1), "label", numbers).alias("x"), F.xxhash64(F.lit(2), numbers, "label").alias("y")))
    rows = stored(vectors.select("vec_id", "label", numbers.alias("vector"), identity.alias("identity")), "vectors")
    distinct = (rows.where("identity is not null").groupBy("identity")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    distinct = stored(distinct, "distinct")
    chosen = rows.join(distinct.select("identity", "id"), "identity").where("vec_id = id").select("id", "label", "vector").dropDuplicates(["id"])
    chosen = stored(chosen, "chosen")

    links = stored(_verified(_candidates(chosen), chosen), "links")
    ends = links.union(links.select("b", "a")).toDF("id", "other")
    around = ends.join(distinct.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("others"))
    groups = components(links).withColumnRenamed("id", "group_id")
    known = distinct.join(around, "id", "left").join(groups, F.col("id") == F.col("group_id"), "left").select(
        "identity", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    found = rows.select("vec_id", "identity").join(stored(known, "known"), "identity", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _candidates(chosen: DataFrame) -> DataFrame:
    """Pairs that meet in a bucket, each once."""
    buckets = stored(chosen.mapInArrow(_dealer(chosen.count()), "id long, label string, size int, spot long, own boolean"), "buckets")
    keys = ["label", "size", "spot"]
    pairs = buckets.where("own").select(*keys, F.col("id").alias("a")).join(buckets.select(*keys, F.col("id").alias("b")), keys).where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    for end in "ab":
        pairs = pairs.join(chosen.select(F.col("id").alias(end), F.col("vector").alias(f"vector_{end}")), end)
    return pairs.mapInArrow(_close, "a long, b long")


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            starts = np.cumsum([0, *pc.list_value_length(batch["vector_a"]).to_numpy()[:-1]])
            a, b = (batch[f"vector_{end}"].flatten().to_numpy() for end in "ab")
            inner, size_a, size_b = (np.add.reduceat(x, starts) for x in (a * b, a * a, b * b))
            yield batch.select(["a", "b"]).filter(pa.array(inner / (np.sqrt(size_a) * np.sqrt(size_b)) >= LEAST_COSINE))


def rotations_for(count: int, axes: int) -> int:
    """Rotations that make a bucket if ``count`` vectors are to share the buckets of a table."""
    rotations = 2
    while count > FULL_BUCKET * axes ** rotations:
        rotations += 1
    return rotations


def _dealer(count: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The buckets of each vector: its own, and those where it looks for others."""
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = own["vector"].flatten().to_numpy().reshape(len(own), size)
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                for spot, first in spots(vectors, count):
                    yield pa.RecordBatch.from_arrays([
                        own["id"], own["label"].cast(pa.string()), pa.array(np.full(len(own), size, np.int32)), pa.array(spot),
                        pa.array(np.full(len(own), first))], ["id", "label", "size", "spot", "own"])

    return deal


def spots(vectors: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, bool]]:
    """A bucket of each vector at a time, and whether it is the one that the vector is stored in."""
    random = np.random.default_rng(SEED)
    for table in range(TABLES):
        axes = _axes(vectors.shape[1])
        turned = [_closest_axes(vectors, random) for _ in range(rotations_for(count, axes))]
        for choice in product(range(PROBES), repeat=len(turned)):
            spot = np.full(len(vectors), table, np.int64)
            for closest, i in zip(turned, choice):
                spot = spot * axes + closest[:, i]
            yield spot, not any(choice)


def _axes(size: int) -> int:
    """Axes of a rotation, in both directions."""
    return 2 << (max(PROBES, size) - 1).bit_length()


def _closest_axes(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The axes that each vector is closest to after a random rotation, closest first."""
    turned = np.zeros((len(vectors), _axes(vectors.shape[1]) // 2))
    turned[:, :vectors.shape[1]] = vectors
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], turned.shape[1])
        step = 1
        while step < turned.shape[1]:
            halves = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(turned), -1)
            step *= 2
    order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
    return 2 * order + (np.take_along_axis(turned, order, 1) < 0)
