"""Cluster vectors around centroids in whole numbers, so that every run gives the same clusters.

Components become integers, and centroids are sent to the tasks as literals in each
vector's expression. Sums over a cluster are combined before they are shuffled, so a
round moves one row per cluster and task, however many vectors a cluster has.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxrate.llm.scratch import stored

#: Steps for each unit of a component.
SCALE = 1024
#: Components from this size on could give distances beyond 64 bits.
COMPONENT_BOUND = 1 << 17


def clustered(vectors: DataFrame, dimensions: int, clusters: int, rounds: int, seed: int) -> DataFrame:
    """Clusters of the rows of ``vectors`` (``vec_id``, ``embedding``; others are ignored).

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps of 1/1024),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all;
    null beyond 64 bits) and ``centroid_sha256``. Vectors that are null, have another
    number of components, or hold null, non-finite or very large ones are left out. The
    first centroids are the vectors whose ids have the smallest hashes; null ids come
    last. Repeated rows are vectors of their own. With fewer vectors than ``clusters``,
    there are as many clusters as vectors.
    """
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < COMPONENT_BOUND))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = stored(vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", numbers.alias("numbers")), "numbers")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r["numbers"] for r in rows.orderBy(drawn.asc_nulls_last(), "numbers").limit(clusters).collect()]
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    found = rows.select("vec_id", _nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select("vec_id", "cluster", "distance", _by_cluster([inertia.get(i) for i in range(len(centroids))], "long").alias("cluster_inertia"),
                        F.lit(total).cast("long").alias("inertia"), _by_cluster(digests, "string").alias("centroid_sha256"))


def _nearest(centroids: Sequence[Sequence[int]]) -> Column:
    """``distance`` and ``cluster`` of the closest centroid; of equally close ones, the first."""
    def distance(centroid: Sequence[int]) -> Column:
        squares = F.zip_with("numbers", _long_array(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    near = [F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return F.array_min(F.array(*near)) if near else F.lit(None).cast("struct<distance: long, cluster: int>")


def _moved(rows: DataFrame, centroids: Sequence[Sequence[int]]) -> list[Sequence[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    if not centroids:
        return []
    sums = [F.sum(F.col("numbers")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    near = rows.select(_nearest(centroids)["cluster"].alias("cluster"), "numbers")
    moved = list(centroids)
    for row in near.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return moved


def _long_array(values: Sequence[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<long>")


def _by_cluster(values: Sequence, kind: str) -> Column:
    return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
