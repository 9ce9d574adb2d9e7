"""Clusters of vectors against a plain computation in Python's whole numbers."""

from __future__ import annotations

import math
import random
from hashlib import sha256

from boxrate.llm import centroids


def _expected(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    means = [v for _, v in sorted(rows, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(means))
    for _ in range(rounds):
        own = [[] for _ in means]
        for _, v in rows:
            own[near(v)[1]].append(v)
        means = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for c, vs in zip(means, own)]
    found = [(i, *near(v)) for i, v in rows]
    inertia = [sum(d for _, d, k in found if k == c) for c in range(len(means))]
    return sorted((i, k, d, inertia[k], sum(inertia), sha256(",".join(map(str, means[k])).encode()).hexdigest()) for i, d, k in found)


def test_clusters_equal_a_plain_computation(spark):
    made = random.Random(4)
    rows = [(i, [made.gauss(i % 3, 0.4) for _ in range(5)]) for i in range(90)] + [(200 + i, [0.5, -0.25, 0.0, 1.0, -1.0]) for i in range(9)]
    odd = [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0] * 6), (904, [None] * 5), (905, [math.nan] * 5), (906, [math.inf, 0.0, 0.0, 0.0, 0.0]), (907, [1e300] * 5)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    assert sorted(map(tuple, centroids.clustered(frame, 5, 4, 6, 3).collect())) == _expected(rows, 4, 6)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = centroids.clustered(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], schema), 2, 8, 3, 3).collect()
    assert len({r["cluster"] for r in few}) == 2 and all(r["inertia"] == 0 for r in few)
    same = centroids.clustered(spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0])], schema), 2, 8, 3, 3).collect()
    assert [(r["cluster"], r["distance"]) for r in same] == [(0, 0)] * 2
    assert centroids.clustered(spark.createDataFrame([], schema), 2, 8, 3, 3).collect() == []
