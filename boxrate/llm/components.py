"""Connected components of links between rows, by alternating star contractions.

Every step is an aggregation and a join, so a vertex with very many links is
spread over tasks: minima combine before the shuffle, and Spark splits the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``id``, ``component_id`` for every row of ``links`` (``a``, ``b``): the smallest id within reach.

    Repeated links, links in both directions and links of a row to itself are
    allowed; a link with a null end is ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while state != (state := _state(edges)):
        edges = stored(_small_stars(_large_stars(edges)), "links")
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_stars(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each vertex to the least vertex next to it."""
    ends = edges.select(F.col("high").alias("low"), F.col("low").alias("other")).union(edges.select("low", F.col("low").alias("other")))
    least = ends.groupBy("low").agg(F.min("other").alias("least"))
    return edges.join(least, "low").select("high", F.col("least").alias("low")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of each vertex, and itself, to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
