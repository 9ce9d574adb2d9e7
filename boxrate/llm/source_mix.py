"""Mix sources to target weights: a token budget spread down a tree of domains, languages and sources.

Each node shares its budget among its children by their weights. A child that has
too few tokens takes all it has, and its siblings share the rest; only what a whole
branch cannot fill goes to the branches beside it. A leaf then reads its documents
in a seeded order of its own for each epoch: whole epochs first, and of the last
one every document that still fits when its turn comes. A document that doesn't fit
is passed over, and one of those is taken at the end if that brings the leaf nearer
its budget.

To keep lists short, the last epoch is dealt into parts. Parts that fit are taken
whole, and what is left is filled from the smallest of the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxrate.llm.scratch import stored

#: Documents in a part of an epoch. Leaves of over a million have as many parts as documents in each.
PART_DOCUMENTS = 1000
WORD = r"[^\x20\x09-\x0D]+"


def mixed_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, epochs: int, seed: int, tokens: Column | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``copies``, the number of epochs that take the row (1 or more; other rows are left out).

    ``levels`` names the columns of the tree from the top; ``weights`` has, by level
    and value, the weights that aren't 1 (0 takes a branch out). ``share`` of all
    tokens is the budget, and no row is taken more than ``epochs`` times. Tokens are
    words unless ``tokens`` counts them otherwise; a null text has none. Nulls in a
    level are a value of their own. Equal rows are taken like any others.
    """
    columns = [c for c in docs.columns if c not in ("n_tokens", "copies")]
    rows = docs.withColumn("n_tokens", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long") if tokens is None else F.coalesce(tokens, F.lit(0)))
    leaves = leaf_budgets(stored(rows.groupBy(*levels).agg(F.sum("n_tokens").alias("available"), F.count("*").alias("_docs")), "leaves"), levels, weights, share, epochs)
    leaves = leaves.withColumn("_whole", F.coalesce(F.least(F.floor(F.try_divide("budget", "available")), F.lit(epochs)), F.lit(0)))
    leaves = leaves.withColumn("_parts", F.ceil(F.least(F.col("_docs") / PART_DOCUMENTS, F.sqrt("_docs"))))
    leaves = stored(leaves.withColumn("_rest", F.floor(F.col("budget") - F.col("_whole") * F.col("available"))), "budgets")

    rows = _joined(rows, leaves, levels, ["_whole", "_rest", "_parts"])
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(seed), "_whole", "doc_id")).withColumn("_part", F.pmod("_draw", "_parts"))
    parts = rows.groupBy(*levels, "_rest", "_part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.groupBy(*levels).agg(F.sort_array(F.collect_list(F.struct("_part", "n"))).alias("items"), F.max("_rest").alias("room"))
    parts = stored(parts.select(*levels, F.inline(_with(_filled(F.col("items"), F.col("room")), _part_states))), "parts")

    rows = _joined(rows, parts, [*levels, "_part"], ["_taken", "_left"])
    others = rows.where("_left is null").drop("_left")
    order = ["_draw", "doc_id", "n_tokens"]
    last = rows.where("_left is not null").withColumn("_place", F.row_number().over(Window.partitionBy(*levels).orderBy(*order)) - 1)
    picked = last.groupBy(*levels).agg(F.sort_array(F.collect_list(F.struct(*order[:2], F.col("n_tokens").alias("n")))).alias("items"), F.max("_left").alias("room"))
    picked = stored(picked.select(*levels, F.posexplode(_with(_filled(F.col("items"), F.col("room")), _nearest)).alias("_place", "_taken")), "picked")
    last = _joined(last.drop("_taken", "_left"), picked, [*levels, "_place"], ["_taken"]).drop("_place")
    copies = F.least(F.col("_whole") + F.when(F.col("_rest") > 0, F.col("_taken").cast("int")).otherwise(0), F.lit(epochs)).cast("int")
    return others.unionByName(last).withColumn("copies", copies).where("copies > 0").select(*columns, "n_tokens", "copies")


def _filled(items: Column, room: Column) -> Column:
    """``items`` (each with its tokens ``n``), whether each was ``taken`` in turn because it fitted, and the room that is ``left``."""
    start = F.struct(room.cast("long").alias("left"), F.array().cast("array<boolean>").alias("taken"))

    def take(state: Column, item: Column) -> Column:
        fits = item["n"] <= state["left"]
        return F.struct((state["left"] - F.when(fits, item["n"]).otherwise(0)).alias("left"), F.concat(state["taken"], F.array(fits)).alias("taken"))

    return F.aggregate(items, start, take, lambda state: F.struct(items.alias("items"), state["taken"].alias("taken"), state["left"].alias("left")))


def _part_states(found: Column) -> Column:
    """Parts, whether each is taken whole, and for the smallest of the others the room that its documents may fill."""
    passed = F.transform(found["items"], lambda part, i: F.when(~F.get(found["taken"], i), F.struct(part["n"].alias("n"), part["_part"].alias("_part"))))
    return _with(F.array_min(passed), lambda smallest: F.transform(found["items"], lambda part, i: F.struct(
        part["_part"].alias("_part"), F.get(found["taken"], i).alias("_taken"), F.when(part["_part"] == smallest["_part"], found["left"]).alias("_left"))))


def _nearest(found: Column) -> Column:
    """Whether each document is taken, with one more if the leaf then misses its budget by less."""
    nearer = F.transform(found["items"], lambda doc, i: F.when(~F.get(found["taken"], i) & (doc["n"] < 2 * found["left"]), F.struct(doc["n"].alias("n"), i.alias("i"))))
    return _with(F.array_min(nearer), lambda extra: F.transform(found["taken"], lambda taken, i: taken | F.coalesce(extra["i"] == i, F.lit(False))))


def _with(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, epochs: int) -> DataFrame:
    """``leaves`` (``levels``, ``available``) with the ``budget`` of each; a row per leaf, few enough for any join."""
    budgets = leaves.agg((F.sum("available") * share).alias("budget"))
    open_leaf = F.least(F.lit(1.0), *(_weight(level, weights) for level in levels)) > 0
    most = F.when(open_leaf, F.col("available") * epochs).otherwise(0)
    for depth in range(1, len(levels) + 1):
        above, own = list(levels[:depth - 1]), list(levels[:depth])
        nodes = leaves.groupBy(*own).agg(F.sum(most).alias("most")).withColumn("weight", _weight(own[-1], weights))
        nodes = _joined(nodes, budgets, above, ["budget"]) if above else nodes.crossJoin(F.broadcast(budgets))
        order = [F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).asc_nulls_last(), *own]
        smaller = Window.partitionBy(*above).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        larger = Window.partitionBy(*above).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("most").over(smaller), F.lit(0))
        nodes = nodes.withColumn("level", F.try_divide(left, F.sum("weight").over(larger)))
        nodes = nodes.withColumn("full", F.col("most") <= F.col("weight") * F.col("level"))
        level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy(*above))
        own_budget = F.when(F.col("weight") <= 0, 0).when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level)
        budgets = nodes.select(*own, F.coalesce(own_budget, F.lit(0)).cast("double").alias("budget"))
    return _joined(leaves, budgets, levels, ["budget"])


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def _joined(rows: DataFrame, table: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` of the row of ``table`` that has the same keys, where null equals null."""
    named = table.select(*(F.col(k).alias(f"_key_{k}") for k in keys), *columns)
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(named, same, "left").drop(*(f"_key_{k}" for k in keys))
