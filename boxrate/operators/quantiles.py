"""Exact grouped percentiles with linear interpolation (PERCENTILE_CONT).

For a group with sorted values v1..vn and quantile q, the result sits at
position 1 + q(n - 1), interpolating linearly between its neighbours. Nulls are
not values; a group without values gives null.

``percentile_cont`` is an aggregate expression for use inside an existing
``groupBy(...).agg(...)``: Spark keeps a per-group map of distinct values with
counts, merged across map-side partial aggregates, so repeated values cost one
entry each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentile_cont(value: Column | str, q: float) -> Column:
    """Exact interpolated ``q``-quantile of the non-null values of a group."""
    col = F.col(value) if isinstance(value, str) else value
    return F.percentile(col, F.lit(float(q)))


def with_period(df: DataFrame, keys: list[str]) -> list[str]:
    """``keys``, and the ``period`` that contract-days are partitioned by, if ``df`` has it.

    A day lies in one period, so the groups stay the same, but need no shuffle.
    """
    return [*keys, "period"] if "period" in df.columns and "period" not in keys else keys


def group_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                      others: list[Column], hot_rows: int | None = None) -> DataFrame:
    """One row per group of ``keys`` (not null) with exact percentiles of ``value`` and the aggregates ``others``.

    With ``hot_rows`` set, groups with more values than that are ranked in slices
    (below), so no task holds such a group whole. ``df`` is then read several times
    and should be stored. ``None`` computes everything in one aggregation.
    """
    dealt = with_period(df, keys)
    if dealt != keys:
        return group_percentiles(df, dealt, value, quantiles, others, hot_rows).drop("period")
    if hot_rows is None:
        return df.groupBy(*keys).agg(*others, *[percentile_cont(value, q).alias(name) for name, q in quantiles.items()])
    main = df.groupBy(*keys).agg(*others, F.count(value).alias("_values"))
    values = df.where(F.col(value).isNotNull()).select(*keys, value)
    found = split_percentiles(values, main.select(*keys, F.col("_values").alias("n")), keys, value, quantiles, hot_rows)
    return main.drop("_values").join(found, keys, "left")


# ---------------------------------------------------------------------------
# Exact percentiles for groups too large for one task.
#
# ``percentile`` keeps every distinct value of a group in one task's memory,
# which fails for a hot group (one lane-day holding a large share of all
# contract-days). Groups above ``hot_rows`` values take a rank search
# instead, in which no step handles more than a bounded slice of a group:
#
# 1. values are collapsed to (value, count) pairs by a map-side aggregation;
# 2. a quantile sketch per group (bounded memory) cuts its values into about
#    ``buckets`` ranges of similar size;
# 3. counts per (group, bucket) and a running sum over at most ``buckets``
#    rows per group locate the bucket holding each wanted rank;
# 4. only those buckets (about n / buckets values each) are ranked exactly.


DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_BUCKETS = 1024


def _targets(sizes: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Per hot group and quantile: the two ranks (1-based) to interpolate between."""
    pos = [F.struct(F.lit(name).alias("q"), (F.lit(1.0) + F.lit(float(q)) * (F.col("n") - 1)).alias("pos"))
           for name, q in quantiles.items()]
    per_q = sizes.select(*keys, "n", F.explode(F.array(*pos)).alias("t")).select(*keys, "n", "t.q", "t.pos")
    ranks = F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long"))
    return per_q.select(*keys, "q", "pos", F.explode(ranks).alias("rank")).distinct()


def hot_group_percentiles(values: DataFrame, sizes: DataFrame, keys: list[str], value: str,
                          quantiles: dict[str, float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact interpolated percentiles of ``value`` for the groups listed in ``sizes`` (keys, n)."""
    pairs = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    # Edges cut the group's distinct values into ranges of similar size, so
    # each bucket holds about 1/buckets of the distinct values to rank.
    fractions = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    edges = pairs.groupBy(*keys).agg(F.percentile_approx(value, fractions, 10 * buckets).alias("edges"))
    bucketed = pairs.join(edges, keys).select(
        *keys, value, "c", F.size(F.filter("edges", lambda e: e < F.col(value))).alias("b"))
    per_bucket = bucketed.groupBy(*keys, "b").agg(F.sum("c").alias("bc"))
    run = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    ranges = per_bucket.withColumn("last_rank", F.sum("bc").over(run)).withColumn(
        "first_rank", F.col("last_rank") - F.col("bc") + 1)
    targets = _targets(sizes, keys, quantiles)
    located = (targets.join(ranges, keys)
               .where((F.col("first_rank") <= F.col("rank")) & (F.col("rank") <= F.col("last_rank")))
               .select(*keys, "q", "pos", "rank", "b", (F.col("rank") - F.col("first_rank") + 1).alias("local")))
    wanted = located.select(*keys, "b").distinct()
    in_bucket = bucketed.join(wanted, [*keys, "b"], "left_semi")
    w = Window.partitionBy(*keys, "b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = in_bucket.withColumn("upto", F.sum("c").over(w)).withColumn("from", F.col("upto") - F.col("c") + 1)
    picked = (located.join(ranked, [*keys, "b"])
              .where((F.col("from") <= F.col("local")) & (F.col("local") <= F.col("upto")))
              .select(*keys, "q", "pos", "rank", F.col(value).alias("v")))
    per_q = picked.groupBy(*keys, "q", "pos").agg(F.min_by("v", "rank").alias("v_lo"), F.max_by("v", "rank").alias("v_hi"))
    result = per_q.select(*keys, "q", (F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo")))
                          .alias("r"))
    return result.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == F.lit(name), F.col("r"))).alias(name)
                                       for name in quantiles])


def split_percentiles(values: DataFrame, sizes: DataFrame, keys: list[str], value: str,
                      quantiles: dict[str, float], hot_rows: int = DEFAULT_HOT_ROWS,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact interpolated percentiles for every group, splitting off groups above ``hot_rows`` values.

    ``values`` holds the non-null values (keys and ``value``); ``sizes`` the
    value count ``n`` per group. Ordinary groups use ``percentile`` in one
    aggregation; hot groups (at most ``len(values) / hot_rows`` of them) use
    the bucketed rank search. Both are exact.
    """
    hot = sizes.where(F.col("n") > F.lit(hot_rows)).select(*keys, "n")
    cold = (values.join(hot.select(*keys), keys, "left_anti").groupBy(*keys)
            .agg(*[percentile_cont(value, q).alias(name) for name, q in quantiles.items()]))
    hot_values = values.join(hot.select(*keys), keys, "left_semi")
    return cold.unionByName(hot_group_percentiles(hot_values, hot, keys, value, quantiles, buckets))
