"""Exact medians for hot lane-days: the bucketed rank search equals the single aggregation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from boxrate.operators import pricing
from boxrate.operators.quantiles import percentile_cont, split_percentiles
from boxrate.params import Params
from boxrate.plans import batch
from tests.compare import assert_same_rows, collect_rows


def test_split_percentiles_exact_with_duplicates(spark):
    rng = random.Random(3)
    rows = []
    for g, n in enumerate([1, 2, 7, 900, 3000]):
        rows += [(g, rng.choice([rng.random() * 1000, 5.0, 7.5, float(rng.randint(0, 3))])) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v double")
    sizes = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    qs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    exact = df.groupBy("g").agg(*[percentile_cont("v", q).alias(k) for k, q in qs.items()])
    got = split_percentiles(df, sizes, ["g"], "v", qs, hot_rows=3, buckets=16)
    assert_same_rows(collect_rows(got.select("g", *qs)), collect_rows(exact))


def test_hot_lanes_priced_like_ordinary_lanes(spark, sf_small):
    staged = batch.staged_inputs(spark, sf_small)
    assert pricing.has_hot_group(staged, 20) and not pricing.has_hot_group(staged, 10**6, pooled=True)
    forced = pricing.daily_lane_prices(staged, Params(), hot_group_rows=20)
    single = pricing.daily_lane_prices(staged, Params(), hot_group_rows=None)
    assert_same_rows(collect_rows(forced), collect_rows(single))


@pytest.fixture(scope="module")
def priced(spark, sf_small):
    staged = batch.staged_inputs(spark, sf_small)
    return staged, pricing.daily_contract_totals(staged, Params()).cache()
