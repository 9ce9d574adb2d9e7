"""Region walks, port networks, cheapest routes and approximate answers.

Graph jobs are checked against recursive SQL or a brute-force shortest-path
computation on small graphs built here; approximate jobs against the exact
values they approximate, within the error they promise.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from boxrate.operators import networks, pricing
from boxrate.plans import batch
from tests.compare import assert_matches_sql
from tests.conftest import duck_over

SQL_CASES = [
    (batch.port_network_components, networks.PORT_NETWORK_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_over(sf_small), sql)


def _brute_force_routes(edges):
    """All-pairs least cost, then fewest legs, by enumerating simple paths."""
    nodes = sorted({n for e in edges for n in e[:2]})
    w = {}
    for a, b, c in edges:
        if a != b and c > 0:
            w[(a, b)] = min(c, w.get((a, b), math.inf))
    best = {}
    for length in range(1, len(nodes)):
        for path in itertools.permutations(nodes, length + 1):
            legs = list(zip(path, path[1:]))
            if all(leg in w for leg in legs):
                cost = sum(w[leg] for leg in legs)
                key = (path[0], path[-1])
                if key not in best or (cost, length) < best[key]:
                    best[key] = (cost, length)
    return best


def test_cheapest_routes_match_brute_force(spark):
    # Small made-up graph with a cheaper two-leg route, a tie, a cycle and a parallel edge.
    edges = [(1, 2, 10.0), (2, 3, 10.0), (1, 3, 25.0), (3, 1, 1.0), (1, 4, 5.0), (4, 3, 15.0),
             (2, 5, 1.0), (5, 2, 1.0), (6, 6, 3.0), (1, 2, 12.0), (7, 8, -1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {(r.origin, r.destination): (r.cost, r.legs) for r in networks.cheapest_routes(df).collect()}
    assert got == _brute_force_routes(edges)


def test_port_components_on_built_graph(spark):
    ports = spark.createDataFrame([(i, f"P{i:04d}", "r", f"Port {i}", "C", "CC") for i in (1, 2, 3, 4, 5, 9)],
                                  "port_id long, port_code string, region_slug string, port_name string, "
                                  "port_country string, country_code string")
    contracts = spark.createDataFrame([(1, 2), (3, 2), (4, 4), (5, 77), (9, 5)],
                                      "origin_port_id long, destination_port_id long")
    got = {r.port_id: (r.component_id, r.component_size)
           for r in networks.port_network_components(contracts, ports).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 9: (5, 2)}


def _exact_groups(spark, folder, keys):
    totals = pricing.contract_values(batch.daily_contract_totals(spark, folder))
    grouped = totals.groupBy(*keys).agg(F.sort_array(F.collect_list("total_charge_usd")).alias("v"))
    return {tuple(r[k] for k in keys): r.v for r in grouped.collect()}


def test_approx_lane_medians_within_rank_error(spark, sf_small):
    exact = _exact_groups(spark, sf_small, pricing.LANE_DAY_KEY)
    got = batch.approx_lane_medians(spark, sf_small).collect()
    assert len(got) == len(exact)
    for r in got:
        v = exact[(r.estimation_date, r.lane_id, r.equipment_id)]
        n = len(v)
        assert r.contracts == n
        ranks = [i + 1 for i, x in enumerate(v) if x == r.approx_median or (math.isnan(x) and math.isnan(r.approx_median))]
        assert any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in ranks)


def test_approx_lane_contributors_close_to_exact(spark, sf_small):
    exact = {(r.estimation_date, r.lane_id, r.equipment_id): (r.company_coverage, r.supplier_coverage)
             for r in batch.lane_coverage(spark, sf_small).collect()}
    got = batch.approx_lane_contributors(spark, sf_small).collect()
    assert len(got) == len(exact)
    for r in got:
        c, s = exact[(r.estimation_date, r.lane_id, r.equipment_id)]
        for approx_n, n in ((r.approx_companies, c), (r.approx_suppliers, s)):
            assert approx_n == n if n <= 20 else abs(approx_n - n) <= 0.05 * n


def test_stratified_sample_counts_membership_and_seed(spark, sf_small):
    staged = batch.stage_datapoints(spark, sf_small)
    sample = batch.stratified_contract_sample(spark, sf_small, seed=7)
    n_by = {(r.lane_id, r.equipment_id): r["count"] for r in staged.groupBy("lane_id", "equipment_id").count().collect()}
    s_by = {(r.lane_id, r.equipment_id): r["count"] for r in sample.groupBy("lane_id", "equipment_id").count().collect()}
    assert s_by == {k: min(n, 20) for k, n in n_by.items()}
    assert sample.join(staged.select(*sample.columns).distinct(), sample.columns, "left_anti").count() == 0
    again = batch.stratified_contract_sample(spark, sf_small, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_stratified_sample_spreads_a_hot_stratum(spark):
    rows = spark.range(5000).select(F.col("id").alias("datapoint_id"), F.lit("000100002").alias("lane_id"),
                                    F.lit(2).alias("equipment_id"), F.lit(1).alias("company_id"),
                                    F.lit(1).alias("supplier_id"), F.lit(dt.date(2021, 1, 1)).alias("valid_from_date"),
                                    F.lit(dt.date(2021, 1, 2)).alias("valid_to_date"), F.lit(1).alias("copies"))
    from boxrate.operators import approx
    got = approx.stratified_contract_sample(rows, per_stratum=20, seed=1).collect()
    assert len(got) == 20 and len({r.datapoint_id for r in got}) == 20
