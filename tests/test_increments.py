"""Hand-worked increments: contracts with rows on two lanes, interrupted runs and reversed ranges.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxrate.operators import diagnostics, networks, pricing
from boxrate.operators.inputs import StagedInputs
from boxrate.params import Params
from boxrate.plans import batch, pipeline
from boxrate.sources.tables import FeedTables
from boxrate.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows

D1, D2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
TWO_DAYS = Params(start_date=D1, end_date=D2)


def _tables(spark, last_file: int) -> FeedTables:
    """Contract 1 has a row on lane 1-2 for both days and one on lane 1-3 for the first day."""
    made = dt.datetime(2021, 2, 1)
    contracts = [(1, made, 1, 2, D1, D2, 1, 1, 2, 1), (1, made, 1, 3, D1, D1, 1, 1, 2, 1), (2, made, 1, 3, D1, D2, 2, 1, 2, 1),
                 (3, made, 1, 2, D1, D2, 3, 2, 2, 2)]
    charges = [(1, "USD", 100.0, 1), (2, "USD", 50.0, 1), (3, "USD", 10.0, 2)]
    datapoints = spark.createDataFrame(contracts, "d_id long, created timestamp_ntz, origin_pid long, destination_pid long, valid_from date, valid_to date, company_id int, supplier_id int, equipment_id int, file_no int")
    return FeedTables(
        datapoints.where(F.col("file_no") <= last_file),
        spark.createDataFrame(charges, "d_id long, currency string, charge_value double, file_no int").where(F.col("file_no") <= last_file),
        spark.createDataFrame([(d, "USD", 1.0) for d in (D1, D2)], "day date, currency string, rate double"),
        spark.createDataFrame([(p, f"AA{p}", "r", f"Port {p}", "A", "AA") for p in (1, 2, 3, 12345)], "pid long, code string, slug string, name string, country string, country_code string"),
        spark.createDataFrame([("r", "R", None)], "slug string, name string, parent string"))


@pytest.mark.parametrize("hot_rows", [None, 0, 1, 2_000_000])
def test_contract_on_two_lanes_is_priced_whole_at_every_size(spark, hot_rows):
    prices = pricing.daily_lane_prices(StagedInputs.from_raw(_tables(spark, 2)), TWO_DAYS, hot_rows).collect()
    found = {(r["estimation_date"], r["lane_id"]): (r["avg_charge_usd"], r["median_charge_usd"]) for r in prices}
    # Both rows of contract 1 are valid on the first day, so its total is 200 then and 100 after.
    assert len(prices) == 4 and found == {(D1, "000100002"): (105.0, 105.0), (D1, "000100003"): (125.0, 125.0),
                                          (D2, "000100002"): (55.0, 55.0), (D2, "000100003"): (75.0, 75.0)}


def test_upsert_equals_a_full_rebuild(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.setup()
    after = StagedInputs.from_raw(_tables(spark, 2))
    wh.price_table.replace(pricing.daily_lane_prices(StagedInputs.from_raw(_tables(spark, 1)), TWO_DAYS))
    new = spark.createDataFrame([(3,)], "datapoint_id long")
    merged = pipeline.upsert_prices(wh, after, new, new, TWO_DAYS)
    assert_same_rows(collect_rows(merged), collect_rows(pricing.daily_lane_prices(after, TWO_DAYS)))


def test_reversed_range_has_no_missing_rates(spark):
    staged = StagedInputs.from_raw(_tables(spark, 2))
    assert diagnostics.missing_exchange_rates(staged, Params(start_date=D1, end_date=dt.date(2021, 3, 4))).count() == 2
    assert diagnostics.missing_exchange_rates(staged, Params(start_date=D2, end_date=D1)).count() == 0


def test_every_staged_port_has_a_network(spark):
    staged = StagedInputs.from_raw(_tables(spark, 2))
    found = networks.port_network_components(staged.datapoints, staged.ports).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (12345, 12345, 1)}


def test_file_gaps(spark):
    log = [(1, "charges", n) for n in (3, 4, 8, 8)] + [(1, "datapoints", 1), (1, "datapoints", 2), (2, "charges", 2), (None, "charges", 9), (2, None, 9), (2, "charges", None)]
    found = diagnostics.feed_file_gaps(spark.createDataFrame(log, "sender_id long, feed string, file_no int")).collect()
    assert sorted(map(tuple, found)) == [(1, "charges", 1, 2), (1, "charges", 5, 7), (2, "charges", 1, 1)]


def test_contracts_of_touched_lanes_are_staged_once(spark, sf_small):
    staged = batch.staged_inputs(spark, sf_small)
    keys = spark.createDataFrame([("082102349", 2)], "lane_id string, equipment_id int")
    scans = [df._jdf.queryExecution().executedPlan().toString().count("FileScan")
             for df in (staged.datapoints, pipeline.contracts_on_lanes(staged, keys).datapoints)]
    assert scans[0] == scans[1]
