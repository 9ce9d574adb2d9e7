"""Edge cases of staging and pricing on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from boxrate.operators import pricing, staging
from boxrate.operators.inputs import StagedInputs
from boxrate.params import Params
from boxrate.sources.tables import FeedTables

D = dt.date(2021, 3, 1)
DP_SCHEMA = ("d_id long, created timestamp_ntz, origin_pid long, destination_pid long, valid_from date, "
             "valid_to date, company_id int, supplier_id int, equipment_id int, file_no int")
CH_SCHEMA = "d_id long, currency string, charge_value double, file_no int"
RATE_SCHEMA = "day date, currency string, rate double"
PORT_SCHEMA = "pid long, code string, slug string, name string, country string, country_code string"
REGION_SCHEMA = "slug string, name string, parent string"


def _tables(spark, dps, charges, rates):
    ports = [(12, "AAONE", "north", "One", "A", "AA"), (345, "BBTWO", "south", "Two", "B", "BB")]
    return FeedTables(spark.createDataFrame(dps, DP_SCHEMA), spark.createDataFrame(charges, CH_SCHEMA),
                      spark.createDataFrame(rates, RATE_SCHEMA), spark.createDataFrame(ports, PORT_SCHEMA),
                      spark.createDataFrame([("north", "North", None), ("south", "South", None)], REGION_SCHEMA))


def _dp(i, company=1, origin=12, dest=345, lo=D, hi=D, file_no=1):
    return (i, dt.datetime(2021, 2, 1, 9), origin, dest, lo, hi, company, 1, 2, file_no)


def test_start_after_end_gives_no_rows(spark):
    raw = _tables(spark, [_dp(1)], [(1, "USD", 10.0, 1)], [(D, "USD", 1.0)])
    params = Params(start_date=dt.date(2021, 3, 5), end_date=dt.date(2021, 3, 1))
    staged = StagedInputs.from_raw(raw)
    assert pricing.daily_contract_totals(staged, params).count() == 0
    assert pricing.daily_lane_prices(staged, params).count() == 0


def test_zero_rate_gives_null_total_but_counts_for_coverage(spark):
    raw = _tables(spark, [_dp(1, company=1), _dp(2, company=2)],
                  [(1, "EUR", 10.0, 1), (2, "USD", 30.0, 1)], [(D, "EUR", 0.0), (D, "USD", 1.0)])
    params = Params(start_date=D, end_date=D)
    staged = StagedInputs.from_raw(raw)
    totals = {r.datapoint_id: r.total_charge_usd for r in pricing.daily_contract_totals(staged, params).collect()}
    assert totals == {1: None, 2: 30.0}
    cov = pricing.lane_coverage(pricing.daily_contract_totals(staged, params)).collect()
    assert [(r.company_coverage, r.supplier_coverage) for r in cov] == [(2, 1)]
    prices = pricing.daily_lane_prices(staged, params).collect()
    assert [(r.avg_charge_usd, r.median_charge_usd) for r in prices] == [(30.0, 30.0)]


def test_repeated_rate_counts_the_line_twice(spark):
    raw = _tables(spark, [_dp(1)], [(1, "EUR", 10.0, 1)], [(D, "EUR", 0.5), (D, "EUR", 0.5)])
    params = Params(start_date=D, end_date=D)
    totals = pricing.daily_contract_totals(StagedInputs.from_raw(raw), params).collect()
    assert [r.total_charge_usd for r in totals] == [40.0]


def test_long_port_ids_are_cut_to_four_digits(spark):
    df = spark.createDataFrame([_dp(1, origin=12345, dest=7)], DP_SCHEMA)
    assert [r.lane_id for r in staging.stage_datapoints(df).collect()] == ["123400007"]


def test_nan_and_negative_charges_survive_staging(spark):
    df = spark.createDataFrame([(1, "USD", float("nan"), 1), (1, "EUR", -5.0, 1), (2, None, 3.0, 1)], CH_SCHEMA)
    got = sorted((r.currency, r.charge_value) for r in staging.stage_charges(df).collect())
    assert got[0] == ("EUR", -5.0) and got[1][0] == "USD" and math.isnan(got[1][1]) and len(got) == 2


def test_identical_copies_multiply_totals_and_rows(spark):
    raw = _tables(spark, [_dp(1), _dp(1), _dp(1, company=9, file_no=2)], [(1, "USD", 10.0, 1)], [(D, "USD", 1.0)])
    params = Params(start_date=D, end_date=D)
    totals = pricing.daily_contract_totals(StagedInputs.from_raw(raw), params).collect()
    assert sorted((r.company_id, r.total_charge_usd) for r in totals) == [(1, 20.0), (1, 20.0)]


def test_unknown_parameter_names_are_rejected():
    with pytest.raises(ValueError):
        Params.of(company_coverage=3)
    assert Params.of(company_coverage_ok=3).company_coverage_ok == 3


def test_later_line_in_staged_currency_is_lost(spark):
    df = spark.createDataFrame([(3, "USD", 400.0, 1), (3, "USD", 77.0, 2), (3, "EUR", 25.0, 2)], CH_SCHEMA)
    assert sorted((r.currency, r.charge_value) for r in staging.stage_charges(df).collect()) == [
        ("EUR", 25.0), ("USD", 400.0)]
    lost = [(r.currency, r.charge_value, r.file_no) for r in staging.late_charge_lines(df).collect()]
    assert lost == [("USD", 77.0, 2)]
