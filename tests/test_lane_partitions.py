"""Contracts are dealt by lane before their days are expanded, so contract-days are not shuffled."""

from __future__ import annotations

import datetime as dt

import pytest

from boxrate.operators import pricing
from boxrate.operators.inputs import StagedInputs
from boxrate.params import Params
from boxrate.sources.tables import FeedTables


@pytest.fixture(scope="module")
def staged(spark):
    """One made-up contract, sent as two rows with different validity in one file."""
    made, first, last = dt.datetime(2021, 1, 5), dt.date(2021, 1, 30), dt.date(2021, 2, 2)
    rows = [(1, made, 10, 20, first, last, 7, 8, 2, 1), (1, made, 10, 20, dt.date(2021, 2, 1), dt.date(2021, 2, 1), 7, 8, 2, 1)]
    days = [first + dt.timedelta(days=i) for i in range(4)]
    return StagedInputs.from_raw(FeedTables(
        spark.createDataFrame(rows, "d_id long, created timestamp_ntz, origin_pid long, destination_pid long, valid_from date, "
                                    "valid_to date, company_id long, supplier_id long, equipment_id int, file_no int"),
        spark.createDataFrame([(1, "USD", 100.0, 1)], "d_id long, currency string, charge_value double, file_no int"),
        spark.createDataFrame([(day, "USD", 1.0) for day in days], "day date, currency string, rate double"),
        spark.createDataFrame([], "pid long, code string, slug string, name string, country string, country_code string"),
        spark.createDataFrame([], "slug string, name string, parent string")))


def test_each_row_of_a_contract_gets_the_total_of_all_valid_rows(staged):
    rows = pricing.daily_contract_totals(staged, Params()).collect()
    totals = sorted((r["estimation_date"].isoformat(), r["total_charge_usd"]) for r in rows)
    assert totals == [(day, usd) for day, usd in (("2021-01-30", 100.0), ("2021-01-31", 100.0), ("2021-02-01", 200.0), ("2021-02-02", 100.0)) for _ in range(2)]
