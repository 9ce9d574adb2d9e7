"""Reports on contract-days come from arrays of whole lanes, and equal those from contract-days as rows."""

from __future__ import annotations

import datetime as dt

import pytest

from boxrate.operators import analytics, moves, pricing
from boxrate.operators.inputs import StagedInputs
from boxrate.params import Params
from boxrate.plans import batch
from boxrate.sources.tables import FeedTables
from tests.compare import assert_same_rows, collect_rows

EASY = Params.of(company_coverage_ok=2, supplier_coverage_ok=1)


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up contracts on two lanes over two months: repeated rows, several versions, two currencies, NaN and gaps in the rates."""
    def day(n: int) -> dt.date:
        return dt.date(2021, 1, 20) + dt.timedelta(days=n)

    made, nan = dt.datetime(2021, 1, 5), float("nan")
    rows = [(i, made, 10, 20 + i % 2, day(i % 7), day(i % 7 + 3 + i % 11), 1 + i % 3, 1 + i % 2, 2, 1) for i in range(40)]
    rows += [rows[4], rows[4], (6, made, 10, 20, day(1), day(30), 2, 2, 2, 1), (7, made, 10, 20, day(12), day(13), 3, 2, 2, 1)]
    charges = [(i, "USD", 100.0 + i * i % 37 + (900.0 if i % 13 == 0 else 0.0), 1) for i in range(40) if i != 9]
    charges += [(i, "EUR", 10.0 * i, 1) for i in range(0, 40, 3)] + [(9, "EUR", 5.0, 1), (11, "USD", nan, 2), (15, "SEK", nan, 1)]
    rates = [(day(n), currency, rate + n / 100) for n in range(32) for currency, rate in (("USD", 1.0), ("EUR", 0.8), ("SEK", 9.0)) if (n, currency) != (5, "EUR")]
    ports = [(pid, "c", f"r{pid}", "n", "c", "cc") for pid in (10, 20, 21)]
    return FeedTables(
        spark.createDataFrame(rows, "d_id long, created timestamp_ntz, origin_pid long, destination_pid long, valid_from date, "
                                    "valid_to date, company_id int, supplier_id int, equipment_id int, file_no int"),
        spark.createDataFrame(charges, "d_id long, currency string, charge_value double, file_no int"),
        spark.createDataFrame([*rates, (day(8), "USD", 0.0)], "day date, currency string, rate double"),
        spark.createDataFrame(ports, "pid long, code string, slug string, name string, country string, country_code string"),
        spark.createDataFrame([], "slug string, name string, parent string"))


JOBS = {
    "company_market_benchmark": lambda s, t: analytics.company_market_benchmark(t, s.ports, EASY),
    "price_outlier_contracts": lambda s, t: analytics.price_outlier_contracts(t),
    "weekly_lane_prices": lambda s, t: analytics.weekly_lane_prices(t),
    "monthly_lane_prices": lambda s, t: analytics.monthly_lane_prices(t),
    "explain_lane_price_moves": lambda s, t: moves.explain_lane_price_moves(t),
}


@pytest.mark.parametrize("name", JOBS)
def test_arrays_give_the_same_rows(spark, raw, monkeypatch, name):
    monkeypatch.setattr(batch, "staged_inputs", lambda *_: StagedInputs.from_raw(raw))
    found = getattr(batch, name)(spark, "", EASY)
    staged = StagedInputs.from_raw(raw)
    expected = JOBS[name](staged, pricing.daily_contract_totals(staged, EASY))
    assert found.columns == expected.columns and not expected.isEmpty()
    assert_same_rows(collect_rows(found), collect_rows(expected))


@pytest.mark.parametrize("name", JOBS)
def test_contract_days_do_not_become_rows(spark, raw, monkeypatch, name):
    monkeypatch.setattr(batch, "staged_inputs", lambda *_: StagedInputs.from_raw(raw))
    plan = getattr(batch, name)(spark, "")._jdf.queryExecution().executedPlan().toString()
    assert "explode(sequence(day_lo" not in plan
