"""Staging and pricing jobs against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import os

import pytest

from boxrate.operators import pricing, staging
from boxrate.plans import batch
from tests.compare import assert_matches_sql
from tests.conftest import duck_over

CASES = [
    (batch.stage_datapoints, staging.STAGE_DATAPOINTS_SQL),
    (batch.stage_charges, staging.STAGE_CHARGES_SQL),
    (batch.stage_ports, staging.STAGE_PORTS_SQL),
    (batch.quarantine_duplicate_ports, staging.QUARANTINE_DUPLICATE_PORTS_SQL),
    (batch.stage_regions, staging.STAGE_REGIONS_SQL),
    (batch.stage_exchange_rates, staging.STAGE_EXCHANGE_RATES_SQL),
    (batch.expand_contract_days, pricing.EXPAND_CONTRACT_DAYS_SQL),
    (batch.converted_charge_lines, pricing.CONVERTED_CHARGE_LINES_SQL),
    (batch.daily_contract_totals, pricing.DAILY_CONTRACT_TOTALS_SQL),
    (batch.lane_coverage, pricing.LANE_COVERAGE_SQL),
    (batch.daily_lane_prices, pricing.DAILY_LANE_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_over(sf_small), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables next to the test data")
    assert_matches_sql(job(spark, odd), duck_over(odd), sql)
