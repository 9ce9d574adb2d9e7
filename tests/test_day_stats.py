"""Statistics of contract-days come from arrays of whole groups, so contract-days are never rows that Spark sorts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from boxrate.plans import batch

JOBS = {
    "prices": "daily_lane_prices",
    "roll-up": "region_rollup_prices",
    "ports": "port_outbound_prices",
    "medians": "hot_lane_exact_medians",
    "coverage": "lane_coverage",
    "approximate medians": "approx_lane_medians",
    "approximate quantiles": "approx_region_pair_quantiles",
}


@pytest.mark.parametrize("name", JOBS)
def test_contract_days_are_never_written_out_as_rows(spark, sf_small, name):
    plan = getattr(batch, JOBS[name])(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "explode(sequence(day_lo" not in plan
