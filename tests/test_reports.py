"""Lookups, diagnostics and analytics jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from boxrate.operators import analytics, checks, coverage, diagnostics, feed_quality, lookups, moves, rate_gaps
from boxrate.plans import batch
from tests.compare import assert_matches_sql
from tests.conftest import duck_over

CASES = [
    (batch.trusted_daily_prices, lookups.TRUSTED_DAILY_PRICES_SQL),
    (batch.prices_for_lane, lookups.PRICES_FOR_LANE_SQL),
    (batch.prices_for_regions, lookups.PRICES_FOR_REGIONS_SQL),
    (batch.trusted_days, lookups.TRUSTED_DAYS_SQL),
    (batch.trusted_day_counts, lookups.TRUSTED_DAY_COUNTS_SQL),
    (batch.untrusted_lane_reasons, lookups.UNTRUSTED_LANE_REASONS_SQL),
    (batch.inverted_validity_contracts, diagnostics.INVERTED_VALIDITY_CONTRACTS_SQL),
    (batch.unknown_port_lanes, diagnostics.UNKNOWN_PORT_LANES_SQL),
    (batch.dangling_port_regions, diagnostics.DANGLING_PORT_REGIONS_SQL),
    (batch.missing_exchange_rates, diagnostics.MISSING_EXCHANGE_RATES_SQL),
    (batch.feed_file_gaps, diagnostics.FEED_FILE_GAPS_SQL),
    (batch.unpriced_contract_days, diagnostics.UNPRICED_CONTRACT_DAYS_SQL),
    (batch.incremental_vs_rebuild_diff, diagnostics.INCREMENTAL_VS_REBUILD_DIFF_SQL),
    (batch.conflicting_exchange_rates, diagnostics.CONFLICTING_EXCHANGE_RATES_SQL),
    (batch.unmatched_currency_codes, diagnostics.UNMATCHED_CURRENCY_CODES_SQL),
    (batch.null_counts, diagnostics.NULL_COUNTS_SQL),
    (batch.duplicate_values, diagnostics.DUPLICATE_VALUES_SQL),
    (batch.orphan_charges, diagnostics.ORPHAN_CHARGES_SQL),
    (batch.resent_datapoints, diagnostics.RESENT_DATAPOINTS_SQL),
    (batch.lost_late_charges, diagnostics.LOST_LATE_CHARGES_SQL),
    (batch.duplicate_charge_lines, diagnostics.DUPLICATE_CHARGE_LINES_SQL),
    (batch.feed_quality_by_file, feed_quality.FEED_QUALITY_BY_FILE_SQL),
    (batch.covered_lane_periods, coverage.COVERED_LANE_PERIODS_SQL),
    (batch.explain_lane_price_moves, moves.EXPLAIN_LANE_PRICE_MOVES_SQL),
    (batch.missing_rate_price_bias, rate_gaps.MISSING_RATE_PRICE_BIAS_SQL),
    (batch.lane_price_percentiles, analytics.LANE_PRICE_PERCENTILES_SQL),
    (batch.hot_lane_exact_medians, analytics.LANE_DAY_MEDIANS_SQL),
    (batch.company_market_benchmark, analytics.COMPANY_MARKET_BENCHMARK_SQL),
    (batch.coverage_threshold_sweep, analytics.COVERAGE_THRESHOLD_SWEEP_SQL),
    (batch.weekly_lane_prices, analytics.WEEKLY_LANE_PRICES_SQL),
    (batch.monthly_lane_prices, analytics.MONTHLY_LANE_PRICES_SQL),
    (batch.lane_price_changes, analytics.LANE_PRICE_CHANGES_SQL),
    (batch.rolling_lane_prices_7d, analytics.ROLLING_LANE_PRICES_7D_SQL),
    (batch.lane_price_volatility, analytics.LANE_PRICE_VOLATILITY_SQL),
    (batch.lane_price_index, analytics.LANE_PRICE_INDEX_SQL),
    (batch.price_outlier_contracts, analytics.PRICE_OUTLIER_CONTRACTS_SQL),
    (batch.region_pair_daily_prices, analytics.REGION_PAIR_DAILY_PRICES_SQL),
    (batch.port_outbound_prices, analytics.PORT_OUTBOUND_PRICES_SQL),
    (batch.top_lanes_by_contract_days, analytics.TOP_LANES_BY_CONTRACT_DAYS_SQL),
    (batch.currency_mix_by_lane, analytics.CURRENCY_MIX_BY_LANE_SQL),
    (batch.supplier_share_by_lane, analytics.SUPPLIER_SHARE_BY_LANE_SQL),
    (batch.company_activity, analytics.COMPANY_ACTIVITY_SQL),
    (batch.contract_duration_stats, analytics.CONTRACT_DURATION_STATS_SQL),
    (batch.contract_lead_times, analytics.CONTRACT_LEAD_TIMES_SQL),
    (batch.usd_charge_volume_by_month, analytics.USD_CHARGE_VOLUME_BY_MONTH_SQL),
    (batch.equipment_mix_by_lane, analytics.EQUIPMENT_MIX_BY_LANE_SQL),
    (batch.data_quality_report, checks.DATA_QUALITY_REPORT_SQL),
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
