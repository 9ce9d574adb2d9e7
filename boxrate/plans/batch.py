"""Batch jobs over a folder of input tables, one function per published result.

Each function takes a ``SparkSession`` and the folder that holds the five input
tables (``datapoints``, ``charges``, ``exchange_rates``, ``ports``,
``regions``), stages the feeds and returns the job's result as a lazy
DataFrame. Parameters default to the standard estimation range and
thresholds.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxrate.functions.lanes import lane_destination
from boxrate.operators import (
    analytics,
    approx,
    benchmark,
    checks,
    coverage,
    diagnostics,
    feed_quality,
    forecasting,
    lookups,
    moves,
    networks,
    outliers,
    periods,
    pricing,
    rate_gaps,
    regions,
    staging,
)
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.iterate import cut_lineage
from boxrate.operators.quantiles import DEFAULT_HOT_ROWS
from boxrate.params import Params
from boxrate.sources.tables import FeedTables


def staged_inputs(spark: SparkSession, folder: str) -> StagedInputs:
    return StagedInputs.from_raw(FeedTables.read(spark, folder))


def _with_equipment(staged: StagedInputs, equipment_id: int) -> StagedInputs:
    return pricing.contracts_with(staged, lambda row: row["equipment_id"] == F.lit(equipment_id))


# --- staging ---------------------------------------------------------------

def stage_datapoints(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_datapoints(FeedTables.read(spark, folder).datapoints)


def stage_charges(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_charges(FeedTables.read(spark, folder).charges)


def stage_ports(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_ports(FeedTables.read(spark, folder).ports)


def quarantine_duplicate_ports(spark: SparkSession, folder: str) -> DataFrame:
    return staging.quarantine_duplicate_ports(FeedTables.read(spark, folder).ports)


def stage_regions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_regions(FeedTables.read(spark, folder).regions)


def stage_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_exchange_rates(FeedTables.read(spark, folder).exchange_rates)


# --- pricing ---------------------------------------------------------------

def expand_contract_days(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return pricing.expand_contract_days(staged_inputs(spark, folder), params)


def converted_charge_lines(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return pricing.converted_charge_lines(staged_inputs(spark, folder), params)


def daily_contract_totals(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return pricing.daily_contract_totals(staged_inputs(spark, folder), params)


def lane_coverage(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return pricing.priced_lane_coverage(staged_inputs(spark, folder), params)


def daily_lane_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return pricing.daily_lane_prices(staged_inputs(spark, folder), params)


# --- lookups over the price table ------------------------------------------

def trusted_daily_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return lookups.trusted_daily_prices(daily_lane_prices(spark, folder, params))


def prices_for_lane(spark: SparkSession, folder: str, lane_id: str | None = None,
                    equipment_id: int = lookups.DEFAULT_EQUIPMENT, params: Params = Params()) -> DataFrame:
    """One lane's daily series; by default the lane with the most feed rows.

    Only contracts with a row on that lane are priced.
    """
    raw = FeedTables.read(spark, folder)
    if lane_id is None:
        busiest = lookups.busiest_lane(raw.datapoints).first()
        lane_id = busiest and busiest.lane_id
    staged = pricing.contracts_with(StagedInputs.from_raw(raw), lambda row: (
        (row["lane_id"] == F.lit(lane_id)) & (row["equipment_id"] == F.lit(equipment_id))))
    return lookups.prices_for_lane(pricing.daily_lane_prices(staged, params), lane_id, equipment_id)


def prices_for_regions(spark: SparkSession, folder: str, origin_slug: str | None = None,
                       destination_slug: str | None = None, equipment_id: int = lookups.DEFAULT_EQUIPMENT,
                       params: Params = Params()) -> DataFrame:
    """Lane prices between two region slugs; by default the regions of the busiest lane's ports."""
    raw = FeedTables.read(spark, folder)
    staged = _with_equipment(StagedInputs.from_raw(raw), equipment_id)
    prices = pricing.daily_lane_prices(staged, params)
    if origin_slug is not None and destination_slug is not None:
        regions = (origin_slug, destination_slug)
    else:
        regions = lookups.lane_regions(lookups.busiest_lane(raw.datapoints), staged.ports)
    return lookups.prices_for_regions(prices, regions, equipment_id)


def trusted_days(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return lookups.trusted_days(daily_lane_prices(spark, folder, params))


def trusted_day_counts(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return lookups.trusted_day_counts(daily_lane_prices(spark, folder, params))


def untrusted_lane_reasons(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return lookups.untrusted_lane_reasons(
        pricing.lane_prices_with_coverage_split(staged_inputs(spark, folder), params), params)


def coverage_threshold_sweep(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.coverage_threshold_sweep(
        pricing.lane_prices_with_coverage_split(staged_inputs(spark, folder), params))


def published_price_changes(spark: SparkSession, folder: str, last_file: int = 30,
                            params: Params = Params()) -> DataFrame:
    """What the feed files after ``last_file`` add to or change in the lane prices."""
    raw = FeedTables.read(spark, folder)
    earlier = dataclasses.replace(raw, datapoints=raw.datapoints.where(F.col("file_no") <= last_file),
                                  charges=raw.charges.where(F.col("file_no") <= last_file))
    return analytics.price_changes(*(pricing.daily_lane_prices(StagedInputs.from_raw(r), params) for r in (earlier, raw)))


# --- diagnostics -----------------------------------------------------------

def inverted_validity_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.inverted_validity_contracts(staged_inputs(spark, folder))


def unknown_port_lanes(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    return diagnostics.unknown_port_lanes(pricing.daily_contract_totals(staged, params), staged.ports)


def dangling_port_regions(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_inputs(spark, folder)
    return diagnostics.dangling_port_regions(staged.ports, staged.regions)


def missing_exchange_rates(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return diagnostics.missing_exchange_rates(staged_inputs(spark, folder), params)


def feed_file_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.feed_file_gaps(spark.read.parquet(f"{folder}/feed_files.parquet"))


def unpriced_contract_days(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return diagnostics.unpriced_contract_days(staged_inputs(spark, folder), params)


def incremental_vs_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.incremental_vs_rebuild_diff(FeedTables.read(spark, folder).charges)


def conflicting_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.conflicting_exchange_rates(staged_inputs(spark, folder).rates)


def unmatched_currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.unmatched_currency_codes(staged_inputs(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.null_counts(FeedTables.read(spark, folder).as_dict())


def duplicate_values(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_values(FeedTables.read(spark, folder).as_dict())


def orphan_charges(spark: SparkSession, folder: str) -> DataFrame:
    raw = FeedTables.read(spark, folder)
    return diagnostics.orphan_charges(raw.datapoints, raw.charges)


def resent_datapoints(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.resent_datapoints(FeedTables.read(spark, folder).datapoints)


def lost_late_charges(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.lost_late_charges(FeedTables.read(spark, folder).charges)


def duplicate_charge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_charge_lines(FeedTables.read(spark, folder).charges)


# --- analytics -------------------------------------------------------------

def _totals(spark: SparkSession, folder: str, params: Params) -> DataFrame:
    return pricing.lane_contract_days(staged_inputs(spark, folder), params)


def lane_price_percentiles(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    stats = pricing.place_days(staged_inputs(spark, folder), params, analytics.SPREAD, {}, values_only=True)
    return stats.select(*pricing.LANE_DAY_KEY, "contracts", *analytics.SPREAD)


def hot_lane_exact_medians(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    stats = pricing.place_days(staged_inputs(spark, folder), params, {"median_charge_usd": 0.5}, {}, values_only=True)
    return stats.select(*pricing.LANE_DAY_KEY, "contracts", "median_charge_usd")


def company_market_benchmark(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    if pricing.has_large_group(staged, params):
        return analytics.company_market_benchmark(pricing.lane_contract_days(staged, params), staged.ports, params)
    return benchmark.company_market_benchmark(pricing.contract_periods(staged, params), staged, params)


def weekly_lane_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    contracts, hot_rows = pricing.contracts_for_medians(staged, params, days=7, hot_group_rows=periods.VALUES_AT_ONCE)
    if hot_rows is not None:
        return analytics.weekly_lane_prices(pricing.contract_days(contracts, staged, params), hot_rows)
    counts = {"datapoint_id": "contracts", "company_id": "companies", "supplier_id": "suppliers"}
    return periods.period_prices(contracts, staged, params, counts).withColumnRenamed("period", "week_start")


def monthly_lane_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    contracts, hot_rows = pricing.contracts_for_medians(staged, params, days=31, hot_group_rows=periods.VALUES_AT_ONCE)
    if hot_rows is not None:
        return analytics.monthly_lane_prices(pricing.contract_days(contracts, staged, params), hot_rows)
    return periods.period_prices(contracts, staged, params, {"datapoint_id": "contracts"}).withColumnRenamed("period", "month")


def lane_price_changes(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.lane_price_changes(trusted_daily_prices(spark, folder, params))


def rolling_lane_prices_7d(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.rolling_lane_prices_7d(_totals(spark, folder, params))


def lane_price_volatility(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.lane_price_volatility(trusted_daily_prices(spark, folder, params))


def lane_price_index(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.lane_price_index(trusted_daily_prices(spark, folder, params), params)


def price_outlier_contracts(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    contracts, hot_rows = pricing.contracts_for_medians(staged, params)
    if hot_rows is not None:
        return analytics.price_outlier_contracts(pricing.contract_days(contracts, staged, params), hot_rows=hot_rows)
    return outliers.price_outlier_contracts(contracts, staged, params)


def region_pair_daily_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    return analytics.pooled_region_prices(staged, params, lambda rows: analytics.with_port_regions(rows, staged.ports))


def port_outbound_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    stats = pricing.place_days(
        staged, params, {"median_usd": 0.5}, {"destination": "destinations"}, ["origin_port_id", "equipment_id"], values_only=True,
        locate=lambda rows: analytics.with_origin_port(rows, staged.ports).withColumn("destination", lane_destination("lane_id")))
    return stats.select("estimation_date", "origin_port_id", "equipment_id", F.col("mean").alias("mean_usd"), "median_usd",
                        "destinations", "contracts")


def top_lanes_by_contract_days(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.top_lanes_by_contract_days(_totals(spark, folder, params))


def currency_mix_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.currency_mix_by_lane(staged_inputs(spark, folder))


def supplier_share_by_lane(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.supplier_share_by_lane(_totals(spark, folder, params))


def company_activity(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    return analytics.company_activity(staged, pricing.daily_contract_totals(staged, params))


def contract_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.contract_duration_stats(staged_inputs(spark, folder))


def contract_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.contract_lead_times(staged_inputs(spark, folder))


def usd_charge_volume_by_month(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return analytics.usd_charge_volume_by_month(staged_inputs(spark, folder), params)


def equipment_mix_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.equipment_mix_by_lane(staged_inputs(spark, folder))


# --- checks ----------------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return checks.data_quality_report(FeedTables.read(spark, folder), params)


def feed_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    raw = FeedTables.read(spark, folder)
    return feed_quality.feed_quality_by_file(raw.datapoints, raw.charges)


def covered_lane_periods(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return coverage.covered_lane_periods(staged_inputs(spark, folder), params)


def explain_lane_price_moves(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    if pricing.has_large_group(staged, params):
        # Days are compared with their neighbours, so a lane stays whole.
        return moves.explain_lane_price_moves(pricing.lane_contract_days(staged, params, period=None))
    return moves.explain_contract_moves(pricing.contract_periods(staged, params, margin=1), staged, params)


def missing_rate_price_bias(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return rate_gaps.missing_rate_price_bias(staged_inputs(spark, folder), params)


# --- region hierarchy and port networks ------------------------------------

def region_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_ancestry(staged_inputs(spark, folder).regions)


def region_rollup_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    ancestors = regions.port_ancestors(staged.ports, staged.regions)
    return analytics.pooled_region_prices(staged, params, lambda rows: regions.with_ancestor_pairs(rows, ancestors))


def port_network_components(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_inputs(spark, folder)
    return networks.port_network_components(staged.datapoints, staged.ports)


def cheapest_route_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    """Cheapest chains of lanes on one day of the range; only that day and container type are priced."""
    one_day = dataclasses.replace(params, start_date=max(params.start_date, networks.ROUTE_DAY),
                                  end_date=min(params.end_date, networks.ROUTE_DAY))
    staged = _with_equipment(staged_inputs(spark, folder), networks.ROUTE_EQUIPMENT)
    return networks.cheapest_route_prices(lookups.trusted_daily_prices(pricing.daily_lane_prices(staged, one_day)))


# --- approximate answers and samples ---------------------------------------

def approx_lane_medians(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return approx.place_day_quantiles(staged_inputs(spark, folder), params, {"approx_median": 0.5}, pricing.LANE)


def approx_lane_contributors(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return approx.approx_lane_contributors(_totals(spark, folder, params))


def approx_region_pair_quantiles(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    return approx.place_day_quantiles(staged, params, {"approx_p50": 0.5, "approx_p90": 0.9}, analytics.REGION_PAIR,
                                      lambda rows: analytics.with_port_regions(rows, staged.ports))


def stratified_contract_sample(spark: SparkSession, folder: str, per_stratum: int = 20, seed: int = 42) -> DataFrame:
    return approx.stratified_contract_sample(staged_inputs(spark, folder).datapoints, per_stratum, seed)


# --- forecasts, imputation and anomaly scores -------------------------------

def forecast_lane_prices(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    return forecasting.forecast_lane_prices(trusted_daily_prices(spark, folder, params), params)


def impute_missing_lane_days(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    staged = staged_inputs(spark, folder)
    totals = cut_lineage(pricing.daily_contract_totals(staged, params))
    prices = cut_lineage(pricing.lane_prices_with_coverage(totals, staged.ports, params, DEFAULT_HOT_ROWS))
    pairs = analytics.region_pair_daily_prices(totals, staged.ports, params, DEFAULT_HOT_ROWS)
    return forecasting.impute_missing_lane_days(prices, pairs, params)


def contract_price_anomaly_scores(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    # Companies and carriers are compared over the whole range, so a lane stays whole.
    return forecasting.contract_price_anomaly_scores(pricing.lane_contract_days(staged_inputs(spark, folder), params, period=None))
