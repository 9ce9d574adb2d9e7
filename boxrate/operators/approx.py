"""Approximate aggregates and sampling for quick, bounded-memory answers.

* quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary;
  with accuracy ``A`` the rank error is at most n / A), or the value at the rank where
  a task holds the whole group anyway;
* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which hold a
  few kilobytes per group however many rows it has and count exactly while a
  group has few distinct values;
* the stratified sample ranks rows by a seeded hash and keeps the smallest
  ranks per stratum, first within salted sub-groups so that a hot stratum is
  spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.operators.analytics import REGION_PAIR_KEY, with_port_regions
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.pricing import LANE_DAY_KEY, contract_day_stats, contract_days, contract_values, contracts_for_medians
from boxrate.operators.quantiles import with_period
from boxrate.params import Params

# Relative rank error 1/10000, well inside the 1 % the results promise.
QUANTILE_ACCURACY = 10_000
# log2 of HLL buckets: 2^14 buckets give about 0.8 % standard error.
HLL_LG_K = 14


def approx_lane_medians(totals: DataFrame) -> DataFrame:
    """Approximate median of values per (day, lane, container type), with the exact value count."""
    return contract_values(totals).groupBy(*with_period(totals, LANE_DAY_KEY)).agg(
        F.percentile_approx("total_charge_usd", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
        F.count(F.lit(1)).alias("contracts")).drop("period")


def place_day_quantiles(staged: StagedInputs, params: Params, quantiles: dict[str, float], place: list[str],
                        locate: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Quantiles that are values of their group, by day and ``place``, with the exact value count.

    They are taken from sorted arrays. If a group is too large for one task, all come from
    sketches instead, within the same rank error.
    """
    contracts, hot_rows = contracts_for_medians(staged, params, place=place, locate=locate)
    if hot_rows is None:
        stats = contract_day_stats(contracts, staged, params, place, quantiles, {}, values_only=True, interpolate=False)
    else:
        values = contract_values(contract_days(contracts, staged, params, place))
        stats = values.groupBy(*with_period(values, ["estimation_date", *place])).agg(
            *[F.percentile_approx("total_charge_usd", q, QUANTILE_ACCURACY).alias(name) for name, q in quantiles.items()],
            F.count(F.lit(1)).alias("contracts"))
    return stats.select("estimation_date", *place, *quantiles, "contracts")


def _hll_count(c: str) -> F.Column:
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K))).cast("long")


def approx_lane_contributors(totals: DataFrame) -> DataFrame:
    """Sketch-based distinct companies and carriers per (day, lane, container type)."""
    return totals.groupBy(*with_period(totals, LANE_DAY_KEY)).agg(
        _hll_count("company_id").alias("approx_companies"), _hll_count("supplier_id").alias("approx_suppliers")).drop("period")


def approx_region_pair_quantiles(totals: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of pooled region-pair values, with exact counts."""
    values = with_port_regions(contract_values(totals), stage_ports)
    return values.groupBy(*with_period(values, REGION_PAIR_KEY)).agg(
        F.percentile_approx("total_charge_usd", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("contracts")).select(
        *REGION_PAIR_KEY, F.col("_q")[0].alias("approx_p50"), F.col("_q")[1].alias("approx_p90"), "contracts")


SAMPLE_COLUMNS = ["datapoint_id", "lane_id", "equipment_id", "company_id", "supplier_id", "valid_from_date",
                  "valid_to_date"]


def stratified_sample(rows: DataFrame, strata: list[str], per_stratum: int, seed: int,
                      salt_buckets: int = 64) -> DataFrame:
    """Up to ``per_stratum`` rows per stratum, uniformly at random without replacement.

    ``rows`` must carry a ``_row`` column that tells identical rows apart. Each
    row gets a seeded hash; the sample is the rows with the smallest hashes in
    their stratum. The smallest ``k`` of a stratum are among the smallest
    ``k`` of each of its salted sub-groups, so the first ranking runs per
    (stratum, salt) and only ``salt_buckets * k`` candidates per stratum reach
    the second.
    """
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_h"), F.lit(salt_buckets)))
    first = Window.partitionBy(*strata, "_salt").orderBy("_h")
    candidates = keyed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= per_stratum)
    final = Window.partitionBy(*strata).orderBy("_h")
    return candidates.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= per_stratum)


def stratified_contract_sample(staged_variants: DataFrame, per_stratum: int = 20, seed: int = 42) -> DataFrame:
    """A seeded random sample of up to ``per_stratum`` staged contract rows per lane and container type."""
    cols = [c for c in staged_variants.columns if c not in ("versions",)]
    rows = staged_variants.select(*cols).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    sample = stratified_sample(rows.drop("copies"), ["lane_id", "equipment_id"], per_stratum, seed)
    return sample.select(*SAMPLE_COLUMNS)
