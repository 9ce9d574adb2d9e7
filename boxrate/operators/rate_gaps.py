"""What missing exchange rates do to lane prices: totals as they are, and with the last known rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.functions.dates import clip_to_range, days_between
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.pricing import LANE_DAY_KEY, PRICING_RELATIONS_SQL, totals_for_medians
from boxrate.operators.quantiles import DEFAULT_HOT_ROWS, group_percentiles, percentile_cont
from boxrate.params import Params


def rates_with_gaps_filled(staged: StagedInputs, params: Params) -> DataFrame:
    """Rates of every day of the range: ``estimation_date``, ``currency``, ``rate``, ``filled``.

    The rates of a day hold until the currency has new ones, however long that takes;
    after their own day they are ``filled``. Before its first rate a currency has none.
    """
    days = staged.rates.select("currency", "exchange_rate_date").distinct()
    following = F.lead("exchange_rate_date").over(Window.partitionBy("currency").orderBy("exchange_rate_date"))
    spans = days.withColumn("last", F.coalesce(F.date_sub(following, 1), F.greatest("exchange_rate_date", F.lit(params.end_date))))
    held = clip_to_range(staged.rates.join(spans, ["currency", "exchange_rate_date"]), params.start_date, params.end_date, "exchange_rate_date", "last")
    every = held.withColumn("estimation_date", F.explode(days_between("day_lo", "day_hi")))
    return every.select("estimation_date", "currency", "rate", (F.col("estimation_date") > F.col("exchange_rate_date")).alias("filled"))


def missing_rate_price_bias(staged: StagedInputs, params: Params, hot_group_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Lane prices with a charge that had no rate that day: as they are, and with the last known rate.

    ``filled_contracts`` counts the contracts with such a charge. Means and medians cover
    all contracts of the lane and day. Lanes with unknown ports are kept.
    """
    totals, hot_rows = totals_for_medians(staged, params, filled_rates=rates_with_gaps_filled(staged, params), hot_group_rows=hot_group_rows)
    others = [F.avg("total_charge_usd").alias("avg_usd"), F.avg("filled_charge_usd").alias("filled_avg_usd"),
              F.size(F.collect_set(F.when(F.col("has_filled"), F.col("datapoint_id")))).cast("long").alias("filled_contracts")]
    if hot_rows is None:
        others.append(percentile_cont("filled_charge_usd", 0.5).alias("filled_median_usd"))
    prices = group_percentiles(totals, LANE_DAY_KEY, "total_charge_usd", {"median_usd": 0.5}, others, hot_rows)
    if hot_rows is not None:
        prices = prices.join(group_percentiles(totals, LANE_DAY_KEY, "filled_charge_usd", {"filled_median_usd": 0.5}, [], hot_rows), LANE_DAY_KEY)
    return prices.where(F.col("filled_contracts") > 0).select(
        *LANE_DAY_KEY, "filled_contracts", "avg_usd", "median_usd", "filled_avg_usd", "filled_median_usd")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default range): the last day with rates is looked up for every day and currency.

MISSING_RATE_PRICE_BIAS_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
rate_days AS (SELECT DISTINCT currency, exchange_rate_date FROM stage_exchange_rates),
last_rates AS (
  SELECT d.estimation_date, r.currency, max(r.exchange_rate_date) AS rate_day
  FROM date_spine d JOIN rate_days r ON r.exchange_rate_date <= d.estimation_date GROUP BY ALL),
filled_lines AS (
  SELECT e.estimation_date, e.datapoint_id, c.charge_value / NULLIF(r.rate, 0) AS usd, l.rate_day < e.estimation_date AS filled
  FROM expand_contract_days e JOIN stage_charges c USING (datapoint_id)
  JOIN last_rates l ON l.estimation_date = e.estimation_date AND l.currency = c.currency
  JOIN stage_exchange_rates r ON r.currency = l.currency AND r.exchange_rate_date = l.rate_day),
filled_days AS (
  SELECT estimation_date, datapoint_id, sum(usd) AS usd, bool_or(filled) AS filled FROM filled_lines GROUP BY ALL),
filled_totals AS (
  SELECT f.estimation_date, s.lane_id, s.equipment_id, f.datapoint_id, f.usd, f.filled
  FROM filled_days f JOIN stage_datapoints s USING (datapoint_id)),
filled_prices AS (
  SELECT estimation_date, lane_id, equipment_id, count(DISTINCT datapoint_id) FILTER (WHERE filled) AS filled_contracts,
         avg(usd) AS filled_avg_usd, percentile_cont(0.5) WITHIN GROUP (ORDER BY usd) AS filled_median_usd
  FROM filled_totals GROUP BY ALL)
SELECT f.estimation_date, f.lane_id, f.equipment_id, f.filled_contracts, p.avg_charge_usd AS avg_usd,
       p.median_charge_usd AS median_usd, f.filled_avg_usd, f.filled_median_usd
FROM filled_prices f LEFT JOIN lane_day_prices p USING (estimation_date, lane_id, equipment_id)
WHERE f.filled_contracts > 0
"""
