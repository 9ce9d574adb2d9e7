"""Lane price analytics built on daily contract totals and the daily lane price table.

Medians and percentiles are exact and interpolated (PERCENTILE_CONT). Unless a
job says otherwise, only non-null contract totals are values. Distinct
companies and carriers are counted with sets, which stay small because the
company and carrier populations are fixed. Where a job takes ``hot_rows``, groups
with more values than that get their percentiles without any task holding them whole
(``quantiles.group_percentiles``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxrate.functions.dates import clip_to_range, days_between, month_start, week_start
from boxrate.functions.lanes import lane_destination, lane_origin
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.iterate import cut_lineage
from boxrate.operators.joins import broadcast_bounded
from boxrate.operators.pricing import (
    LANE_DAY_KEY,
    PRICING_RELATIONS_SQL,
    attach_ports,
    contract_values,
    coverage_flag,
    lane_ports,
    place_days,
    rates_in_range,
)
from boxrate.operators.quantiles import group_percentiles, percentile_cont, with_period
from boxrate.operators.staging import STAGED_RELATIONS_SQL, expand_copies
from boxrate.params import Params


def _distinct_small(c: str):
    return F.size(F.collect_set(c)).cast("long")


SPREAD = {"p10": 0.10, "p25": 0.25, "p75": 0.75, "p90": 0.90}


def lane_price_percentiles(totals: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per (day, lane, container type): value count and the 10th, 25th, 75th and 90th percentiles."""
    return group_percentiles(contract_values(totals), LANE_DAY_KEY, "total_charge_usd", SPREAD,
                             [F.count(F.lit(1)).alias("contracts")], hot_rows)


def lane_day_medians(totals: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per (day, lane, container type): value count and median, lanes with unknown ports included."""
    return group_percentiles(contract_values(totals), LANE_DAY_KEY, "total_charge_usd", {"median_charge_usd": 0.5},
                             [F.count(F.lit(1)).alias("contracts")], hot_rows)


def _period_prices(totals: DataFrame, period: str, start: Column, others: list[Column],
                   hot_rows: int | None) -> DataFrame:
    """Mean, median, contract-days and distinct contracts per period, lane and container type.

    A contract counts on its first day in the period. Totals come grouped by contract,
    so finding that day costs a sort, while ``count_distinct`` would keep a table of values
    for every contract beside an exact median. Totals with a ``period`` must have the one asked for.
    """
    keys = [period, "lane_id", "equipment_id"]
    days = Window.partitionBy("datapoint_id", *keys).orderBy("estimation_date")
    values = contract_values(totals)
    values = values.withColumnRenamed("period", period) if "period" in totals.columns else values.withColumn(period, start)
    values = values.withColumn("_first", F.row_number().over(days) == 1)
    return group_percentiles(values, keys, "total_charge_usd", {"median_usd": 0.5}, [
        F.avg("total_charge_usd").alias("mean_usd"), F.count(F.lit(1)).alias("contract_days"),
        F.count_if("_first").alias("contracts"), *others], hot_rows)


def weekly_lane_prices(totals: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Monday-to-Sunday mean and median price per lane and container type."""
    others = [_distinct_small("company_id").alias("companies"), _distinct_small("supplier_id").alias("suppliers")]
    return _period_prices(totals, "week_start", week_start("estimation_date"), others, hot_rows).select(
        "week_start", "lane_id", "equipment_id", "mean_usd", "median_usd", "contract_days", "contracts", "companies",
        "suppliers")


def monthly_lane_prices(totals: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Calendar-month mean and median price per lane and container type."""
    return _period_prices(totals, "month", month_start("estimation_date"), [], hot_rows).select(
        "month", "lane_id", "equipment_id", "mean_usd", "median_usd", "contract_days", "contracts")


def lane_price_changes(trusted: DataFrame) -> DataFrame:
    """Change of each lane's trusted median since its previous trusted day.

    A window per (lane, container type) holds at most one row per day of the
    range, so its size does not grow with the feed.
    """
    w = Window.partitionBy("lane_id", "equipment_id").orderBy("estimation_date")
    prev_date = F.lag("estimation_date").over(w)
    prev = F.lag("median_charge_usd").over(w)
    return (trusted.select("estimation_date", "lane_id", "equipment_id", "median_charge_usd",
                           prev_date.alias("prev_date"), prev.alias("prev_median"))
            .withColumn("change_usd", F.col("median_charge_usd") - F.col("prev_median"))
            .withColumn("change_pct", F.when(F.col("prev_median") != 0,
                                             F.lit(100.0) * F.col("change_usd") / F.col("prev_median"))))


def rolling_lane_prices_7d(totals: DataFrame) -> DataFrame:
    """Trailing seven-day mean of values per lane and container type, on days with a value.

    Values are first summed per (day, lane, container type), so the window
    runs over at most one row per day and lane.
    """
    daily = (contract_values(totals).groupBy(*with_period(totals, LANE_DAY_KEY))
             .agg(F.sum("total_charge_usd").alias("s"), F.count(F.lit(1)).alias("n"))
             .withColumn("_day", F.unix_date("estimation_date")))
    w = Window.partitionBy("lane_id", "equipment_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("estimation_date", "lane_id", "equipment_id",
                        (F.sum("s").over(w) / F.sum("n").over(w)).alias("mean_7d"),
                        F.sum("n").over(w).cast("long").alias("contract_days_7d"))


def lane_price_volatility(trusted: DataFrame) -> DataFrame:
    """Spread of each lane's trusted daily median over the range."""
    stats = (trusted.where(F.col("median_charge_usd").isNotNull()).groupBy("lane_id", "equipment_id")
             .agg(F.count(F.lit(1)).alias("days"), F.avg("median_charge_usd").alias("mean_median"),
                  F.stddev_samp("median_charge_usd").alias("stddev_median")))
    return stats.withColumn("cv", F.when(F.col("mean_median") != 0,
                                         F.col("stddev_median") / F.col("mean_median")))


def lane_price_index(trusted: DataFrame, params: Params) -> DataFrame:
    """Average trusted median relative to the range's first day, over lanes priced on both days.

    Medians that are not numbers or not above zero don't take part. The window holds
    at most one row per day of the range.
    """
    median = F.col("median_charge_usd")
    lane = Window.partitionBy("lane_id", "equipment_id")
    base = F.max(F.when(F.col("estimation_date") == F.lit(params.start_date), median)).over(lane)
    return (trusted.where((median > 0) & ~F.isnan(median)).withColumn("base", base).where("base is not null")
            .groupBy("estimation_date")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 (F.lit(100.0) * F.avg(F.col("median_charge_usd") / F.col("base"))).alias("index_value")))


def price_outlier_contracts(totals: DataFrame, min_values: int = 5, threshold: float = 3.0,
                            hot_rows: int | None = None) -> DataFrame:
    """Contract-days priced more than ``threshold`` median absolute deviations from their lane-day median.

    Groups need ``min_values`` values; NaN totals are not values; groups whose
    deviation median is zero are skipped. With ``hot_rows``, ``totals`` is read several times;
    without, each lane-day is compared with its medians where its rows are.
    """
    values = contract_values(totals).where(~F.isnan("total_charge_usd"))
    deviation = F.abs(F.col("total_charge_usd") - F.col("median_usd"))
    if hot_rows is None:
        lane_day = Window.partitionBy(*with_period(values, LANE_DAY_KEY))
        with_dev = values.withColumns({"median_usd": percentile_cont("total_charge_usd", 0.5).over(lane_day),
                                       "_n": F.count(F.lit(1)).over(lane_day)}).where(F.col("_n") >= min_values).withColumn("_dev", deviation)
        scored = with_dev.withColumn("mad_usd", percentile_cont("_dev", 0.5).over(lane_day))
    else:
        medians = group_percentiles(values, LANE_DAY_KEY, "total_charge_usd", {"median_usd": 0.5},
                                    [F.count(F.lit(1)).alias("_n")], hot_rows).where(F.col("_n") >= min_values).drop("_n")
        with_dev = values.join(cut_lineage(medians), LANE_DAY_KEY).withColumn("_dev", deviation)
        scored = with_dev.join(group_percentiles(with_dev, LANE_DAY_KEY, "_dev", {"mad_usd": 0.5}, [], hot_rows), LANE_DAY_KEY)
    return (scored.where((F.col("mad_usd") != 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad_usd")))
            .select("estimation_date", "datapoint_id", "lane_id", "equipment_id", "total_charge_usd", "median_usd",
                    "mad_usd", (F.col("_dev") / F.col("mad_usd")).alias("score")))


def with_port_regions(values: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Add ``origin_region`` and ``destination_region`` from the lane's staged ports (inner), unless they are there."""
    if "origin_region" in values.columns:
        return values
    ports = broadcast_bounded(lane_ports(stage_ports))
    o = ports.select(F.col("port_id").alias("_o"), F.col("region_slug").alias("origin_region"))
    d = ports.select(F.col("port_id").alias("_d"), F.col("region_slug").alias("destination_region"))
    return (values.withColumns({"_o": lane_origin("lane_id"), "_d": lane_destination("lane_id")})
            .join(o, "_o").join(d, "_d").drop("_o", "_d"))


def pooled_price_stats(values: DataFrame, keys: list[str], params: Params, hot_rows: int | None = None) -> DataFrame:
    """Pooled mean, median, value count, distinct contributors and trust flag per group."""
    stats = group_percentiles(values, keys, "total_charge_usd", {"median_usd": 0.5}, [
        F.avg("total_charge_usd").alias("mean_usd"),
        F.count(F.lit(1)).alias("contracts"),
        _distinct_small("company_id").alias("companies"),
        _distinct_small("supplier_id").alias("suppliers")], hot_rows)
    return _flagged(stats, keys, params)


def _flagged(stats: DataFrame, keys: list[str], params: Params) -> DataFrame:
    trusted = ((F.col("companies") >= F.lit(params.company_coverage_ok))
               & (F.col("suppliers") >= F.lit(params.supplier_coverage_ok)))
    return stats.select(*keys, "mean_usd", "median_usd", "contracts", "companies", "suppliers", trusted.alias("dq_ok"))


REGION_PAIR = ["origin_region", "destination_region", "equipment_id"]
REGION_PAIR_KEY = ["estimation_date", *REGION_PAIR]


def pooled_region_prices(staged: StagedInputs, params: Params, locate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``pooled_price_stats`` of the staged contracts by the region pairs that ``locate`` adds to rows with a lane."""
    stats = place_days(staged, params, {"median_usd": 0.5}, {"company_id": "companies", "supplier_id": "suppliers"}, REGION_PAIR,
                       locate, values_only=True)
    return _flagged(stats.withColumnRenamed("mean", "mean_usd"), REGION_PAIR_KEY, params)


def region_pair_daily_prices(totals: DataFrame, stage_ports: DataFrame, params: Params,
                             hot_rows: int | None = None) -> DataFrame:
    """Daily price between the regions of each lane's ports, pooled over contract values."""
    return pooled_price_stats(with_port_regions(contract_values(totals), stage_ports), REGION_PAIR_KEY, params, hot_rows)


def with_origin_port(values: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Add the lane's staged ``origin_port_id`` (inner), unless it is there."""
    if "origin_port_id" in values.columns:
        return values
    ports = broadcast_bounded(lane_ports(stage_ports).select(F.col("port_id").alias("origin_port_id")))
    return values.withColumn("origin_port_id", lane_origin("lane_id")).join(ports, "origin_port_id")


def port_outbound_prices(totals: DataFrame, stage_ports: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Daily price of all lanes leaving each staged port, per container type."""
    values = with_origin_port(contract_values(totals), stage_ports).withColumn("_dest", lane_destination("lane_id"))
    keys = ["estimation_date", "origin_port_id", "equipment_id"]
    return group_percentiles(values, keys, "total_charge_usd", {"median_usd": 0.5}, [
        F.avg("total_charge_usd").alias("mean_usd"), _distinct_small("_dest").alias("destinations"),
        F.count(F.lit(1)).alias("contracts")], hot_rows).select(*keys, "mean_usd", "median_usd", "destinations", "contracts")


def company_market_benchmark(totals: DataFrame, stage_ports: DataFrame, params: Params) -> DataFrame:
    """What each company pays beside the trusted market median of the same days, per lane and container type.

    Each contract-day weighs the same; the company's own contracts are part of the
    market. Totals and medians that are null or NaN don't take part. The market of a lane-day is
    found where its contract-days are, so they are not joined with a price table.
    """
    lane_day = Window.partitionBy(*with_period(totals, LANE_DAY_KEY))
    market = totals.withColumns({
        "market": percentile_cont("total_charge_usd", 0.5).over(lane_day),
        "company_coverage": F.size(F.collect_set("company_id").over(lane_day)),
        "supplier_coverage": F.size(F.collect_set("supplier_id").over(lane_day))}).where(coverage_flag(params))
    paid = contract_values(market).where(~F.isnan("total_charge_usd") & ~F.isnan("market"))
    means = paid.groupBy("company_id", "lane_id", "equipment_id").agg(
        F.count(F.lit(1)).alias("contract_days"), F.avg("total_charge_usd").alias("company_mean_usd"),
        F.avg("market").alias("market_mean_usd"))
    return with_price_ratio(means, stage_ports)


def with_price_ratio(means: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Add ``price_ratio`` to the ``means`` of lanes whose ports are staged."""
    known = attach_ports(means, stage_ports).select(*means.columns)
    return known.withColumn("price_ratio", F.try_divide("company_mean_usd", "market_mean_usd"))


def coverage_threshold_sweep(prices: DataFrame, max_companies: int = 10, max_suppliers: int = 5) -> DataFrame:
    """How many lane prices and lanes would be trusted under each pair of thresholds.

    Prices are first counted per lane and coverage (cut to the highest thresholds), so few rows
    are repeated for the thresholds that they reach. Pairs that nothing reaches have zeros.
    """
    spark = prices.sparkSession
    counted = (prices.select("lane_id", F.least("company_coverage", F.lit(max_companies)).alias("c"),
                             F.least("supplier_coverage", F.lit(max_suppliers)).alias("s"))
               .where("c > 0 and s > 0").groupBy("lane_id", "c", "s").count())
    reached = (counted.withColumn("min_companies", F.explode(F.sequence(F.lit(1), F.col("c").cast("int"))))
               .withColumn("min_suppliers", F.explode(F.sequence(F.lit(1), F.col("s").cast("int")))))
    keys = ["min_companies", "min_suppliers"]
    found = (reached.groupBy(*keys, "lane_id").agg(F.sum("count").alias("n"))
             .groupBy(*keys).agg(F.sum("n").alias("trusted_prices"), F.count(F.lit(1)).alias("trusted_lanes")))
    grid = (spark.range(1, max_companies + 1).select(F.col("id").cast("int").alias("min_companies"))
            .withColumn("min_suppliers", F.explode(F.sequence(F.lit(1), F.lit(max_suppliers)))))
    return grid.join(found, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trusted_prices", "trusted_lanes")])


def price_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Lane prices that ``new`` adds to ``old`` or shows with another value.

    Averages and medians differ if they moved by more than ``tolerance`` of the larger
    absolute value, or if one side alone is null or NaN.
    """
    values = {"avg_charge_usd": "avg_usd", "median_charge_usd": "median_usd", "dq_ok": "dq_ok"}
    before, after = (df.select(*LANE_DAY_KEY, F.lit(True).alias(f"_{side}"),
                               *[F.col(c).alias(f"{side}_{name}") for c, name in values.items()])
                     for df, side in ((old, "old"), (new, "new")))

    def moved(name: str) -> Column:
        a, b = F.col(f"old_{name}"), F.col(f"new_{name}")
        apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        return ~a.eqNullSafe(b) & F.coalesce(apart | F.isnan(a) | F.isnan(b), F.lit(True))

    changed = moved("avg_usd") | moved("median_usd") | (F.col("old_dq_ok") != F.col("new_dq_ok"))
    added = F.col("_old").isNull()
    return after.join(before, LANE_DAY_KEY, "left").where(added | changed).select(
        *LANE_DAY_KEY, F.when(added, "added").otherwise("changed").alias("change"),
        *[f"{side}_{name}" for name in values.values() for side in ("old", "new")])


def top_lanes_by_contract_days(totals: DataFrame, k: int = 10) -> DataFrame:
    """Per container type, the ``k`` lanes with the most priced contract-days (ties by lane id)."""
    per_lane = totals.groupBy("equipment_id", "lane_id").agg(F.count(F.lit(1)).alias("contract_days"))
    w = Window.partitionBy("equipment_id").orderBy(F.col("contract_days").desc(), F.col("lane_id").asc())
    return (per_lane.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("equipment_id", "rank", "lane_id", "contract_days"))


def currency_mix_by_lane(staged: StagedInputs) -> DataFrame:
    """Share of staged charge lines in each currency per lane and container type (whole feed)."""
    lines = staged.charges.groupBy("datapoint_id", "currency").agg(F.sum("lines").alias("lines"))
    joined = staged.datapoints.select("datapoint_id", "lane_id", "equipment_id", "copies").join(lines, "datapoint_id")
    per = (joined.groupBy("lane_id", "equipment_id", "currency")
           .agg(F.sum(F.col("copies") * F.col("lines")).cast("long").alias("lines")))
    w = Window.partitionBy("lane_id", "equipment_id")
    return per.withColumn("share", F.col("lines") / F.sum("lines").over(w))


def supplier_share_by_lane(totals: DataFrame) -> DataFrame:
    """Each carrier's share and rank of priced contract-days per lane and container type."""
    per = (totals.where(F.col("supplier_id").isNotNull()).groupBy("lane_id", "equipment_id", "supplier_id")
           .agg(F.count(F.lit(1)).alias("contract_days")))
    lane = Window.partitionBy("lane_id", "equipment_id")
    ranked = lane.orderBy(F.col("contract_days").desc(), F.col("supplier_id").asc())
    return per.select("lane_id", "equipment_id", "supplier_id", "contract_days",
                      (F.col("contract_days") / F.sum("contract_days").over(lane)).alias("share"),
                      F.row_number().over(ranked).alias("rank"))


def company_activity(staged: StagedInputs, totals: DataFrame) -> DataFrame:
    """Per reporting company: contracts, lanes, carriers, first and last record, priced contract-days."""
    dp = staged.datapoints
    per_company = dp.groupBy("company_id").agg(
        F.count_distinct("datapoint_id").alias("contracts"),
        F.count_distinct("lane_id").alias("lanes"),
        _distinct_small("supplier_id").alias("suppliers"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))
    days = totals.groupBy("company_id").agg(F.count(F.lit(1)).alias("contract_days"))
    return (per_company.join(days, "company_id", "left")
            .withColumn("contract_days", F.coalesce("contract_days", F.lit(0)).cast("long")))


def contract_duration_stats(staged: StagedInputs) -> DataFrame:
    """Distribution of validity lengths (days, both ends counted) per container type."""
    rows = (staged.datapoints.where(F.col("valid_to_date") >= F.col("valid_from_date"))
            .withColumn("d", (F.datediff("valid_to_date", "valid_from_date") + 1).cast("int")))
    rows = expand_copies(rows.select("equipment_id", "d", "copies"))
    return rows.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("contracts"), F.min("d").alias("min_days"), F.max("d").alias("max_days"),
        F.avg("d").alias("mean_days"), percentile_cont("d", 0.5).alias("median_days"))


def contract_lead_times(staged: StagedInputs) -> DataFrame:
    """Days between recording and validity start, per month of recording."""
    rows = staged.datapoints.select(
        month_start(F.to_date("created_at")).alias("month"),
        F.datediff("valid_from_date", F.to_date("created_at")).alias("lead"), "copies")
    rows = expand_copies(rows)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if(F.col("lead") < 0).alias("backdated"),
        F.avg("lead").alias("mean_lead"), percentile_cont("lead", 0.5).alias("median_lead"))


def usd_charge_volume_by_month(staged: StagedInputs, params: Params) -> DataFrame:
    """Converted charge volume per currency and month of estimation.

    Works on distinct lines with their multiplicity instead of expanding them.
    """
    contracts = clip_to_range(staged.datapoints, params.start_date, params.end_date, "valid_from_date",
                              "valid_to_date").select("datapoint_id", "copies", "day_lo", "day_hi")
    lines = contracts.join(staged.charges, "datapoint_id")
    days = lines.withColumn("estimation_date", F.explode(days_between("day_lo", "day_hi")))
    rated = (days.join(rates_in_range(staged, params), ["estimation_date", "currency"])
             .withColumns({"usd": F.try_divide(F.col("charge_value"), F.col("rate")),
                           "m": F.col("copies") * F.col("lines")}))
    return rated.groupBy(month_start("estimation_date").alias("month"), "currency").agg(
        F.sum("m").cast("long").alias("lines"),
        F.sum(F.col("usd") * F.col("m")).alias("usd_total"),
        F.sum(F.when(F.col("usd").isNull(), F.col("m")).otherwise(F.lit(0))).cast("long").alias("zero_rate_lines"))


def equipment_mix_by_lane(staged: StagedInputs) -> DataFrame:
    """Distinct contracts per container type on each lane, and their share of the lane."""
    per = (staged.datapoints.select("lane_id", "equipment_id", "datapoint_id").distinct()
           .groupBy("lane_id", "equipment_id").agg(F.count(F.lit(1)).alias("contracts")))
    w = Window.partitionBy("lane_id")
    return per.withColumn("share", F.col("contracts") / F.sum("contracts").over(w))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default parameters).

_VALUES = "WITH " + PRICING_RELATIONS_SQL + """,
vals AS (SELECT * FROM daily_contract_totals WHERE total_charge_usd IS NOT NULL)
"""
LANE_PRICE_PERCENTILES_SQL = _VALUES + """
SELECT estimation_date, lane_id, equipment_id, count(*) AS contracts,
       quantile_cont(total_charge_usd, 0.10) AS p10, quantile_cont(total_charge_usd, 0.25) AS p25,
       quantile_cont(total_charge_usd, 0.75) AS p75, quantile_cont(total_charge_usd, 0.90) AS p90
FROM vals GROUP BY ALL
"""
LANE_DAY_MEDIANS_SQL = _VALUES + """
SELECT estimation_date, lane_id, equipment_id, count(*) AS contracts, median(total_charge_usd) AS median_charge_usd
FROM vals GROUP BY ALL
"""
COMPANY_MARKET_BENCHMARK_SQL = _VALUES + """,
j AS (SELECT v.*, p.median_charge_usd AS market FROM vals v JOIN daily_lane_prices p
      USING (estimation_date, lane_id, equipment_id)
      WHERE p.dq_ok AND NOT isnan(p.median_charge_usd) AND NOT isnan(v.total_charge_usd)),
m AS (SELECT company_id, lane_id, equipment_id, count(*) AS contract_days, avg(total_charge_usd) AS company_mean_usd,
             avg(market) AS market_mean_usd FROM j GROUP BY ALL)
SELECT *, company_mean_usd / nullif(market_mean_usd, 0) AS price_ratio FROM m
"""
COVERAGE_THRESHOLD_SWEEP_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
p AS (SELECT * FROM daily_lane_prices JOIN lane_coverage USING (estimation_date, lane_id, equipment_id))
SELECT a.i::INTEGER AS min_companies, b.i::INTEGER AS min_suppliers, count(p.lane_id) AS trusted_prices,
       count(DISTINCT p.lane_id) AS trusted_lanes
FROM range(1, 11) a(i) CROSS JOIN range(1, 6) b(i)
     LEFT JOIN p ON p.company_coverage >= a.i AND p.supplier_coverage >= b.i
GROUP BY ALL
"""
WEEKLY_LANE_PRICES_SQL = _VALUES + """
SELECT date_trunc('week', estimation_date)::DATE AS week_start, lane_id, equipment_id,
       avg(total_charge_usd) AS mean_usd, median(total_charge_usd) AS median_usd, count(*) AS contract_days,
       count(DISTINCT datapoint_id) AS contracts, count(DISTINCT company_id) AS companies,
       count(DISTINCT supplier_id) AS suppliers
FROM vals GROUP BY ALL
"""
MONTHLY_LANE_PRICES_SQL = _VALUES + """
SELECT date_trunc('month', estimation_date)::DATE AS month, lane_id, equipment_id,
       avg(total_charge_usd) AS mean_usd, median(total_charge_usd) AS median_usd, count(*) AS contract_days,
       count(DISTINCT datapoint_id) AS contracts
FROM vals GROUP BY ALL
"""
LANE_PRICE_CHANGES_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
t AS (SELECT estimation_date, lane_id, equipment_id, median_charge_usd,
             lag(estimation_date) OVER w AS prev_date, lag(median_charge_usd) OVER w AS prev_median
      FROM daily_lane_prices WHERE dq_ok
      WINDOW w AS (PARTITION BY lane_id, equipment_id ORDER BY estimation_date))
SELECT *, median_charge_usd - prev_median AS change_usd,
       CASE WHEN prev_median <> 0 THEN 100 * (median_charge_usd - prev_median) / prev_median END AS change_pct
FROM t
"""
ROLLING_LANE_PRICES_7D_SQL = _VALUES + """
SELECT d.estimation_date, d.lane_id, d.equipment_id, avg(v.total_charge_usd) AS mean_7d, count(*) AS contract_days_7d
FROM (SELECT DISTINCT estimation_date, lane_id, equipment_id FROM vals) d
JOIN vals v ON v.lane_id = d.lane_id AND v.equipment_id = d.equipment_id
           AND v.estimation_date BETWEEN d.estimation_date - 6 AND d.estimation_date
GROUP BY ALL
"""
LANE_PRICE_VOLATILITY_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
t AS (SELECT lane_id, equipment_id, count(*) AS days, avg(median_charge_usd) AS mean_median,
             stddev_samp(median_charge_usd) AS stddev_median
      FROM daily_lane_prices WHERE dq_ok AND median_charge_usd IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN mean_median <> 0 THEN stddev_median / mean_median END AS cv FROM t
"""
LANE_PRICE_INDEX_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
pos AS (SELECT * FROM daily_lane_prices WHERE dq_ok AND median_charge_usd > 0),
base AS (SELECT lane_id, equipment_id, median_charge_usd AS base FROM pos WHERE estimation_date = DATE '2021-01-01')
SELECT p.estimation_date, count(*) AS pairs, 100 * avg(p.median_charge_usd / b.base) AS index_value
FROM pos p JOIN base b USING (lane_id, equipment_id) GROUP BY p.estimation_date
"""
PRICE_OUTLIER_CONTRACTS_SQL = _VALUES + """,
v AS (SELECT * FROM vals WHERE NOT isnan(total_charge_usd)),
g AS (SELECT estimation_date, lane_id, equipment_id, median(total_charge_usd) AS med
      FROM v GROUP BY ALL HAVING count(*) >= 5),
m AS (SELECT g.estimation_date, g.lane_id, g.equipment_id, g.med, median(abs(v.total_charge_usd - g.med)) AS mad
      FROM g JOIN v USING (estimation_date, lane_id, equipment_id) GROUP BY ALL)
SELECT v.estimation_date, v.datapoint_id, v.lane_id, v.equipment_id, v.total_charge_usd, m.med AS median_usd,
       m.mad AS mad_usd, abs(v.total_charge_usd - m.med) / m.mad AS score
FROM v JOIN m USING (estimation_date, lane_id, equipment_id)
WHERE m.mad <> 0 AND abs(v.total_charge_usd - m.med) > 3 * m.mad
"""
_REGION_VALUES = _VALUES + """,
rv AS (SELECT v.*, o.region_slug AS origin_region, d.region_slug AS destination_region
       FROM vals v JOIN stage_ports o ON o.port_id = TRY_CAST(left(v.lane_id, 4) AS INTEGER)
                   JOIN stage_ports d ON d.port_id = TRY_CAST(right(v.lane_id, 4) AS INTEGER))
"""
REGION_PAIR_DAILY_PRICES_SQL = _REGION_VALUES + """
SELECT estimation_date, origin_region, destination_region, equipment_id, avg(total_charge_usd) AS mean_usd,
       median(total_charge_usd) AS median_usd, count(*) AS contracts, count(DISTINCT company_id) AS companies,
       count(DISTINCT supplier_id) AS suppliers,
       count(DISTINCT company_id) >= 5 AND count(DISTINCT supplier_id) >= 2 AS dq_ok
FROM rv GROUP BY ALL
"""
PORT_OUTBOUND_PRICES_SQL = _VALUES + """
SELECT v.estimation_date, TRY_CAST(left(v.lane_id, 4) AS INTEGER) AS origin_port_id, v.equipment_id,
       avg(v.total_charge_usd) AS mean_usd, median(v.total_charge_usd) AS median_usd,
       count(DISTINCT TRY_CAST(right(v.lane_id, 4) AS INTEGER)) AS destinations, count(*) AS contracts
FROM vals v JOIN stage_ports o ON o.port_id = TRY_CAST(left(v.lane_id, 4) AS INTEGER)
GROUP BY ALL
"""
TOP_LANES_BY_CONTRACT_DAYS_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
c AS (SELECT equipment_id, lane_id, count(*) AS contract_days FROM daily_contract_totals GROUP BY ALL),
r AS (SELECT equipment_id, row_number() OVER (PARTITION BY equipment_id ORDER BY contract_days DESC, lane_id)::INTEGER
             AS rank, lane_id, contract_days FROM c)
SELECT * FROM r WHERE rank <= 10
"""
CURRENCY_MIX_BY_LANE_SQL = "WITH " + STAGED_RELATIONS_SQL + """,
j AS (SELECT d.lane_id, d.equipment_id, c.currency, count(*) AS lines
      FROM stage_datapoints d JOIN stage_charges c ON c.datapoint_id = d.datapoint_id GROUP BY ALL)
SELECT *, lines / sum(lines) OVER (PARTITION BY lane_id, equipment_id) AS share FROM j
"""
SUPPLIER_SHARE_BY_LANE_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
c AS (SELECT lane_id, equipment_id, supplier_id, count(*) AS contract_days FROM daily_contract_totals
      WHERE supplier_id IS NOT NULL GROUP BY ALL)
SELECT *, contract_days / sum(contract_days) OVER (PARTITION BY lane_id, equipment_id) AS share,
       row_number() OVER (PARTITION BY lane_id, equipment_id ORDER BY contract_days DESC, supplier_id)::INTEGER AS rank
FROM c
"""
COMPANY_ACTIVITY_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
a AS (SELECT company_id, count(DISTINCT datapoint_id) AS contracts, count(DISTINCT lane_id) AS lanes,
             count(DISTINCT supplier_id) AS suppliers, min(created_at) AS first_created,
             max(created_at) AS last_created FROM stage_datapoints GROUP BY company_id),
d AS (SELECT company_id, count(*) AS contract_days FROM daily_contract_totals GROUP BY company_id)
SELECT a.*, coalesce(d.contract_days, 0) AS contract_days FROM a LEFT JOIN d USING (company_id)
"""
CONTRACT_DURATION_STATS_SQL = "WITH " + STAGED_RELATIONS_SQL + """,
d AS (SELECT equipment_id, (valid_to_date - valid_from_date + 1)::INTEGER AS days FROM stage_datapoints
      WHERE valid_to_date >= valid_from_date)
SELECT equipment_id, count(*) AS contracts, min(days) AS min_days, max(days) AS max_days, avg(days) AS mean_days,
       median(days)::DOUBLE AS median_days
FROM d GROUP BY equipment_id
"""
CONTRACT_LEAD_TIMES_SQL = "WITH " + STAGED_RELATIONS_SQL + """,
d AS (SELECT date_trunc('month', created_at)::DATE AS month, (valid_from_date - created_at::DATE)::INTEGER AS lead
      FROM stage_datapoints)
SELECT month, count(*) AS contracts, count(*) FILTER (WHERE lead < 0) AS backdated, avg(lead) AS mean_lead,
       median(lead)::DOUBLE AS median_lead
FROM d GROUP BY month
"""
USD_CHARGE_VOLUME_BY_MONTH_SQL = "WITH " + PRICING_RELATIONS_SQL + """
SELECT date_trunc('month', estimation_date)::DATE AS month, currency, count(*) AS lines,
       sum(charge_usd) AS usd_total, count(*) FILTER (WHERE charge_usd IS NULL) AS zero_rate_lines
FROM converted_charge_lines GROUP BY ALL
"""
EQUIPMENT_MIX_BY_LANE_SQL = "WITH " + STAGED_RELATIONS_SQL + """,
c AS (SELECT lane_id, equipment_id, count(DISTINCT datapoint_id) AS contracts FROM stage_datapoints GROUP BY ALL)
SELECT *, contracts / sum(contracts) OVER (PARTITION BY lane_id) AS share FROM c
"""
