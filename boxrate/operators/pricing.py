"""Daily contract totals and daily lane prices.

The plan follows the shape that keeps the expensive work small:

1. contracts that do not overlap the estimation range are dropped and the rest
   clipped to it;
2. each contract gets the list of its charge sums per currency; contracts and charges
   are both hash-partitioned by contract id, so this join needs no further shuffle;
3. contracts are dealt by lane, container type and month *before* days are expanded,
   so shuffles move contracts, not contract-days, and a busy lane is spread by month;
4. a task turns whole groups of contracts into arrays of contract-days (``day_stats``); only
   jobs that need each contract-day, and groups too large for a task, write them out as rows;
5. the arrays yield mean, exact median and both contributor counts per (day, lane,
   container type), and the port details are
   joined last from a side bounded by construction (one row per encodable port id).

Converting ``sum(values) * (1 / rate)`` instead of ``sum(value / rate)`` differs only
by floating-point rounding.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxrate.functions.dates import clip_to_range, days_between, month_start, week_start
from boxrate.functions.lanes import lane_destination, lane_origin
from boxrate.operators.day_stats import DayRates, day_stats
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.iterate import cut_lineage
from boxrate.operators.joins import broadcast_bounded, broadcast_if_small
from boxrate.operators.quantiles import DEFAULT_HOT_ROWS, group_percentiles, with_period
from boxrate.operators.staging import STAGED_RELATIONS_SQL, expand_copies, charge_sums
from boxrate.params import Params

LANE = ["lane_id", "equipment_id"]
LANE_DAY_KEY = ["estimation_date", *LANE]

# At some 20 days each, a task then sorts a few million contract-days.
CONTRACTS_PER_TASK = 100_000

CONTRACT_TOTAL_COLUMNS = ["estimation_date", "datapoint_id", "lane_id", "company_id", "supplier_id",
                          "equipment_id", "total_charge_usd"]

LANE_PRICE_COLUMNS = ["estimation_date", "lane_id", "equipment_id", "avg_charge_usd", "median_charge_usd",
                      "origin_port_id", "origin_port_name", "origin_region_slug", "destination_port_id",
                      "destination_port_name", "destination_region_slug", "dq_ok"]

# A lane encodes each port id in four digits, so at most this many port ids can
# ever match a lane; staged ports hold one row per id.
MAX_LANE_PORTS = 10_000


def _contracts_in_range(staged: StagedInputs, params: Params) -> DataFrame:
    return clip_to_range(staged.datapoints, params.start_date, params.end_date, "valid_from_date", "valid_to_date")


def rates_in_range(staged: StagedInputs, params: Params) -> DataFrame:
    """Staged rates of the range's days, keyed like contract-days, broadcast if small."""
    r = (staged.rates
         .where(F.col("exchange_rate_date").between(F.lit(params.start_date), F.lit(params.end_date)))
         .select(F.col("exchange_rate_date").alias("estimation_date"), "currency", "rate"))
    return broadcast_if_small(r)


def expand_contract_days(staged: StagedInputs, params: Params) -> DataFrame:
    """One row per staged contract row and each day of the range it is valid on.

    Both ends are inclusive; an inverted interval gives no rows and the
    creation time plays no part. Identical staged copies each give a row.
    """
    days = (_contracts_in_range(staged, params)
            .select("datapoint_id", "copies", F.explode(days_between("day_lo", "day_hi")).alias("estimation_date")))
    return expand_copies(days).select("estimation_date", "datapoint_id")


def converted_charge_lines(staged: StagedInputs, params: Params) -> DataFrame:
    """Every staged charge line of every valid contract-day, converted at that day's rate.

    A line whose currency has no rate that day gives no row; a rate listed twice
    doubles the line; a zero rate gives a null ``charge_usd``.
    """
    contracts = _contracts_in_range(staged, params).select("datapoint_id", "copies", "day_lo", "day_hi")
    lines = contracts.join(staged.charges, "datapoint_id")
    days = lines.withColumn("estimation_date", F.explode(days_between("day_lo", "day_hi")))
    rated = days.join(rates_in_range(staged, params), ["estimation_date", "currency"])
    out = (rated.withColumn("charge_usd", F.try_divide(F.col("charge_value"), F.col("rate")))
                .withColumn("n", F.col("copies") * F.col("lines")))
    return expand_copies(out, "n").select("estimation_date", "datapoint_id", "currency", "charge_value",
                                           "rate", "charge_usd")


def _worth(rates: DataFrame) -> DataFrame:
    """What a ``unit`` of each currency is worth in USD on each day."""
    return rates.groupBy("estimation_date", "currency").agg(F.sum(F.try_divide(F.lit(1.0), F.col("rate"))).alias("unit"))


def _rates_by_day(staged: StagedInputs, params: Params) -> DataFrame:
    return (staged.rates.where(F.col("exchange_rate_date").between(F.lit(params.start_date), F.lit(params.end_date)))
            .withColumnRenamed("exchange_rate_date", "estimation_date"))


def _day_rates(rates: DataFrame, units: str = "units") -> DataFrame:
    """One row per day that ``rates`` (``estimation_date``, ``currency``, ``rate``) has: what a unit of each currency is worth in USD.

    A rate listed twice counts twice; a currency whose rates are all zero has null.
    """
    return _worth(rates).groupBy("estimation_date").agg(F.map_from_entries(F.collect_list(F.struct("currency", "unit"))).alias(units))


def _converted(units: str) -> tuple[Column, Column]:
    """Whether a contract has a line with a rate in ``units``, and the sum of such ``lines`` in USD."""
    def usd(line: Column) -> Column:
        return line["value_sum"] * F.col(units)[line["currency"]]

    def has_rate(line: Column) -> Column:
        return F.map_contains_key(units, line["currency"])

    # Most contracts have one currency, which needs no loop.
    one, only = F.size("lines") == 1, F.col("lines")[0]
    total = F.aggregate("lines", F.lit(None).cast("double"), lambda t, line: F.coalesce(t + usd(line), t, usd(line)))
    return F.when(one, has_rate(only)).otherwise(F.exists("lines", has_rate)), F.when(one, usd(only)).otherwise(total)


def _task_count(staged: StagedInputs) -> int:
    """Tasks that expand contracts into days, so that each sorts a bounded number of contract-days in memory."""
    rows = staged.datapoints if staged.lane_rows is None else staged.lane_rows
    count = F.count(F.lit(1)) if staged.lane_rows is None else F.sum("rows")
    n = rows.agg(F.coalesce(count, F.lit(0)).alias("n")).first()["n"]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n / CONTRACTS_PER_TASK), min(cores, math.ceil(n / 5_000)), 1)


def _priced_range(staged: StagedInputs, params: Params) -> DataFrame:
    """Staged contract rows with the first and last day on which any row of the contract is valid."""
    envelope = {"_first": F.array_min("versions.valid_from_date"), "_last": F.array_max("versions.valid_to_date")}
    return clip_to_range(staged.datapoints.withColumns(envelope), params.start_date, params.end_date, "_first", "_last")


def contract_periods(staged: StagedInputs, params: Params, period: str | None = "month", margin: int = 0) -> DataFrame:
    """Staged contract rows with all that prices their days, one row per ``period`` (month or week) they touch.

    ``spans`` lists the validity of every staged row of a contract that has several,
    as each adds to the contract's total; ``lines`` are its charge sums. Without a period a contract
    has one row and no ``period`` column. With a ``margin``, the days of a row reach that far into
    the periods around, so that days can be compared with their neighbours.
    """
    lines = charge_sums(staged.charges).groupBy("datapoint_id").agg(
        F.collect_list(F.struct("currency", "value_sum")).alias("lines"))
    contracts = _priced_range(staged, params)
    spans = F.when(F.size("versions") > 1, F.transform("versions", lambda v: F.struct(
        v["valid_from_date"].alias("lo"), v["valid_to_date"].alias("hi"), v["copies"].alias("copies"))))
    rows = contracts.select("datapoint_id", "lane_id", "company_id", "supplier_id", "equipment_id", "copies", "day_lo",
                            "day_hi", spans.alias("spans")).join(lines, "datapoint_id")
    if period is None:
        return rows
    start, step = (week_start, "7 days") if period == "week" else (month_start, "1 month")
    rows = rows.withColumn("period", F.explode(F.sequence(start("day_lo"), start("day_hi"), F.expr(f"interval {step}"))))
    end = F.date_add("period", 6) if period == "week" else F.last_day("period")
    return rows.withColumns({"day_lo": F.greatest("day_lo", F.date_sub("period", margin)), "day_hi": F.least("day_hi", F.date_add(end, margin))})


def contract_days(contracts: DataFrame, staged: StagedInputs, params: Params, place: list[str] = LANE,
                  filled_rates: DataFrame | None = None) -> DataFrame:
    """Daily totals of ``contract_periods``, dealt by ``place`` and period before they are expanded.

    Grouping the result by ``place``, ``period`` and more needs no further shuffle. With
    ``filled_rates``, which has more rates than the staged ones, rows also have ``filled_charge_usd`` by them,
    and ``has_filled`` if a line has only such a rate.
    """
    keys = [*place, *(c for c in ("period",) if c in contracts.columns)]
    dealt = expand_copies(contracts.repartition(_task_count(staged), *keys).withColumn("_n", F.col("copies")), "_n")
    rates = _day_rates(_rates_by_day(staged, params))
    if filled_rates is not None:
        none = F.create_map().cast("map<string,double>")
        rates = _day_rates(filled_rates, "filled").join(rates, "estimation_date", "left").withColumn("units", F.coalesce("units", none))
    # One row per day of the range.
    days = (dealt.withColumn("estimation_date", F.explode(days_between("day_lo", "day_hi")))
            .join(broadcast_bounded(rates), "estimation_date"))
    # Most contracts have a single staged row, valid on all of these days.
    valid = F.when(F.col("spans").isNull(), F.col("copies")).otherwise(F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + F.when(
            F.col("estimation_date").between(s["lo"], s["hi"]), s["copies"]).otherwise(F.lit(0))))
    has_rate, usd = _converted("units")
    totals = [(valid * usd).alias("total_charge_usd")]
    if filled_rates is not None:
        has_rate, usd = _converted("filled")
        totals += [(valid * usd).alias("filled_charge_usd"), F.exists("lines", lambda line: F.map_contains_key(
            "filled", line["currency"]) & ~F.map_contains_key("units", line["currency"])).alias("has_filled")]
    kept = [c for c in contracts.columns if c not in ("copies", "day_lo", "day_hi", "spans", "lines")]
    return days.where(has_rate & (F.col("spans").isNull() | (valid > 0))).select("estimation_date", *kept, *totals)


def lane_contract_days(staged: StagedInputs, params: Params, period: str | None = "month") -> DataFrame:
    """``daily_contract_totals`` with the ``period`` of each day, partitioned by lane, container type and period."""
    return contract_days(contract_periods(staged, params, period), staged, params)


def daily_contract_totals(staged: StagedInputs, params: Params) -> DataFrame:
    """USD total of each staged contract on each day of the range it is valid.

    The total sums the contract's converted lines that day (nulls from zero
    rates skipped; null if all are null). A contract-day without any converted
    line has no row, so missing rates give partial totals. A contract staged k
    times gives k rows per day, each with k times the single-copy total.
    """
    return lane_contract_days(staged, params).select(*CONTRACT_TOTAL_COLUMNS)


def lane_day_stats(totals: DataFrame, hot_group_rows: int | None = None) -> DataFrame:
    """Per (day, lane, container type): mean, exact median and contributor counts.

    Mean and median are over non-null totals; company and supplier coverage
    count distinct non-null ids over all rows, null totals included. The
    distinct counts use sets (bounded by the number of companies and carriers)
    instead of two ``count_distinct`` that would expand every row.

    Lane-days with more than ``hot_group_rows`` values are ranked in slices (see
    ``group_percentiles``).
    """
    others = [F.avg("total_charge_usd").alias("avg_charge_usd"),
              F.size(F.collect_set("company_id")).cast("long").alias("company_coverage"),
              F.size(F.collect_set("supplier_id")).cast("long").alias("supplier_coverage")]
    return group_percentiles(totals, LANE_DAY_KEY, "total_charge_usd", {"median_charge_usd": 0.5}, others,
                             hot_group_rows)


def lane_coverage(totals: DataFrame) -> DataFrame:
    """Distinct companies and suppliers behind each lane, container type and day."""
    return totals.groupBy(*with_period(totals, LANE_DAY_KEY)).agg(
        F.size(F.collect_set("company_id")).cast("long").alias("company_coverage"),
        F.size(F.collect_set("supplier_id")).cast("long").alias("supplier_coverage"),
    ).drop("period")


def coverage_flag(params: Params) -> F.Column:
    """True when both coverages reach their thresholds; never null."""
    return F.coalesce((F.col("company_coverage") >= F.lit(params.company_coverage_ok))
                      & (F.col("supplier_coverage") >= F.lit(params.supplier_coverage_ok)), F.lit(False))


def lane_ports(stage_ports: DataFrame) -> DataFrame:
    """Staged ports that a lane id can reference: at most one row per id in 0..9999."""
    return (stage_ports.where(F.col("port_id").between(0, MAX_LANE_PORTS - 1))
                       .select(F.col("port_id").cast("int").alias("port_id"), "port_name", "region_slug"))


def attach_ports(df: DataFrame, stage_ports: DataFrame) -> DataFrame:
    """Decode both port ids from ``lane_id`` and add their names and regions.

    Inner joins: a lane whose origin or destination is not a staged port is
    dropped.
    """
    ports = broadcast_bounded(lane_ports(stage_ports))
    origin = ports.select(F.col("port_id").alias("origin_port_id"), F.col("port_name").alias("origin_port_name"),
                          F.col("region_slug").alias("origin_region_slug"))
    dest = ports.select(F.col("port_id").alias("destination_port_id"),
                        F.col("port_name").alias("destination_port_name"),
                        F.col("region_slug").alias("destination_region_slug"))
    decoded = df.withColumns({"origin_port_id": lane_origin("lane_id"),
                              "destination_port_id": lane_destination("lane_id")})
    return decoded.join(origin, "origin_port_id").join(dest, "destination_port_id")


def lane_prices_with_coverage(totals: DataFrame, stage_ports: DataFrame, params: Params,
                              hot_group_rows: int | None = None) -> DataFrame:
    """Daily lane prices plus their ``company_coverage`` and ``supplier_coverage``."""
    return _with_ports(lane_day_stats(totals, hot_group_rows), stage_ports, params)


def priced_lane_coverage(staged: StagedInputs, params: Params) -> DataFrame:
    """``lane_coverage`` of the staged contracts."""
    return place_days(staged, params, {}, COVERAGE, hot_group_rows=None).select(*LANE_DAY_KEY, *COVERAGE.values())


def _with_ports(stats: DataFrame, stage_ports: DataFrame, params: Params) -> DataFrame:
    flagged = stats.withColumn("dq_ok", coverage_flag(params))
    return attach_ports(flagged, stage_ports).select(*LANE_PRICE_COLUMNS, "company_coverage", "supplier_coverage")


def contract_values(totals: DataFrame) -> DataFrame:
    """Contract-days whose total is a value (not null)."""
    return totals.where(F.col("total_charge_usd").isNotNull())


def has_hot_group(staged: StagedInputs, hot_group_rows: int, days: int = 1, pooled: bool = False) -> bool:
    """Whether a group of contract-days may have more than ``hot_group_rows`` values.

    A group of one lane and container type over ``days`` days has at most that many
    values for each of the lane's feed rows; a ``pooled`` group spans several lanes
    and is bounded by all feed rows.
    """
    rows = staged.lane_rows.agg(F.sum("rows").alias("rows")) if pooled else staged.lane_rows
    return not rows.where(F.col("rows") * days > F.lit(hot_group_rows)).isEmpty()


def has_large_group(staged: StagedInputs, params: Params, days: int = 1, place: list[str] = LANE,
                    locate: Callable[[DataFrame], DataFrame] | None = None, hot_group_rows: int | None = DEFAULT_HOT_ROWS) -> bool:
    """Whether a group of contract-days has more than ``hot_group_rows`` of them.

    Only where one may be that large (see ``has_hot_group``), contract-days are counted by lane and added up by group.
    """
    pooled = locate is not None
    if hot_group_rows is None or not has_hot_group(staged, hot_group_rows, days, pooled):
        return False
    rows = _priced_range(staged, params)
    if not pooled:
        # Few lanes: each has at least hot_group_rows / days feed rows.
        busy = staged.lane_rows.where(F.col("rows") * days > F.lit(hot_group_rows)).select(*LANE)
        rows = rows.join(F.broadcast(busy), LANE, "left_semi")
    lane_days = (rows.select(*LANE, "copies", F.explode(days_between("day_lo", "day_hi")).alias("estimation_date"))
                 .groupBy(*LANE_DAY_KEY).agg(F.sum("copies").alias("n")))
    start = {1: F.col, 7: week_start}.get(days, month_start)
    sizes = (locate(lane_days) if locate else lane_days).groupBy(*place, start("estimation_date")).agg(F.sum("n").alias("n"))
    return not sizes.where(F.col("n") > F.lit(hot_group_rows)).isEmpty()


def contracts_for_medians(staged: StagedInputs, params: Params, days: int = 1, place: list[str] = LANE,
                          locate: Callable[[DataFrame], DataFrame] | None = None,
                          hot_group_rows: int | None = DEFAULT_HOT_ROWS) -> tuple[DataFrame, int | None]:
    """``contract_periods``, and the size above which the medians of their groups need slices.

    The size is ``None`` if no group is that large. Only if there is such a group the contracts are stored, before their
    days are expanded, as its medians read the totals repeatedly. Groups that pool lanes have another
    ``place``, whose columns ``locate`` adds to the contracts.
    """
    contracts = contract_periods(staged, params, "week" if days == 7 else "month")
    if locate:
        contracts = locate(contracts)
    if not has_large_group(staged, params, days, place, locate, hot_group_rows):
        return contracts, None
    return cut_lineage(contracts), hot_group_rows


def totals_for_medians(staged: StagedInputs, params: Params, days: int = 1, place: list[str] = LANE,
                       locate: Callable[[DataFrame], DataFrame] | None = None, filled_rates: DataFrame | None = None,
                       hot_group_rows: int | None = DEFAULT_HOT_ROWS) -> tuple[DataFrame, int | None]:
    """Contract totals of ``contracts_for_medians``, and the size above which their groups need slices."""
    contracts, hot_rows = contracts_for_medians(staged, params, days, place, locate, hot_group_rows)
    return contract_days(contracts, staged, params, place, filled_rates), hot_rows


COVERAGE = {"company_id": "company_coverage", "supplier_id": "supplier_coverage"}


def rates_and_tasks(staged: StagedInputs, params: Params) -> tuple[DayRates, int]:
    """The staged rates for arrays of contract-days, and how many tasks make such arrays."""
    return DayRates.collect(_worth(_rates_by_day(staged, params))), _task_count(staged)


def contract_day_stats(contracts: DataFrame, staged: StagedInputs, params: Params, place: list[str], quantiles: dict[str, float],
                       distinct: dict[str, str], values_only: bool = False, interpolate: bool = True) -> DataFrame:
    """``day_stats`` of ``contract_periods`` at the staged rates."""
    return day_stats(contracts, *rates_and_tasks(staged, params), place, quantiles, distinct, values_only, interpolate)


def place_days(staged: StagedInputs, params: Params, quantiles: dict[str, float], distinct: dict[str, str],
               place: list[str] = LANE, locate: Callable[[DataFrame], DataFrame] | None = None, values_only: bool = False,
               hot_group_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """``day_stats`` of the staged contracts, by lane and container type or another ``place``.

    Only groups that are too large for one task have their contract-days written out as rows.
    """
    contracts, hot_rows = contracts_for_medians(staged, params, 1, place, locate, hot_group_rows)
    if hot_rows is None:
        return contract_day_stats(contracts, staged, params, place, quantiles, distinct, values_only)
    totals = contract_days(contracts, staged, params, place)
    return group_percentiles(contract_values(totals) if values_only else totals, ["estimation_date", *place], "total_charge_usd", quantiles, [
        F.avg("total_charge_usd").alias("mean"), F.count(F.lit(1)).alias("contracts"),
        *[F.size(F.collect_set(c)).cast("long").alias(name) for c, name in distinct.items()]], hot_rows)


def contracts_with(staged: StagedInputs, condition: Callable[[Column], Column]) -> StagedInputs:
    """The inputs with only the contracts that have a staged row for which ``condition`` holds.

    Such contracts keep all their rows, so their totals don't change; filter the
    prices afterwards. The condition gets a row's ``lane_id``, ``equipment_id`` and so on as a struct.
    """
    return dataclasses.replace(staged, datapoints=staged.datapoints.where(F.exists("versions", condition)))


def lane_prices_with_coverage_split(staged: StagedInputs, params: Params,
                                    hot_group_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Lane prices with coverage; large lane-days take the bucketed exact median.

    Contract totals are always formed from whole contracts. Both ways (see ``place_days``)
    give the same exact medians.
    """
    stats = place_days(staged, params, {"median_charge_usd": 0.5}, COVERAGE, hot_group_rows=hot_group_rows)
    return _with_ports(stats.withColumnRenamed("mean", "avg_charge_usd"), staged.ports, params)


def daily_lane_prices(staged: StagedInputs, params: Params, hot_group_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Daily mean and median USD price per lane and container type, with port details.

    ``dq_ok`` flags lane-days backed by at least ``company_coverage_ok``
    distinct companies and ``supplier_coverage_ok`` distinct carriers; failing
    rows are kept. Lanes with a port that is not staged are dropped. Lanes
    whose lane-days may exceed ``hot_group_rows`` values compute their exact
    medians by a bucketed rank search (``None`` disables the split).
    """
    return lane_prices_with_coverage_split(staged, params, hot_group_rows).select(*LANE_PRICE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default parameters: the contract-day
# cross join written literally, as a check on the rewritten plan above.

PRICING_RELATIONS_SQL = STAGED_RELATIONS_SQL + """,
date_spine AS (
  SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2021-06-05', INTERVAL 1 DAY)) AS DATE)
    AS estimation_date),
expand_contract_days AS (
  SELECT d.estimation_date, s.datapoint_id
  FROM date_spine d JOIN stage_datapoints s ON d.estimation_date BETWEEN s.valid_from_date AND s.valid_to_date),
converted_charge_lines AS (
  SELECT e.estimation_date, e.datapoint_id, c.currency, c.charge_value, r.rate,
         c.charge_value / NULLIF(r.rate, 0) AS charge_usd
  FROM expand_contract_days e
  JOIN stage_charges c ON c.datapoint_id = e.datapoint_id
  JOIN stage_exchange_rates r ON r.currency = c.currency AND r.exchange_rate_date = e.estimation_date),
day_totals AS (
  SELECT estimation_date, datapoint_id, sum(charge_usd) AS total_charge_usd
  FROM converted_charge_lines GROUP BY estimation_date, datapoint_id),
daily_contract_totals AS (
  SELECT t.estimation_date, s.datapoint_id, s.lane_id, s.company_id, s.supplier_id, s.equipment_id,
         t.total_charge_usd
  FROM day_totals t JOIN stage_datapoints s ON s.datapoint_id = t.datapoint_id),
lane_coverage AS (
  SELECT estimation_date, lane_id, equipment_id, count(DISTINCT company_id) AS company_coverage,
         count(DISTINCT supplier_id) AS supplier_coverage
  FROM daily_contract_totals GROUP BY estimation_date, lane_id, equipment_id),
lane_day_prices AS (
  SELECT estimation_date, lane_id, equipment_id, avg(total_charge_usd) AS avg_charge_usd,
         percentile_cont(0.5) WITHIN GROUP (ORDER BY total_charge_usd) AS median_charge_usd
  FROM daily_contract_totals GROUP BY estimation_date, lane_id, equipment_id),
daily_lane_prices AS (
  SELECT p.estimation_date, p.lane_id, p.equipment_id, p.avg_charge_usd, p.median_charge_usd,
         o.port_id::INTEGER AS origin_port_id, o.port_name AS origin_port_name, o.region_slug AS origin_region_slug,
         d.port_id::INTEGER AS destination_port_id, d.port_name AS destination_port_name,
         d.region_slug AS destination_region_slug,
         (c.company_coverage >= 5 AND c.supplier_coverage >= 2) AS dq_ok
  FROM lane_day_prices p
  JOIN lane_coverage c USING (estimation_date, lane_id, equipment_id)
  JOIN stage_ports o ON o.port_id = TRY_CAST(left(p.lane_id, 4) AS INTEGER)
  JOIN stage_ports d ON d.port_id = TRY_CAST(right(p.lane_id, 4) AS INTEGER))
"""

EXPAND_CONTRACT_DAYS_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT * FROM expand_contract_days"
CONVERTED_CHARGE_LINES_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT * FROM converted_charge_lines"
DAILY_CONTRACT_TOTALS_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT * FROM daily_contract_totals"
LANE_COVERAGE_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT * FROM lane_coverage"
DAILY_LANE_PRICES_SQL = "WITH " + PRICING_RELATIONS_SQL + "SELECT * FROM daily_lane_prices"
