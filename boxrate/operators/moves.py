"""Why a lane's mean price moved since the day before: contracts that ended, exchange rates, contracts that began."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxrate.operators.day_stats import ContractArrays, dates, from_groups, taken
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.pricing import LANE, LANE_DAY_KEY, PRICING_RELATIONS_SQL, rates_and_tasks
from boxrate.params import Params


def explain_lane_price_moves(totals: DataFrame) -> DataFrame:
    """Split each daily move of a lane's mean price into three factors that multiply to it.

    ``totals`` are daily contract totals; null and NaN ones are left out. A contract
    stays if it has a value on the lane on both days. ``ended_factor`` is what the mean
    of the day before becomes without the contracts that ended, ``rate_factor`` how the
    staying ones moved, and ``begun_factor`` what new contracts add. There is a row for
    each lane-day with a staying contract; a factor is null if its divisor is 0.

    Each contract compares a day with its own days around it, so contract-days are read
    once and only lane-days are compared with each other.
    """
    values = totals.where(F.col("total_charge_usd").isNotNull() & ~F.isnan("total_charge_usd"))
    own = values.groupBy("datapoint_id", *LANE_DAY_KEY).agg(F.sum("total_charge_usd").alias("usd"), F.count("*").alias("n"))
    by_day = Window.partitionBy("datapoint_id", *LANE).orderBy("estimation_date")
    had = F.lag("estimation_date").over(by_day) == F.date_sub("estimation_date", 1)
    has = F.lead("estimation_date").over(by_day) == F.date_add("estimation_date", 1)
    own = own.withColumns({"stayed": F.coalesce(had, F.lit(False)), "stays": F.coalesce(has, F.lit(False))})

    def mean(condition: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(condition, F.col("usd"))), F.sum(F.when(condition, F.col("n"))))

    return _factors(own.groupBy(*LANE_DAY_KEY).agg(
        mean(F.lit(True)).alias("all"), mean(F.col("stayed")).alias("stayed"), mean(F.col("stays")).alias("stays")))


def _factors(days: DataFrame) -> DataFrame:
    """Moves from the means of lane-days: of ``all`` values, of contracts that ``stayed`` since the day before, and that have a value the next day (``stays``)."""
    # A staying contract has a value the day before, so the row before is that day's.
    before = Window.partitionBy(*LANE).orderBy("estimation_date")
    moves = days.withColumns({"old": F.lag("all").over(before), "old_stays": F.lag("stays").over(before)}).where("stayed is not null")
    return moves.select(
        *LANE_DAY_KEY, F.col("old").alias("old_mean_usd"), F.col("all").alias("new_mean_usd"), F.try_divide("old_stays", "old").alias("ended_factor"),
        F.try_divide("stayed", "old_stays").alias("rate_factor"), F.try_divide("all", "stayed").alias("begun_factor"))


def explain_contract_moves(contracts: DataFrame, staged: StagedInputs, params: Params) -> DataFrame:
    """``explain_lane_price_moves`` of monthly ``contract_periods`` with a margin of one day.

    Contract-days are compared in arrays of whole lanes and months; only lane-days become rows.
    """
    rates, tasks = rates_and_tasks(staged, params)
    keys, names = [*LANE, "period"], ("all", "stayed", "stays")
    schema = T.StructType([T.StructField("estimation_date", T.DateType()), *(contracts.schema[c] for c in LANE),
                           *(T.StructField(c, T.DoubleType()) for c in names)])

    def means(rows: pa.Table) -> Iterator[list]:
        held = ContractArrays(rows, rates, keys, ["datapoint_id"])
        ids, n_ids = held.codes["datapoint_id"]
        # Rows of the same contract on a lane count as one contract.
        _, some, unit = np.unique(held.group * n_ids + ids, return_index=True, return_inverse=True)
        month = rows["period"].take(pa.array(held.heads)).to_numpy().astype("datetime64[M]")
        begin, end = (m.astype("datetime64[D]").astype(np.int64) for m in (month, month + 1))
        for first, last in held.slices():
            contract, day, usd, has_value = held.totals(first - 1, last + 1)
            contract, day, usd = (a[has_value & ~np.isnan(usd)] for a in (contract, day, usd))
            # Numbers of neighbouring days follow each other only within a contract.
            width = last - first + 4
            own, at, n = np.unique(unit[contract] * width + day - first + 1, return_inverse=True, return_counts=True)
            usd, next_day = np.bincount(at, usd, len(own)), own[1:] == own[:-1] + 1
            stayed, stays = np.append(False, next_day)[:len(own)], np.append(next_day, False)[:len(own)]
            group, day = held.group[some[own // width]], own % width + first - 1
            inside = (day >= np.maximum(begin[group], first)) & (day < np.minimum(end[group], last + 1))
            days = last - first + 1
            lane_day, groups = group * days + day - first, len(held.heads) * days
            found = np.flatnonzero(np.bincount(lane_day[inside], minlength=groups))
            out = [dates(found % days + first), *taken(rows, LANE, held.heads[found // days])]
            for part in (inside, inside & stayed, inside & stays):
                total, count = (np.bincount(lane_day[part], of[part], groups)[found] for of in (usd, n))
                out.append(pa.array(total / np.maximum(count, 1), mask=count == 0))
            yield out

    return _factors(from_groups(contracts, tasks, keys, ["datapoint_id"], schema, means))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default range): each day's contracts joined with those of the day before.

EXPLAIN_LANE_PRICE_MOVES_SQL = "WITH " + PRICING_RELATIONS_SQL + """,
valued AS (
  SELECT estimation_date AS day, datapoint_id, lane_id, equipment_id, total_charge_usd AS usd
  FROM daily_contract_totals WHERE total_charge_usd IS NOT NULL AND NOT isnan(total_charge_usd)),
contract_days AS (SELECT DISTINCT day, datapoint_id, lane_id, equipment_id FROM valued),
staying AS (
  SELECT n.* FROM contract_days n JOIN contract_days o
    ON o.datapoint_id = n.datapoint_id AND o.lane_id = n.lane_id AND o.equipment_id = n.equipment_id AND o.day = n.day - 1),
lane_means AS (SELECT day, lane_id, equipment_id, avg(usd) AS usd FROM valued GROUP BY ALL),
staying_new AS (
  SELECT s.day, s.lane_id, s.equipment_id, avg(v.usd) AS usd
  FROM staying s JOIN valued v USING (day, datapoint_id, lane_id, equipment_id) GROUP BY ALL),
staying_old AS (
  SELECT s.day, s.lane_id, s.equipment_id, avg(v.usd) AS usd FROM staying s JOIN valued v
    ON v.datapoint_id = s.datapoint_id AND v.lane_id = s.lane_id AND v.equipment_id = s.equipment_id AND v.day = s.day - 1
  GROUP BY ALL)
SELECT n.day AS estimation_date, n.lane_id, n.equipment_id, o.usd AS old_mean_usd, n.usd AS new_mean_usd,
       so.usd / NULLIF(o.usd, 0) AS ended_factor, sn.usd / NULLIF(so.usd, 0) AS rate_factor,
       n.usd / NULLIF(sn.usd, 0) AS begun_factor
FROM staying_new sn
JOIN staying_old so USING (day, lane_id, equipment_id)
JOIN lane_means n USING (day, lane_id, equipment_id)
JOIN lane_means o ON o.day = n.day - 1 AND o.lane_id = n.lane_id AND o.equipment_id = n.equipment_id
"""
