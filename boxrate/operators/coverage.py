"""Periods in which lanes have enough companies and carriers, past and future.

Contracts are kept as intervals. Each shipper's (and each carrier's) intervals on a lane
are merged, and only the days on which one begins or ends matter after that. So ten
years of validity cost about as much as a few months, and a lane never holds more rows
than there are such days, however many contracts it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.operators.inputs import StagedInputs
from boxrate.operators.staging import STAGED_RELATIONS_SQL
from boxrate.params import Params

LANE = ["lane_id", "equipment_id"]


def covered_lane_periods(staged: StagedInputs, params: Params) -> DataFrame:
    """Longest unbroken runs of days on which a lane reaches both coverage thresholds.

    Counted are contracts with a staged charge line, whatever the exchange rates; both
    ends of a validity are included, and one that ends before it starts never counts.
    ``fewest_companies`` and ``fewest_suppliers`` are the lowest daily counts of a run.
    """
    charged = staged.datapoints.join(staged.charges.select("datapoint_id"), "datapoint_id", "left_semi").where("valid_from_date <= valid_to_date")
    companies, suppliers = (_changes(charged, who) for who in ("company_id", "supplier_id"))
    changes = companies.withColumn("suppliers", F.lit(0)).unionByName(suppliers.select(*LANE, "day", F.lit(0).alias("companies"), F.col("suppliers")))
    changes = changes.groupBy(*LANE, "day").agg(F.sum("companies").alias("companies"), F.sum("suppliers").alias("suppliers"))

    by_day = Window.partitionBy(*LANE).orderBy("day")
    counts = changes.select(*LANE, "day", F.lead("day").over(by_day).alias("next"), *(F.sum(c).over(by_day).alias(c) for c in ("companies", "suppliers")))
    enough = (F.col("companies") >= params.company_coverage_ok) & (F.col("suppliers") >= params.supplier_coverage_ok)
    # Spans between changes follow each other without gaps, so a run ends at a span with too few.
    runs = counts.withColumn("run", F.sum(F.when(enough, 0).otherwise(1)).over(by_day)).where(enough & F.col("next").isNotNull())
    return runs.groupBy(*LANE, "run").agg(
        F.min("day").alias("first_day"), F.date_sub(F.max("next"), 1).alias("last_day"),
        F.min("companies").alias("fewest_companies"), F.min("suppliers").alias("fewest_suppliers")).drop("run")


def _changes(contracts: DataFrame, who: str) -> DataFrame:
    """Per lane and day, by how many the companies (or carriers) with a valid contract change."""
    name = {"company_id": "companies", "supplier_id": "suppliers"}[who]
    # At most one interval for each first day is left of any number of contracts.
    spans = contracts.groupBy(*LANE, who, F.col("valid_from_date").alias("start")).agg(F.max("valid_to_date").alias("end"))
    by_start = Window.partitionBy(*LANE, who).orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("span", F.sum("opens").over(by_start))
    merged = spans.groupBy(*LANE, who, "span").agg(F.min("start").alias("start"), F.date_add(F.max("end"), 1).alias("end"))
    ends = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias(name)), F.struct(F.col("end").alias("day"), F.lit(-1).alias(name)))
    return merged.select(*LANE, F.inline(ends)).groupBy(*LANE, "day").agg(F.sum(name).alias(name))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default thresholds): every day of every contract, written out.

COVERED_LANE_PERIODS_SQL = "WITH " + STAGED_RELATIONS_SQL + """,
valid_days AS (
  SELECT lane_id, equipment_id, company_id, supplier_id,
         CAST(unnest(generate_series(valid_from_date, valid_to_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM stage_datapoints WHERE datapoint_id IN (SELECT datapoint_id FROM stage_charges)),
covered AS (
  SELECT lane_id, equipment_id, day, count(DISTINCT company_id) AS companies, count(DISTINCT supplier_id) AS suppliers
  FROM valid_days GROUP BY ALL HAVING companies >= 5 AND suppliers >= 2),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY lane_id, equipment_id ORDER BY day) AS INTEGER) AS run FROM covered)
SELECT lane_id, equipment_id, min(day) AS first_day, max(day) AS last_day, min(companies) AS fewest_companies,
       min(suppliers) AS fewest_suppliers
FROM runs GROUP BY lane_id, equipment_id, run
"""
