"""Declarative data checks: not-null, unique and relationship tests, graded pass/warn/error.

A check counts failures on any DataFrame:

* ``not_null``: rows where the column is null (one aggregation per table
  covers all its columns);
* ``unique``: distinct non-null values that occur more than once (one failure
  per repeated value, not per surplus row);
* ``relationships``: child rows whose non-null key is missing from the parent.

Each count is graded: ``pass`` at zero failures, otherwise ``error`` when the
count exceeds the check's ``error_above`` threshold (0 by default) and
``warn`` below it; a check with no error threshold only ever warns. The whole
suite runs as one Spark job that returns one row per check.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.operators import staging
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.iterate import cut_lineage
from boxrate.operators.pricing import LANE_PRICE_COLUMNS, PRICING_RELATIONS_SQL, daily_lane_prices
from boxrate.params import Params
from boxrate.sources.tables import FeedTables

NOT_NULL, UNIQUE, RELATIONSHIPS = "not_null", "unique", "relationships"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    parent_model: str | None = None
    parent_column: str | None = None
    error_above: int | None = 0

    def status(self) -> F.Column:
        failures = F.col("failures")
        if self.error_above is None:
            failing = F.lit("warn")
        else:
            failing = F.when(failures > F.lit(self.error_above), F.lit("error")).otherwise(F.lit("warn"))
        return F.when(failures == 0, F.lit("pass")).otherwise(failing)


def _not_null(model: str, columns: list[str], **kw) -> list[Check]:
    return [Check(model, c, NOT_NULL, **kw) for c in columns]


STAGED_DATAPOINT_SOURCE_COLUMNS = list(staging.DATAPOINT_RENAMES.values())

DEFAULT_SUITE: tuple[Check, ...] = (
    *_not_null("raw_ports", staging.STAGED_PORT_COLUMNS),
    Check("raw_ports", "port_id", UNIQUE, error_above=None),
    Check("raw_ports", "port_code", UNIQUE, error_above=2),
    *_not_null("stage_ports", staging.STAGED_PORT_COLUMNS),
    Check("stage_ports", "port_id", UNIQUE),
    Check("stage_ports", "port_code", UNIQUE),
    *_not_null("stage_regions", ["region_slug", "region_name"]),
    *_not_null("stage_exchange_rates", ["exchange_rate_date", "currency", "rate"]),
    *_not_null("raw_datapoints", STAGED_DATAPOINT_SOURCE_COLUMNS),
    Check("raw_datapoints", "datapoint_id", UNIQUE),
    *_not_null("stage_datapoints", STAGED_DATAPOINT_SOURCE_COLUMNS),
    Check("stage_datapoints", "datapoint_id", UNIQUE),
    *_not_null("raw_charges", staging.STAGED_CHARGE_COLUMNS),
    Check("raw_charges", "datapoint_id", RELATIONSHIPS, "raw_datapoints", "datapoint_id"),
    *_not_null("stage_charges", staging.STAGED_CHARGE_COLUMNS),
    Check("stage_charges", "datapoint_id", RELATIONSHIPS, "stage_datapoints", "datapoint_id"),
    *_not_null("result", LANE_PRICE_COLUMNS),
)


def _graded(counts: DataFrame, checks: list[Check]) -> DataFrame:
    """Add ``status`` to failure counts of ``checks`` (all of one model and kind)."""
    status = F.lit(None).cast("string")
    for c in checks:
        status = F.when(F.col("column_name") == F.lit(c.column), c.status()).otherwise(status)
    return counts.select("model", "column_name", "check", F.col("failures").cast("long").alias("failures"),
                         status.alias("status"))


def not_null_failures(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``(model, column_name, check, failures)`` for every column, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"'{model}' AS model", f"stack({len(columns)}, {stack}) AS (column_name, failures)",
                             f"'{NOT_NULL}' AS check")


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(UNIQUE).alias("check"), "failures")


def relationship_failures(child: DataFrame, model: str, column: str, parent: DataFrame,
                          parent_column: str) -> DataFrame:
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).select(column).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(RELATIONSHIPS).alias("check"),
        "failures")


def run_checks(models: dict[str, DataFrame], suite: tuple[Check, ...] = DEFAULT_SUITE) -> DataFrame:
    """Run ``suite`` over named tables: one row per check with failures and status."""
    parts: list[DataFrame] = []
    not_null: dict[str, list[Check]] = {}
    for c in suite:
        if c.check == NOT_NULL:
            not_null.setdefault(c.model, []).append(c)
        elif c.check == UNIQUE:
            parts.append(_graded(unique_failures(models[c.model], c.model, c.column), [c]))
        else:
            parts.append(_graded(relationship_failures(models[c.model], c.model, c.column, models[c.parent_model],
                                                       c.parent_column), [c]))
    for model, cs in not_null.items():
        parts.insert(0, _graded(not_null_failures(models[model], model, [c.column for c in cs]), cs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_models(raw: FeedTables, params: Params) -> dict[str, DataFrame]:
    """The tables the default suite reads: renamed raw feeds, staged tables and the result.

    The feeds are staged once and stored, as several checks and the result read them.
    """
    staged = StagedInputs.from_raw(raw)
    with ThreadPoolExecutor() as pool:
        datapoints, charges = pool.map(cut_lineage, (staged.datapoints, staged.charges))
    staged = dataclasses.replace(staged, datapoints=datapoints, charges=charges)
    return {
        "raw_ports": staging.rename(raw.ports, staging.PORT_RENAMES),
        "raw_datapoints": staging.rename(raw.datapoints, staging.DATAPOINT_RENAMES),
        "raw_charges": staging.rename(raw.charges, staging.CHARGE_RENAMES),
        "stage_ports": staged.ports,
        "stage_regions": staged.regions,
        "stage_exchange_rates": staged.rates,
        "stage_datapoints": staging.expand_copies(datapoints.drop("versions")),
        "stage_charges": staging.expand_copies(charges, "lines"),
        "result": daily_lane_prices(staged, params),
    }


def data_quality_report(raw: FeedTables, params: Params) -> DataFrame:
    """All declared checks over raw, staged and result tables, graded pass, warn or error."""
    return run_checks(check_models(raw, params))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default parameters), generated from the suite.

_RAW_RELATIONS_SQL = """,
raw_ports AS (SELECT pid AS port_id, code AS port_code, slug AS region_slug, name AS port_name,
                     country AS port_country, country_code FROM ports),
raw_datapoints AS (SELECT d_id AS datapoint_id, created AS created_at, origin_pid AS origin_port_id,
                          destination_pid AS destination_port_id, valid_from AS valid_from_date,
                          valid_to AS valid_to_date, company_id, supplier_id, equipment_id FROM datapoints),
raw_charges AS (SELECT d_id AS datapoint_id, currency, charge_value FROM charges),
result AS (SELECT * FROM daily_lane_prices)
"""


def _check_sql(c: Check) -> str:
    if c.check == NOT_NULL:
        failures = f"(SELECT count(*) FROM {c.model} WHERE {c.column} IS NULL)"
    elif c.check == UNIQUE:
        failures = (f"(SELECT count(*) FROM (SELECT {c.column} FROM {c.model} WHERE {c.column} IS NOT NULL "
                    f"GROUP BY {c.column} HAVING count(*) > 1))")
    else:
        failures = (f"(SELECT count(*) FROM {c.model} ch WHERE ch.{c.column} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {c.parent_model} p WHERE p.{c.parent_column} = ch.{c.column}))")
    if c.error_above is None:
        failing = "'warn'"
    else:
        failing = f"CASE WHEN f > {c.error_above} THEN 'error' ELSE 'warn' END"
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.check}' AS \"check\", f AS failures, "
            f"CASE WHEN f = 0 THEN 'pass' ELSE {failing} END AS status FROM (SELECT {failures} AS f)")


DATA_QUALITY_REPORT_SQL = ("WITH " + PRICING_RELATIONS_SQL + _RAW_RELATIONS_SQL
                           + "\nUNION ALL\n".join(_check_sql(c) for c in DEFAULT_SUITE))
