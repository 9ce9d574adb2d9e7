"""Warehouse runs: staging increments, publishing prices with the run audit, refresh, backfill, upsert, withdrawal.

A refresh is the scheduled job: load at most the next file of each feed, stage
the new rows, rebuild the published price table and record the audit. A run that
stops in between is finished by calling it again with the same run date: staged
files are written again in place, and published tables change all at once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.functions.dates import clip_to_range, days_between
from boxrate.operators import audit as audit_ops
from boxrate.operators import pricing, staging
from boxrate.operators.inputs import StagedInputs
from boxrate.operators.iterate import cut_lineage
from boxrate.operators.joins import broadcast_if_small
from boxrate.params import Params
from boxrate.sources import feeds
from boxrate.sources.snapshots import SnapshotTable
from boxrate.sources.warehouse import LEDGER, QUARANTINE, RAW, RAW_TABLES, STAGE, Warehouse


class DuplicateIdsError(ValueError):
    """A feed increment repeats a contract id; pricing assumes ids are unique."""


def new_staged_rows(feed: str, rows: DataFrame, staged_before: DataFrame) -> DataFrame:
    """Rows of a set of feed files that staging adds, with the ``file_id`` that adds them.

    ``rows`` are raw feed rows with a ``file_no`` column, all from files later
    than everything in ``staged_before``. Equal to staging the files one at
    a time in ascending order: contracts whose id is not staged yet, from the
    first of these files that carries the id (all its copies); charges the
    same per (contract, currency).
    """
    if feed == "datapoints":
        fresh = staging.new_datapoints(rows, staged_before)
        key, cols = ["datapoint_id"], staging.STAGED_DATAPOINT_COLUMNS
    else:
        fresh = staging.new_charges(rows, staged_before)
        key, cols = ["datapoint_id", "currency"], staging.STAGED_CHARGE_COLUMNS
    first = fresh.groupBy(*key).agg(F.min("file_no").alias("file_no"))
    return fresh.join(first, [*key, "file_no"], "left_semi").select(*cols, F.col("file_no").alias("file_id"))


def write_staged(wh: Warehouse, feed: str, staged_rows: DataFrame) -> None:
    """Write staged rows into their files' partitions (a rerun replaces the same partitions)."""
    (staged_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id")
     .parquet(wh.path(STAGE, feed)))


def stage_feed_files(wh: Warehouse, feed: str, first_file: int, last_file: int | None = None,
                     require_unique_ids: bool = False) -> None:
    """Stage loaded feed files ``first_file``..``last_file`` in one job.

    Each file's rows go into the staged table's partition for that file, so
    staging a file again replaces rather than adds. Contracts of withdrawn
    companies are left out.
    """
    # A feed's files are recorded without gaps, so files up to the last one are whole.
    _stage(wh, feed, first_file, min(first_file if last_file is None else last_file, wh.last_file(feed)), require_unique_ids)


def _stage(wh: Warehouse, feed: str, first_file: int, last_file: int, require_unique_ids: bool = False) -> None:
    rows = wh.read(RAW, feed).where(F.col("file_id").between(first_file, last_file)).withColumnRenamed("file_id", "file_no")
    if feed == "datapoints":
        rows = rows.join(wh.withdrawn(), "company_id", "left_anti")
    out = new_staged_rows(feed, rows, wh.staged(feed, before_file=first_file))
    if require_unique_ids and feed == "datapoints":
        dupes = out.groupBy("datapoint_id").count().where(F.col("count") > 1)
        if not dupes.isEmpty():
            raise DuplicateIdsError(f"datapoints files {first_file}-{last_file} repeat contract ids")
    write_staged(wh, feed, out)


def stage_pending_files(wh: Warehouse, feed: str) -> None:
    """Stage every recorded file after the last one that added staged rows.

    This includes files that an earlier run loaded but did not get to stage.
    Staging a file again replaces its rows, so files that added none do no harm.
    """
    staged = wh.read(STAGE, feed).agg(F.coalesce(F.max("file_id"), F.lit(0)).alias("last")).first()["last"]
    last = wh.last_file(feed)
    if last > staged:
        _stage(wh, feed, staged + 1, last)


def quarantine_ports(wh: Warehouse, raw_ports: DataFrame) -> DataFrame:
    """Replace the quarantine table with the surplus rows of ``raw_ports`` and return it."""
    staging.quarantine_duplicate_ports(raw_ports).write.mode("overwrite").parquet(wh.path(STAGE, QUARANTINE))
    return wh.read(STAGE, QUARANTINE)


def warehouse_inputs(wh: Warehouse) -> StagedInputs:
    """Staged inputs for pricing from the warehouse's staged tables and raw snapshots."""
    return StagedInputs.from_staged(
        wh.staged("datapoints"), wh.staged("charges"),
        staging.stage_exchange_rates(wh.read(RAW, "exchange_rates")),
        staging.stage_ports(wh.read(RAW, "ports")),
        staging.stage_regions(wh.read(RAW, "regions")))


def store_before_counts(wh: Warehouse, run_ts: dt.datetime, first_run: bool | None = None) -> None:
    """Put the trusted counts of the prices that this run replaces into the audit, unless it is the first run.

    Snapshots know their run, so a repeated run finds the prices and the audit from
    before it, even if it had already published. ``first_run`` defaults to whether no
    other run has published prices.
    """
    _, old_prices = wh.price_table.states(run_ts)
    latest_audit, old_audit = wh.audit_table.states(run_ts)
    audit = wh.audit_table.read(old_audit)
    if not (old_prices.number == 0 if first_run is None else first_run):
        audit = audit.unionByName(audit_ops.before_rows(wh.price_table.read(old_prices), run_ts))
    wh.audit_table.replace(audit, run_ts, latest_audit)


def publish_prices(wh: Warehouse, new_prices: DataFrame, run_ts: dt.datetime, first_run: bool | None = None) -> None:
    """Replace the published price table and record the run in the audit.

    Calling it again with the same ``run_ts`` finishes a run that was interrupted: no
    count is lost, and no day appears twice.
    """
    store_before_counts(wh, run_ts, first_run)
    published = wh.price_table.replace(new_prices, run_ts)
    complete_audit(wh, published, run_ts)


def complete_audit(wh: Warehouse, published: DataFrame, run_ts: dt.datetime) -> None:
    latest, _ = wh.audit_table.states()
    wh.audit_table.replace(audit_ops.completed(wh.audit_table.read(latest), published, run_ts), run_ts, latest)


def refresh(wh: Warehouse, feed_dir: str, params: Params, run_ts: dt.datetime, first_run: bool | None = None,
            template: str = feeds.DEFAULT_FILE_TEMPLATE) -> dict[str, int | None]:
    """One scheduled run: ingest and stage the next file per feed, rebuild prices, audit.

    Returns the file number loaded per feed (None where no file was waiting).
    With no new file the rebuilt table equals the previous one. Feeds, ports and the
    old prices don't depend on each other, so their jobs run side by side.
    """
    with ThreadPoolExecutor() as pool:
        before = pool.submit(store_before_counts, wh, run_ts, first_run)
        ports = pool.submit(quarantine_ports, wh, wh.read(RAW, "ports"))
        loaded = feeds.ingest_run(wh, feed_dir, run_ts, template)
        staged = [pool.submit(stage_pending_files, wh, feed) for feed in feeds.FEEDS]
    for job in (before, ports, *staged):
        job.result()
    published = wh.price_table.replace(pricing.daily_lane_prices(warehouse_inputs(wh), params), run_ts)
    complete_audit(wh, published, run_ts)
    return loaded


def backfill(wh: Warehouse, staged: StagedInputs, params: Params) -> DataFrame:
    """Rebuild the published table for ``params``' range, replacing all previous days."""
    return wh.price_table.replace(pricing.daily_lane_prices(staged, params))


# -- incremental upsert -----------------------------------------------------------

def affected_lane_days(staged: StagedInputs, changed: DataFrame, params: Params) -> DataFrame:
    """(day, lane, container type) keys that the contracts in ``changed`` (``datapoint_id``, repeats allowed) can change.

    A contract staged with several rows adds its total of a day to the lanes of
    all of them, so each day of any row counts for every lane of the contract.
    """
    contracts = staged.datapoints.join(changed, "datapoint_id", "left_semi")
    clipped = clip_to_range(contracts, params.start_date, params.end_date, "valid_from_date", "valid_to_date")
    # Of the rows that begin on the same day, the longest covers the others.
    lanes = clipped.select("day_lo", "day_hi", F.explode("versions").alias("v")).groupBy(
        "day_lo", "v.lane_id", "v.equipment_id").agg(F.max("day_hi").alias("day_hi"))
    return lanes.select(F.explode(days_between("day_lo", "day_hi")).alias("estimation_date"), "lane_id",
                        "equipment_id").distinct()


def contracts_on_lanes(staged: StagedInputs, keys: DataFrame) -> StagedInputs:
    """The inputs with only the contracts that have a row on a lane of ``keys``, each with all its rows.

    Staged contracts are read once, and stay partitioned by id if the lanes are few enough to broadcast.
    """
    lanes = broadcast_if_small(keys.select("lane_id", "equipment_id").distinct().withColumn("_on_lane", F.lit(True)))
    marked = staged.datapoints.join(lanes, ["lane_id", "equipment_id"], "left")
    kept = marked.withColumn("_on_lane", F.max("_on_lane").over(Window.partitionBy("datapoint_id"))).where("_on_lane").drop("_on_lane")
    return dataclasses.replace(staged, datapoints=kept)


def merge_into(table: SnapshotTable, fresh: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace the rows of ``keys`` in a published table by those of ``fresh``, and return the table.

    Keys without a fresh row lose theirs. Other rows of the same days are carried over,
    and the files of other days stay as they are.
    """
    days = [r["estimation_date"] for r in keys.select("estimation_date").distinct().collect()]
    current = table.read()
    if not days:
        return current
    kept = current.where(F.col("estimation_date").isin(days)).join(keys, pricing.LANE_DAY_KEY, "left_anti")
    return table.replace_days(kept.unionByName(fresh.join(keys, pricing.LANE_DAY_KEY, "left_semi")), days)


def upsert_prices(wh: Warehouse, staged: StagedInputs, new_contracts: DataFrame, new_charges: DataFrame,
                  params: Params) -> DataFrame:
    """Recompute only the lane-days touched by new rows and merge them into the published table.

    Touched keys are recomputed from all contracts with a row on a touched lane.
    """
    changed = new_contracts.select("datapoint_id").unionByName(new_charges.select("datapoint_id"))
    keys = cut_lineage(affected_lane_days(staged, changed, params))
    return merge_into(wh.price_table, pricing.daily_lane_prices(contracts_on_lanes(staged, keys), params), keys)


# -- withdrawal ---------------------------------------------------------------------

def withdraw_company(wh: Warehouse, company_id: int, params: Params) -> DataFrame:
    """Take a shipper out of the data pool and return the corrected price table.

    Its staged contract rows are deleted, and the charge lines of contracts that have
    no row left. Only the lane-days that they influenced are priced again. Files that
    arrive later don't bring the company back. An unknown company, or one that was
    withdrawn before, changes nothing.

    The contract rows go last. If the run stops before that, calling it again repeats
    all steps with the same result.
    """
    company = F.col("company_id") == F.lit(company_id)
    wh.record_withdrawal(company_id)
    contracts, charges = wh.read(STAGE, "datapoints"), wh.read(STAGE, "charges")
    ids = cut_lineage(contracts.where(company).select("datapoint_id").distinct())
    if ids.isEmpty():
        return wh.prices()
    shared = contracts.where(~company).join(ids, "datapoint_id", "left_semi").select("datapoint_id")
    gone = cut_lineage(ids.join(shared, "datapoint_id", "left_anti"))

    before = warehouse_inputs(wh)
    left_contracts, left_charges = contracts.where(~company), charges.join(gone, "datapoint_id", "left_anti")
    after = StagedInputs.from_staged(left_contracts.drop("file_id"), left_charges.drop("file_id"), before.rates, before.ports, before.regions)
    keys = cut_lineage(affected_lane_days(before, ids, params))
    prices = merge_into(wh.price_table, pricing.daily_lane_prices(contracts_on_lanes(after, keys), params), keys)
    _keep_only(wh, "charges", left_charges, charges.join(gone, "datapoint_id", "left_semi"))
    _keep_only(wh, "datapoints", left_contracts, contracts.where(company))
    return prices


def _keep_only(wh: Warehouse, feed: str, left: DataFrame, deleted: DataFrame) -> None:
    """Write the files anew that ``deleted`` has rows of, with the rows of ``left``."""
    files = {r["file_id"] for r in deleted.select("file_id").distinct().collect()}
    if not files:
        return
    rows = left.where(F.col("file_id").isin(list(files)))
    filled = {r["file_id"] for r in rows.select("file_id").distinct().collect()}
    if filled:
        write_staged(wh, feed, rows)
    for file_id in files - filled:
        wh.empty_staged_file(feed, file_id)


# -- reports over the warehouse ----------------------------------------------------

def loaded_file_report(wh: Warehouse) -> DataFrame:
    """Per recorded file: (file_name, file_id, status, row_count) with the rows present in the raw table."""
    parts = []
    for feed in feeds.FEEDS:
        present = (wh.read(RAW, feed).groupBy("file_id").agg(F.count(F.lit(1)).alias("present")))
        rows = (wh.ledger().where(F.col("file_name") == F.lit(feed))
                .join(present, "file_id", "left")
                .select("file_name", "file_id", "status", F.coalesce("present", F.lit(0)).cast("long").alias("row_count")))
        parts.append(rows)
    return parts[0].unionByName(parts[1])


def raw_layer_report(wh: Warehouse) -> DataFrame:
    """(table_name, row_count, column_count) for the raw tables and the ledger, as they are now."""
    return _counted(wh, [(RAW, table) for table in (*RAW_TABLES, LEDGER)]).select("table_name", "row_count", "column_count")


def table_inventory(wh: Warehouse) -> DataFrame:
    """(layer, table_name, column_count, row_count) for every table of the warehouse."""
    return _counted(wh, [("raw", "file_metadata"), ("raw", "datapoints"), ("raw", "charges"), ("raw", "ports"),
                         ("raw", "regions"), ("raw", "exchange_rates"), ("stage", "datapoints"),
                         ("stage", "charges"), ("final", "charges_aggregated"), ("final", "counter")])


def _counted(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    parts = []
    for layer, table in tables:
        df = wh.read(layer, table)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
            F.lit(len(df.columns)).cast("int").alias("column_count"), "row_count"))
    return functools.reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, default parameters): lane prices without the company that has the most staged contract rows.

PRICES_WITHOUT_LARGEST_COMPANY_SQL = "WITH " + staging.STAGED_RELATIONS_SQL + """,
remaining AS (
  SELECT * FROM stage_datapoints WHERE company_id <> (
    SELECT company_id FROM stage_datapoints GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1))
""" + pricing.PRICING_RELATIONS_SQL.removeprefix(staging.STAGED_RELATIONS_SQL).replace("stage_datapoints s", "remaining s") + "SELECT * FROM daily_lane_prices"
