"""Published tables: interrupted runs, withdrawn companies and relations read by name. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxrate.operators import pricing
from boxrate.params import Params
from boxrate.plans import pipeline
from boxrate.sources.snapshots import SnapshotTable
from boxrate.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.test_increments import D1, D2, _tables

PARAMS = Params(start_date=D1, end_date=D2, company_coverage_ok=1, supplier_coverage_ok=1)
RUN1, RUN2 = dt.datetime(2021, 7, 1), dt.datetime(2021, 7, 2)


def _warehouse(spark, root: str, last_file: int) -> Warehouse:
    """A warehouse with the made-up tables staged up to a file."""
    wh = Warehouse(spark, root)
    wh.setup()
    raw = _tables(spark, last_file)
    for table in ("exchange_rates", "ports", "regions"):
        getattr(raw, table).write.mode("overwrite").parquet(wh.path("raw", table))
    for feed in ("datapoints", "charges"):
        pipeline.write_staged(wh, feed, pipeline.new_staged_rows(feed, getattr(raw, feed), wh.staged(feed)))
    return wh


def _prices(wh: Warehouse) -> list[tuple]:
    return collect_rows(pricing.daily_lane_prices(pipeline.warehouse_inputs(wh), PARAMS))


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_run_that_stops_while_publishing(spark, tmp_path, monkeypatch, stop_at):
    """Publishing switches three tables: the audit with the counts before, the prices, and the completed audit."""
    wh = _warehouse(spark, str(tmp_path / "warehouse"), 1)
    pipeline.publish_prices(wh, pricing.daily_lane_prices(pipeline.warehouse_inputs(wh), PARAMS), RUN1)
    old = collect_rows(wh.prices())
    new = pricing.daily_lane_prices(pipeline.warehouse_inputs(_warehouse(spark, str(tmp_path / "later"), 2)), PARAMS)
    publish, calls = SnapshotTable._publish, []

    def stopping(table, parts, run_date, latest):
        calls.append(table)
        if len(calls) == stop_at:
            raise InterruptedError
        return publish(table, parts, run_date, latest)

    monkeypatch.setattr(SnapshotTable, "_publish", stopping)
    with pytest.raises(InterruptedError):
        pipeline.publish_prices(wh, new, RUN2)
    assert_same_rows(collect_rows(wh.prices()), old if stop_at < 3 else collect_rows(new))
    pipeline.publish_prices(wh, new, RUN2)
    assert_same_rows(collect_rows(wh.prices()), collect_rows(new))
    # Two lanes are priced on each day, before and after the second run.
    assert sorted(map(tuple, wh.audit().collect())) == [
        (day, *before, 2, 1, 1, 2, run) for day, run, before in ((D1, RUN1, (0, 0, 0, 0)), (D1, RUN2, (2, 1, 1, 2)), (D2, RUN1, (0, 0, 0, 0)), (D2, RUN2, (2, 1, 1, 2)))]


def test_days_are_replaced_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.setup()
    rows = lambda *pairs: spark.createDataFrame([(day, lane, 1, n, n) for day, lane, n in pairs], wh.coverage_table.schema)
    wh.coverage_table.replace(rows((D1, "a", 1), (D2, "a", 1)))
    first = wh.coverage_table.states()[0].parts[0][0]
    wh.coverage_table.replace_days(rows((D2, "b", 2)), [D2])
    assert {(r[0], r[1]) for r in wh.coverage().collect()} == {(D1, "a"), (D2, "b")}
    assert wh.coverage_table.states()[0].parts[0] == (first, (D1,))
    wh.coverage_table.replace_days(rows(), [D1, D2])
    assert wh.coverage().collect() == [] and len(wh.coverage_table.states()[0].parts) == 1


def test_withdrawal_equals_prices_without_the_company(spark, tmp_path):
    wh = _warehouse(spark, str(tmp_path), 2)
    # Contract 2 also has a row of company 1, so its charges must stay.
    shared = wh.read("stage", "datapoints").where("datapoint_id = 2").withColumn("company_id", F.lit(1))
    shared.write.mode("append").partitionBy("file_id").parquet(wh.path("stage", "datapoints"))
    wh.price_table.replace(pricing.daily_lane_prices(pipeline.warehouse_inputs(wh), PARAMS))
    before = collect_rows(wh.prices())
    assert_same_rows(collect_rows(pipeline.withdraw_company(wh, 77, PARAMS)), before)

    prices = collect_rows(pipeline.withdraw_company(wh, 1, PARAMS))
    assert prices != before
    assert_same_rows(prices, _prices(wh))
    assert {(r["datapoint_id"], r["company_id"]) for r in wh.staged("datapoints").collect()} == {(2, 2), (3, 3)}
    assert {r["datapoint_id"] for r in wh.staged("charges").collect()} == {2, 3}
    snapshot = wh.price_table.states()[0]
    assert_same_rows(collect_rows(pipeline.withdraw_company(wh, 1, PARAMS)), prices)
    assert wh.price_table.states()[0] == snapshot

    # The only contract of the second file goes, and with it that file's last row.
    assert_same_rows(collect_rows(pipeline.withdraw_company(wh, 3, PARAMS)), _prices(wh))
    assert {r["datapoint_id"] for r in wh.staged("datapoints").collect()} == {2}
