"""Hand-worked coverage periods, price moves, feed quality and releases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from boxrate.operators import coverage, feed_quality, moves
from boxrate.operators.inputs import StagedInputs
from boxrate.params import Params
from boxrate.sources.tables import FeedTables
from boxrate.streaming import releases
from tests.compare import assert_same_rows, collect_rows
from tests.test_increments import _tables

FEED = "d_id long, created timestamp_ntz, origin_pid long, destination_pid long, valid_from date, valid_to date, company_id int, supplier_id int, equipment_id int, file_no int"
CHARGES = "d_id long, currency string, charge_value double, file_no int"


def _day(n: int) -> dt.date:
    return dt.date(2030, 1, 1) + dt.timedelta(days=n - 1)


def test_covered_periods(spark):
    """Two companies are enough; their contracts touch, overlap, repeat, end before they start or have no charge."""
    spans = [(1, 1, 10), (2, 5, 7), (2, 8, 12), (2, 6, 6), (1, 20, 20), (3, 20, 21), (3, 22, 21), (1, 21, 30)]
    contracts = [(i, dt.datetime(2029, 1, 1), 1, 2, _day(a), _day(b), company, company, 2, 1) for i, (company, a, b) in enumerate(spans)]
    contracts += [contracts[0], (99, *contracts[0][1:4], _day(1), _day(30), 5, 5, 2, 1)]
    charges = [(i, "XXX", 1.0, 1) for i in range(len(spans))]
    other = _tables(spark, 1)
    staged = StagedInputs.from_raw(FeedTables(spark.createDataFrame(contracts, FEED), spark.createDataFrame(charges, CHARGES), other.exchange_rates, other.ports, other.regions))
    found = coverage.covered_lane_periods(staged, Params(company_coverage_ok=2, supplier_coverage_ok=2))
    assert sorted(map(tuple, found.collect())) == [("000100002", 2, _day(5), _day(10), 2, 2), ("000100002", 2, _day(20), _day(21), 2, 2)]


def test_price_moves(spark):
    """Contract 2 ends, contract 3 begins, and contract 1 stays at a new rate; on another lane nothing stays."""
    rows = [(1, 1, "a", 100.0), (1, 2, "a", 200.0), (2, 1, "a", 110.0), (2, 3, "a", 300.0), (2, 4, "a", None), (2, 5, "a", float("nan")), (1, 6, "b", 5.0), (3, 6, "b", 5.0), (4, 3, "a", 1.0)]
    totals = spark.createDataFrame([(_day(d), i, lane, 2, usd) for d, i, lane, usd in rows], "estimation_date date, datapoint_id long, lane_id string, equipment_id int, total_charge_usd double")
    assert_same_rows(collect_rows(moves.explain_lane_price_moves(totals)), [(_day(2), "a", 2, 150.0, 205.0, 100 / 150, 1.1, 205 / 110)])


def test_feed_quality(spark):
    """Contract 1 is repeated twice, contract 2 comes after its charge, and contract 9 never comes."""
    contracts = [(i, None, 1, 2, _day(1), _day(2), 1, 1, 2, n) for i, n in ((1, 1), (1, 2), (2, 2), (1, 5), (None, 5))]
    charges = [(2, "USD", 1.0, 1), (9, None, 1.0, 1), (9, "USD", None, 3), (None, "USD", 1.0, 3)]
    found = feed_quality.feed_quality_by_file(spark.createDataFrame(contracts, FEED), spark.createDataFrame(charges, CHARGES)).collect()
    assert len(found) == 4 * 14
    by_check = {}
    for r in sorted(found, key=lambda r: r["file_no"]):
        by_check.setdefault((r["column_name"], r["check"], r["model"]), []).append((r["failures"], r["new_failures"]))
    assert by_check["datapoint_id", "unique", "raw_datapoints"] == [(0, 0), (1, 1), (1, 0), (1, 0)]
    assert by_check["datapoint_id", "relationships", "raw_charges"] == [(2, 2), (1, -1), (2, 1), (2, 0)]
    assert by_check["datapoint_id", "not_null", "raw_datapoints"] == [(0, 0), (0, 0), (0, 0), (1, 1)]
    assert by_check["created_at", "not_null", "raw_datapoints"] == [(1, 1), (3, 2), (3, 0), (5, 2)]
    assert by_check["currency", "not_null", "raw_charges"] == [(1, 1), (1, 0), (1, 0), (1, 0)]


def test_releases_follow_late_files(spark, tmp_path):
    """File 2 holds back file 3 until the second portion, in which file 1 also turns out to have come earlier."""
    at = lambda hour: dt.datetime(2030, 1, 1, hour)
    portions = [[(1, "charges", 1, at(5)), (1, "charges", 3, at(1)), (1, "charges", 0, at(1)), (2, "charges", 2, at(1)), (None, "charges", 1, at(1))],
                [(1, "charges", 2, at(9)), (1, "charges", 2, at(11)), (1, "charges", 1, at(4))], []]
    released = []
    for rows in portions:
        spark.createDataFrame(rows, "sender_id long, feed string, file_no int, received_at timestamp_ntz").write.mode("append").parquet(f"{tmp_path}/log")
        found = releases.release_files_in_order(spark, f"{tmp_path}/log", f"{tmp_path}/arrivals", f"{tmp_path}/checkpoint").collect()
        released.append(sorted((r["file_no"], r["received_at"].hour, r["released_at"].hour) for r in found))
    assert released == [[(1, 5, 5)], [(1, 4, 4), (2, 9, 9), (3, 1, 9)], [(1, 4, 4), (2, 9, 9), (3, 1, 9)]]
