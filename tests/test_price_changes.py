"""Which published prices later feed files add or change, on worked cases."""

from __future__ import annotations

import datetime as dt

from boxrate.operators.analytics import price_changes

DAY = dt.date(2021, 1, 4)
SCHEMA = ("estimation_date date, lane_id string, equipment_id int, avg_charge_usd double, median_charge_usd double, "
          "dq_ok boolean")


def test_price_changes(spark):
    nan = float("nan")
    old = [(DAY, "same", 1, 5.0, 5.0, True), (DAY, "rounding", 1, 1e6, 5.0, True), (DAY, "median", 1, 5.0, 5.0, True),
           (DAY, "trust", 1, 5.0, 5.0, False), (DAY, "nulls", 1, None, None, True), (DAY, "nan", 1, nan, nan, True),
           (DAY, "null to value", 1, None, 5.0, True), (DAY, "value to nan", 1, 5.0, 5.0, True)]
    new = [(DAY, "same", 1, 5.0, 5.0, True), (DAY, "rounding", 1, 1e6 + 1e-6, 5.0, True), (DAY, "median", 1, 5.0, 6.0, True),
           (DAY, "trust", 1, 5.0, 5.0, True), (DAY, "nulls", 1, None, None, True), (DAY, "nan", 1, nan, nan, True),
           (DAY, "null to value", 1, 5.0, 5.0, True), (DAY, "value to nan", 1, nan, 5.0, True),
           (DAY, "same", 2, 7.0, 8.0, False)]
    found = price_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA))
    assert found.columns == ["estimation_date", "lane_id", "equipment_id", "change", "old_avg_usd", "new_avg_usd",
                             "old_median_usd", "new_median_usd", "old_dq_ok", "new_dq_ok"]
    rows = {(r.lane_id, r.equipment_id): r for r in found.collect()}
    assert {key: r.change for key, r in rows.items()} == {
        ("median", 1): "changed", ("trust", 1): "changed", ("null to value", 1): "changed",
        ("value to nan", 1): "changed", ("same", 2): "added"}
    assert tuple(rows["same", 2])[4:] == (None, 7.0, None, 8.0, None, False)
