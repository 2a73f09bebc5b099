"""Access codes by upload team, on rows made up for the test."""

from __future__ import annotations

from regloom.operators.reports import access_codes_by_team


def test_codes_count_where_they_are_written(spark):
    rows = [
        ("uploads/mcu/a.xlsx", "w1c"), ("uploads/mcu/a.xlsx", "W1C"), ("uploads/mcu/b.xlsx", "W1C"), ("uploads/mcu/b.xlsx", None),
        ("uploads/mcu/b.xlsx", "rw "), ("uploads/c.xlsx", "XX"), ("other/uploads/x/d.xlsx", "XX"),
    ]
    got = access_codes_by_team(spark.createDataFrame(rows, "workbook_id string, attribute string")).collect()
    assert {tuple(r) for r in got} == {
        ("mcu", "W1C", True, 3, 2), ("mcu", "RW ", False, 1, 1), (None, "XX", False, 2, 2)}
