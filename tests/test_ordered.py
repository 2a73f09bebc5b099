"""Order-dependent operators on dense and sparse row numbers, against a walk over the rows."""

from __future__ import annotations

import random

import pytest

from regloom.operators.ordered import forward_fill, ordinal, running_max


@pytest.mark.parametrize("gap", [1, 7, 20_000, 10**12])
def test_equal_a_walk_over_the_rows(spark, gap):
    draw = random.Random(gap)
    rows, filled, places, largest = [], {}, {}, {}
    for sheet in "ab":
        at, last, most = -gap, None, None
        for place in range(300):
            at += draw.randint(1, gap)
            value = draw.choice([None, None, None, draw.randint(0, 10**6)])
            rows.append((sheet, at, value))
            largest[sheet, at] = most
            last = last if value is None else value
            most = value if most is None else max(most, value or 0)
            filled[sheet, at], places[sheet, at] = last, place
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "sheet string, row_no long, value long")
    for chunk in (4, 1 << 14):
        got = forward_fill(table, ["sheet"], "row_no", ["value"], chunk)
        assert {(r.sheet, r.row_no): r.value for r in got.collect()} == filled
        got = ordinal(table, ["sheet"], ["row_no"], "place", chunk)
        assert {(r.sheet, r.row_no): r.place for r in got.collect()} == places
        got = running_max(table, ["sheet"], ["row_no"], "value", "largest", chunk)
        assert {(r.sheet, r.row_no): r.largest for r in got.collect()} == largest
