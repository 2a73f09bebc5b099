"""Bit positions, reset values and addresses of small register sheets made up for the tests."""

from __future__ import annotations

import random

from builders import register_rows
from pyspark.sql import functions as F

from regloom.functions.parse import bit_length, number_hex


def test_numbers_of_any_length(spark):
    rng = random.Random(3)
    values = [0, 1, 7, 8, 255, 10**18 - 1, 10**18, 2**64, 10**40, *(rng.getrandbits(n) for n in (60, 64, 90, 200, 999))]
    texts = [(t, v) for v in values for t in (str(v), hex(v), f" 0X00_{v:X} ", f"000{v}_")]
    odd = [(t, None) for t in (None, "", "_", "none", "0x", "-1", "1.0", "0xG", "1 2", "FF")]
    df = spark.createDataFrame([(t, None if v is None else f"{v:X}") for t, v in texts + odd], "text string, want string")
    rows = df.select("text", "want", number_hex("text").alias("got"), bit_length(number_hex("text")).alias("n")).collect()
    for r in rows:
        assert r.got == r.want, r
        assert r.n == (None if r.want is None else int(r.want, 16).bit_length()), r


def _fields(spark, rows):
    schema = "row_no long, reg string, bit_offset string, bit_width string, reset string, size long"
    df = spark.createDataFrame(rows, schema)
    return df.select("*", F.lit("wb").alias("workbook_id"), F.lit("s").alias("sheet"), F.lit("f").alias("field"))


def _random_fields(n_registers: int):
    rng = random.Random(5)
    rows = []
    for reg in range(n_registers):
        size = rng.choice([None, 8, 32, 64, 100])
        for _ in range(rng.randint(1, 4)):
            offset = rng.choice([None, *map(str, range(0, 100, 7))]) if rng.random() < 0.9 else "9" * 25
            width = rng.choice([None, "0", "-1", "8.5"]) if rng.random() < 0.1 else str(rng.choice([1, 5, 8, 40]))
            reset = rng.choice([None, "none"]) if rng.random() < 0.1 else rng.choice(["0x0", "1", "0x1F", "0xAB_CDEF0123"])
            rows.append((len(rows), f"r{reg}", offset, width, reset, size))
    return rows


def _span(row):
    _, _, offset, width, _, _ = row
    if offset is None or width is None or not width.isdigit() or int(width) < 1:
        return None
    return set(range(int(offset), int(offset) + int(width)))
