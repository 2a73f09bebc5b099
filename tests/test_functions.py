"""Column parsers and access-code decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regloom.functions import access_type, read_effect, write_effect
from regloom.functions.access import ACCESS_CODES
from regloom.functions.parse import array_spec, base_address, bit_offset, hex_text, int_text, is_reserved_name


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_all_codes_decode_in_both_cases(spark):
    codes = [c[0] for c in ACCESS_CODES]
    assert len(codes) == 25
    values = codes + [c.lower() for c in codes]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(access_type("v"), write_effect("v"), read_effect("v")).collect()
    expected = [(a, m, r) for _, a, m, r in ACCESS_CODES] * 2
    assert [tuple(r) for r in got] == expected


def test_unknown_codes_are_null(spark):
    got = one_column(spark, ["rw ", "XX", "R/W", "", None, "RW1C"], access_type)
    assert got == [None] * 6


def test_access_groups(spark):
    assert one_column(spark, ["RC", "RS", "WC", "W1", "WO1", "RO"], access_type) == [
        "read-write", "read-write", "write-only", "writeOnce", "writeOnce", "read-only",
    ]


@pytest.mark.parametrize(
    "text, value",
    [
        ("0x10", 16), ("0X10", None), (" 0x10 ", 16), ("0x1000_0000", 4096), ("16", None),
        ("0xFFFFFFFFFFFFFFFF", None), ("0x7FFFFFFFFFFFFFFF", 2**63 - 1),
        ("0x000000000000000000001", 1), ("0x", None), (None, None), ("ab0x1Fz", 31),
    ],
)
def test_base_address(spark, text, value):
    assert one_column(spark, [text], base_address) == [value]


@pytest.mark.parametrize(
    "text, value",
    [("[31:16]", "16"), ("[0:7]", "7"), ("[3]", "3"), ("[07]", "07"), ("7:0", None), ("[ 3]", None), (None, None)],
)
def test_bit_offset(spark, text, value):
    assert one_column(spark, [text], bit_offset) == [value]


@pytest.mark.parametrize(
    "text, value",
    [
        ("8", 8), ("-5", -5), ("007", 7), ("8.5", None), ("16.0", None), ("0x8", None), (" 8", None),
        ("", None), ("wide", None), ("2147483647", 2147483647), ("2147483648", None), ("8\n", None),
    ],
)
def test_int_text(spark, text, value):
    assert one_column(spark, [text], int_text) == [value]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("ch{n}_cfg, n = 9~10", (True, "ch", 9, 10)),
        ("a{n}", (True, "a", None, None)),
        ("ctrl", (False, "", None, None)),
        ("a{n}, n = 3~ 4", (True, "a", 3, 4)),
        ("a{n}, n=3～4", (True, "a", 3, None)),
        ("a{n}, n=1~99999999999", (True, "a", 1, None)),
        ("x{n}y{n}, n=0~1", (True, "x", 0, 1)),
        ("plain, n=2~5", (False, "", 2, 5)),
    ],
)
def test_array_spec(spark, name, expected):
    df = spark.createDataFrame([(name,)], "v string").select(array_spec("v").alias("s"))
    r = df.select("s.is_array", "s.stem", "s.start", "s.end").first()
    assert tuple(r) == expected


def test_reserved_names(spark):
    names = ["rsvd", "rsvd1", "reserved12", "RSVD", "Reserved", "rsvd_0", "rsvd ", "rsvd\n", "reserved"]
    assert one_column(spark, names, is_reserved_name) == [True, True, True, False, False, False, False, False, True]


def test_hex_text(spark):
    df = spark.createDataFrame([(0,), (255,), (4100,), (None,)], "v long")
    assert [r[0] for r in df.select(hex_text("v")).collect()] == ["0x0", "0xFF", "0x1004", None]
