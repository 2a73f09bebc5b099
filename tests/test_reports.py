"""Reports and block operators on three small workbooks made up for the test.

``a`` holds one case for each report, ``b`` has the same identity as ``a``, and
``c`` is rejected because it has no vendor sheet.
"""

from __future__ import annotations

import pytest
from builders import ADDRESS_HEADER, REGISTER_HEADER, VENDOR_HEADER, corpus_from_workbooks

from regloom.operators.firmware import firmware_constants, header_lines
from regloom.operators.reports import frequent_field_names
from regloom.plans import queries as q
from regloom.sources.tables import TABLES

HEADER = REGISTER_HEADER[:7]
VENDOR = (VENDOR_HEADER, [("acme", "periph", "soc", "1.0")])
ONE_REGISTER = {
    "address_map": (ADDRESS_HEADER, [("regs", "0x0", "0x100")]),
    "regs": (HEADER, [("0x0", "ctrl", "en", "[0]", "1", "RW", "0x0")]),
}
WORKBOOKS = {
    "a": {
        "version": VENDOR,
        "address_map": (ADDRESS_HEADER, [
            ("uart", "0x1000", "0x100"), ("dma", "0x1080", "0x100"), ("UART", "0x1000", "4096"), ("spare", "0x2000", "0x10"),
            ("dma", "0x3000", "0x10"),
        ]),
        "uart": (HEADER, [
            ("0x0", "ctrl", "en", "[0]", "1", "RW", "0x0"),
            (None, None, "mode", "[31:1]", "31", "W1C", "0x0"),
            ("0x4", "stat", "rsvd", "[31:0]", "32", "RO", "0x0"),
            ("0x8", "buf{n}, n=0~1", "data", "[31:0]", "32", "RC", "0x0"),
            ("0x10", "ctrl", "late", "[0]", "16", "RW", "0x0"),
            ("0x0C", "alias", "x", "[0]", "32", "RW", "0x0"),
            ("0x10", "other", "y", "[1]", "16", "RW", "0x0"),
        ]),
        "dma": (HEADER, [
            ("0x0", "old{n}, n=3~1", "f", "[0]", "32", "RW", "0x0"), ("0x4", "bad{n}", "g", "[0]", "32", "RW", "0x0"),
        ]),
        "lone": (HEADER, []),
    },
    "b": {"version": VENDOR, **ONE_REGISTER},
    "c": ONE_REGISTER,
}

EXPECTED = {
    "attach_registers": {
        ("a", 0, "uart", ("ctrl", "buf_0", "buf_1", "alias", "other")), ("a", 1, "dma", ()), ("a", 2, "UART", ()),
        ("a", 3, "spare", ()), ("a", 4, "dma", ()), ("b", 0, "regs", ("ctrl",)), ("c", 0, "regs", ("ctrl",)),
    },
    "assemble_component": {
        ("a", "acme", "periph", "soc", "1.0", "soc", ("uart", "dma", "UART", "spare", "dma"), 5),
        ("b", "acme", "periph", "soc", "1.0", "soc", ("regs",), 1),
    },
    "absolute_register_map": {
        ("a", 0, "uart", "ctrl", 0, "0x0", 32, "0x1000"), ("a", 0, "uart", "buf_0", 1, "0x8", 32, "0x1008"),
        ("a", 0, "uart", "buf_1", 2, "0xC", 32, "0x100C"), ("a", 0, "uart", "alias", 3, "0x0C", 32, "0x100C"),
        ("a", 0, "uart", "other", 4, "0x10", 32, "0x1010"), ("b", 0, "regs", "ctrl", 0, "0x0", 1, "0x0"),
    },
    "vlnv_conflicts": {("acme", "periph", "soc", "1.0", 2, ("a", "b"))},
    "access_profile": {
        ("read-write", None, None, 5, 2), ("read-write", "oneToClear", None, 1, 1), ("read-write", None, "clear", 2, 1),
    },
    "vendor_summary": {("acme", 2, 6, 8)},
    "diagnostics_summary": {("block_without_sheet", "warning", 1, 1 / 3), ("missing_vendor_sheet", "error", 1, 1 / 3)},
    "overlapping_blocks": {("a", 0, 1, "uart", "dma")},
    "block_name_case_mismatches": {("a", 2, "UART", ("uart",))},
    "empty_register_sheets": {("a", "dma", 2, True), ("a", "lone", 0, False)},
    "dropped_array_registers": {("a", "dma", "old{n}, n=3~1", "descending", 1), ("a", "dma", "bad{n}", "no_range", 1)},
    "duplicate_register_names": {("a", "uart", "ctrl", ("0x0", "0x10"))},
    "shared_address_registers": {("a", "uart", "0x10", ("ctrl", "other"))},
    "reserved_only_registers": {("a", "uart", "stat", 1)},
    "approx_field_name_counts": {("en", 2), ("mode", 1), ("data", 2), ("late", 1), ("x", 1), ("y", 1)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("reports")
    corpus = corpus_from_workbooks(spark, WORKBOOKS)
    for table in TABLES:
        rows = getattr(corpus, table)
        rows.union(rows.limit(3)).write.parquet(f"{path}/{table}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    rows = getattr(q, name)(spark, folder).collect()
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]
    assert set(got) == EXPECTED[name] and len(got) == len(EXPECTED[name])


def test_estimated_registers_by_vendor(spark, folder):
    [row] = q.approx_distinct_registers_by_vendor(spark, folder).collect()
    assert row.vendor == "acme" and row.est_registers == pytest.approx(5, rel=0.05)


def test_constants_without_a_clear_value(spark):
    registers = spark.createDataFrame(
        [("w", "uart", "Ctrl", "0x0"), ("w", "uart", "ctrl", "0x4"), ("w", "2nd", "größe 𝒳", None)],
        "workbook_id string, block string, reg string, absolute_address string",
    )
    masks = [("tx-en", "4", "2"), ("all", "0", "64"), ("top", "63", "1"), ("past", "63", "2"), ("none", None, "1"), ("zero", "0", "0"),
             ("same", "1", "1"), ("SAME", "1", "1")]
    fields = spark.createDataFrame(
        [("w", "uart", "c", *m) for m in masks],
        "workbook_id string, block string, reg string, field string, bit_offset string, bit_width string",
    )
    constants = firmware_constants(registers, fields)
    assert {r["name"]: r["value"] for r in constants.collect()} == {
        "UART_CTRL_ADDR": None, "_2ND_GR__E___ADDR": None, "UART_C_TX_EN_MASK": "0x30", "UART_C_ALL_MASK": "0xFFFFFFFFFFFFFFFF",
        "UART_C_TOP_MASK": "0x8000000000000000", "UART_C_PAST_MASK": None, "UART_C_NONE_MASK": None, "UART_C_ZERO_MASK": None,
        "UART_C_SAME_MASK": "0x2",
    }
    lines = [r.line for r in header_lines(constants, registers.select("workbook_id").distinct()).orderBy("key").collect()]
    assert lines[0] == "#pragma once" and "#define UART_C_TX_EN_MASK 0x30ULL" in lines and lines[-1] == ""
    assert "/* UART_CTRL_ADDR has no clear value */" in lines


def test_documents_number_only_their_own_registers(spark, folder):
    analysis = q.analyze(spark, folder)
    numbered = {(r.workbook_id, r.sheet) for r in analysis.document_chain.heads.collect()}
    assert numbered == {(r.workbook_id, r.block) for r in analysis.block_registers.collect()}
    assert numbered < {(r.workbook_id, r.sheet) for r in analysis.chain.heads.collect()}


def test_field_names_are_counted_once(spark):
    fields = spark.createDataFrame([("en",), ("en",), (None,), ("mode",)], "field string")
    found = frequent_field_names(fields)
    assert {tuple(r) for r in found.collect()} == {("en", 2), ("mode", 1)}
    # Counts and their sum come from the stored counts, not from the fields.
    assert found.inputFiles() and all("field-names" in file for file in found.inputFiles())
