"""Validation rules, workbook status and XML documents on small made-up workbooks."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from builders import ADDRESS_HEADER, REGISTER_HEADER, VENDOR_HEADER, corpus_from_workbooks, golden_workbook

from regloom.operators.validate_sql import MEMORY_MAP_FIELDS_SQL, VALIDATE_WORKBOOKS_SQL
from regloom.plans.analysis import CorpusAnalysis

IPXACT_NS = "http://www.accellera.org/XMLSchema/IPXACT/1685-2014"
VENDOR = (VENDOR_HEADER, [("example.org", "periph", "soc", "1.0")])
BLOCKS = (ADDRESS_HEADER, [("regs", "0x0", "0x100")])
GOOD_ROWS = [("0x0", "ctrl", "en", "[0]", "1", "RW", "0x0")]


def workbook(**changes) -> dict:
    """A one-block workbook that converts, with some sheets replaced or removed."""
    sheets = {"version": VENDOR, "address_map": BLOCKS, "regs": (REGISTER_HEADER[:7], GOOD_ROWS)}
    for name, value in changes.items():
        if value is None:
            sheets.pop(name)
        else:
            sheets[name] = value
    return sheets


# Every workbook below is made up for the test and breaks at most one rule.
WORKBOOKS = {
    "golden.xlsx": golden_workbook(),
    "clean.xlsx": workbook(),
    "no_vendor.xlsx": workbook(version=None),
    "bad_vendor.xlsx": workbook(version=(VENDOR_HEADER, [("example.org", None, "soc", "1.0")])),
    "no_map.xlsx": workbook(address_map=None),
    "bad_width.xlsx": workbook(regs=(REGISTER_HEADER[:7], [("0x0", "ctrl", "en", "[0]", "wide", "RW", "0x0")])),
    "bad_code.xlsx": workbook(regs=(REGISTER_HEADER[:7], [("0x0", "ctrl", "en", "[0]", "1", "R/W", "0x0")])),
    "bad_bound.xlsx": workbook(
        regs=(REGISTER_HEADER[:7], [("0x0", "r{n}, n=0~99999999999", "f", "[0]", "1", "RW", "0x0")])
    ),
    "no_bit.xlsx": workbook(
        regs=(["ADDR", "REG", "FIELD", "WIDTH", "ATTRIBUTE", "DEFAULT"], [("0x0", "ctrl", "en", "1", "RW", "0x0")])
    ),
    "stray.xlsx": workbook(notes=(["NOTE"], [("remember the errata",)])),
    "reserved_code.xlsx": workbook(
        regs=(REGISTER_HEADER[:7], [("0x0", "ctrl", "en", "[1]", "1", "RW", "0x0"), (None, None, "rsvd", "[0]", "1", "??", "0")])
    ),
}

EXPECTED = {
    ("golden.xlsx", "block_without_sheet", "warning"),
    ("no_vendor.xlsx", "missing_vendor_sheet", "error"),
    ("bad_vendor.xlsx", "bad_vendor_row", "error"),
    ("no_map.xlsx", "no_address_blocks", "error"),
    ("bad_width.xlsx", "bad_width", "error"),
    ("bad_code.xlsx", "unknown_attribute", "error"),
    ("bad_bound.xlsx", "bad_array_bound", "error"),
    ("no_bit.xlsx", "missing_column", "error"),
    ("stray.xlsx", "missing_column", "error"),
}


@pytest.fixture(scope="module")
def analysis(spark):
    return CorpusAnalysis(corpus_from_workbooks(spark, WORKBOOKS), chunk_rows=4)


def test_each_rule_fires_on_its_workbook(analysis):
    got = {tuple(r) for r in analysis.diagnostics.select("workbook_id", "rule", "severity").collect()}
    assert got == EXPECTED


def test_status_counts(analysis):
    status = {r["workbook_id"]: r.asDict() for r in analysis.workbook_status.collect()}
    assert set(status) == set(WORKBOOKS)
    rejected = {w for w, _, s in EXPECTED if s == "error"}
    for wid, row in status.items():
        assert row["status"] == ("rejected" if wid in rejected else "converted"), wid
    golden = status["golden.xlsx"]
    assert (golden["n_errors"], golden["n_warnings"], golden["n_blocks"]) == (0, 1, 2)
    # uart keeps ctrl, status, fifo_1 and fifo_2; the reserved-only pad register vanishes.
    assert (golden["n_registers"], golden["n_fields"]) == (4, 7)
    assert status["bad_code.xlsx"]["n_blocks"] is None
    # A reserved field escapes the access-code check.
    assert status["reserved_code.xlsx"]["status"] == "converted"


def test_documents_only_for_converted(analysis):
    docs = {r["workbook_id"]: r["xml"] for r in analysis.documents.collect()}
    assert set(docs) == {"golden.xlsx", "clean.xlsx", "reserved_code.xlsx"}


def test_golden_document_structure(analysis):
    xml = {r["workbook_id"]: r["xml"] for r in analysis.documents.collect()}["golden.xlsx"]
    root = ET.fromstring(xml)
    ns = {"ipxact": IPXACT_NS}
    assert root.tag == f"{{{IPXACT_NS}}}component"
    assert [root.findtext(f"ipxact:{t}", namespaces=ns) for t in ("vendor", "library", "name", "version")] == [
        "example.org", "periph", "soc", "1.0",
    ]
    blocks = root.findall(".//ipxact:addressBlock", ns)
    assert [b.findtext("ipxact:name", namespaces=ns) for b in blocks] == ["uart", "spare"]
    regs = blocks[0].findall("ipxact:register", ns)
    assert [r.findtext("ipxact:name", namespaces=ns) for r in regs] == ["ctrl", "status", "fifo_1", "fifo_2"]
    assert [r.findtext("ipxact:addressOffset", namespaces=ns) for r in regs] == ["0x0", "0x04", "0x20", "0x24"]
    irq = regs[1].find("ipxact:field", ns)
    assert irq.findtext("ipxact:name", namespaces=ns) == "irq"
    assert irq.findtext("ipxact:access", namespaces=ns) == "read-write"
    assert irq.findtext("ipxact:modifiedWriteValue", namespaces=ns) == "oneToClear"
    assert irq.find("ipxact:readAction", ns) is None
    assert blocks[1].findall("ipxact:register", ns) == []
