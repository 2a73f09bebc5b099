"""The component library, register manuals and checks of documents.

All workbooks are made up for the tests, faults included.
"""

from __future__ import annotations

import os

from builders import ADDRESS_HEADER, REGISTER_HEADER, VENDOR_HEADER, corpus_from_workbooks, golden_workbook, register_rows
from test_files import xlsx

from regloom.operators.manual import row_descriptions
from regloom.plans import queries as q
from regloom.sources.files import latest_workbook_files, scan_workbooks
from regloom.sources.tables import TABLES


def component(version: str) -> bytes:
    sheets = golden_workbook() | {"version": (VENDOR_HEADER, [("example.org", "periph", "soc", version)])}
    return xlsx({name: [list(header), *map(list, rows)] for name, (header, rows) in sheets.items()})


def stored(spark, folder, workbooks: dict) -> str:
    corpus = corpus_from_workbooks(spark, workbooks)
    for table in TABLES:
        # Every row is delivered twice.
        rows = getattr(corpus, table)
        rows.union(rows).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_only_sheets_with_notes_are_put_in_order(spark):
    note = (None,) * 7
    sheets = {
        "plain": [("0x0", "a", "f", "[0]", "1", "RW", "0", "own"), ("0x4", "b", "g", "[0]", "1", "RW", "0")],
        "noted": [("0x0", "a", "f", "[0]", "1", "RW", "0"), (*note, "below"), ("0x4", "b", "g", "[0]", "1", "RW", "0")],
    }
    rows = register_rows(spark, sheets)
    found = row_descriptions(rows.union(rows)).collect()
    assert {(r.sheet, r.row_no, r.description) for r in found} == {("plain", 0, "own"), ("noted", 0, "below")} and len(found) == 2


def test_unusable_values_are_found(spark, tmp_path):
    rows = [
        ("0x0", "ct rl", "Größe", "[7:1]", "7", "RW", " 0xF_F\n", None),
        (None, None, "a", "[0]", "1", None, "8'h0", None),
        (None, None, "a ", "none", None, None, "0x", None),
        (None, None, "A", "[3]", "1", None, "1_0", None),
        ("zero", None, "b/c", "[3]", "1", None, "12", None),
    ]
    sheets = {
        "version": (VENDOR_HEADER, [("v", "", "n\tn", " 1.0 ")]),
        "address_map": (ADDRESS_HEADER, [("regs", "0x0", "4K"), (" regs", "0x_1", None), ("Regs", "16", "0X1f")]),
        "regs": (REGISTER_HEADER, rows),
    }
    rejected = sheets | {"version": (VENDOR_HEADER, [(None, "", "", "")])}
    folder = stored(spark, tmp_path, {"m": sheets, "clean": golden_workbook(), "rejected": rejected})
    documents = {(r.block_no, r.reg, r.row_no): r for r in q.memory_map_fields(spark, folder).where("workbook_id = 'm'").collect()}
    found = q.check_documents(spark, folder).collect()
    assert {r.workbook_id for r in found} == {"m"}
    got = {(r.block_no, r.reg, r.row_no, r.element, r.rule, r.value) for r in found}
    assert len(got) == len(found)
    field = {no: documents[0, "ct rl", no] for no in range(5)}
    want = {
        (None, None, None, "library", "bad_name", ""), (None, None, None, "name", "bad_name", "n\tn"),
        (0, None, None, "range", "bad_number", "4K"), (1, None, None, "range", "bad_number", None),
        (0, None, None, "block", "repeated_name", "regs"), (1, None, None, "block", "repeated_name", " regs"),
        (0, "ct rl", None, "reg", "bad_name", "ct rl"),
        (0, "ct rl", 1, "field", "repeated_name", "a"), (0, "ct rl", 2, "field", "repeated_name", "a "),
        (0, "ct rl", 1, "reset", "bad_number", "8'h0"), (0, "ct rl", 2, "reset", "bad_number", "0x"),
        (0, "ct rl", 4, "field", "bad_name", "b/c"),
    }
    for no in field:
        if field[no].bit_offset is None:
            want.add((0, "ct rl", no, "bit_offset", "bad_number", None))
    assert got == want
