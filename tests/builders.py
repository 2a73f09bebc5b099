"""Small corpora built inside the tests.

The workbooks here are made up for the tests: a golden workbook with one
address block and a sheetless block, and one sheet per edge case.
"""

from __future__ import annotations

from regloom.sources.tables import SCHEMAS, Corpus

REGISTER_HEADER = ["ADDR", "REG", "FIELD", "BIT", "WIDTH", "ATTRIBUTE", "DEFAULT", "DESCRIPTION"]
VENDOR_HEADER = ["VENDOR", "LIBRARY", "NAME", "VERSION"]
ADDRESS_HEADER = ["BLOCK", "OFFSET", "RANGE"]

# Golden workbook rows of sheet 'uart': (ADDR, REG, FIELD, BIT, WIDTH, ATTRIBUTE, DEFAULT).
UART = [
    ("0x0", "ctrl", "reserved", "[31:8]", "24", "RO", "0x0"),
    (None, None, "mode", "[7:1]", "7", "RW", "0x2"),
    (None, None, "en", "[0]", "1", None, "0x1"),
    ("0x04", "status", "rsvd1", "[31:1]", "31", "RO", "0x0"),
    (None, None, "irq", "[0]", "1", "w1c", None),
    ("0x1c", "fifo{n}, n=1~2", "hi", "[31:16]", "16", "RC", "0xFF"),
    (None, None, "lo", "[15:0]", "16", "WO", "0x0"),
    ("0x40", "pad", "rsvd", "[31:0]", "32", "RO", "0x0"),
]
UNUSED = [("0x0", "spare_reg", "f", "[31:0]", "32", "RW", "0x0")]

# Expected fields of the golden workbook: (reg, address, size, field, offset,
# width, access, modifiedWriteValue, readAction, reset).
UART_FIELDS = [
    ("ctrl", "0x0", 32, "mode", "1", "7", "read-write", None, None, "0x2"),
    ("ctrl", "0x0", 32, "en", "0", "1", "read-write", None, None, "0x1"),
    ("status", "0x04", 32, "irq", "0", "1", "read-write", "oneToClear", None, "0x0"),
    ("fifo_1", "0x20", 32, "hi", "16", "16", "read-write", None, "clear", "0xFF"),
    ("fifo_1", "0x20", 32, "lo", "0", "16", "write-only", None, None, "0x0"),
    ("fifo_2", "0x24", 32, "hi", "16", "16", "read-write", None, "clear", "0xFF"),
    ("fifo_2", "0x24", 32, "lo", "0", "16", "write-only", None, None, "0x0"),
]


def golden_workbook(workbook_id: str = "golden.xlsx") -> dict:
    """Sheets of the golden workbook: name -> (header, rows)."""
    return {
        "version": (VENDOR_HEADER, [("example.org", "periph", "soc", "1.0")]),
        "address_map": (ADDRESS_HEADER, [("uart", "0x1000", "0x100"), ("spare", "0x2000", "0x100")]),
        "unused": (REGISTER_HEADER[:7], UNUSED),
        "uart": (REGISTER_HEADER[:7], UART),
    }


def corpus_from_workbooks(spark, workbooks: dict[str, dict]) -> Corpus:
    """A corpus from ``{workbook_id: {sheet: (header, rows)}}``.

    Rows are bound to columns by header name, the way a sheet is read;
    sheet order is the dict order.
    """
    index, vendors, addresses, registers = [], [], [], []
    for wid, sheets in workbooks.items():
        for sheet_no, (name, (header, rows)) in enumerate(sheets.items()):
            index.append((wid, name, sheet_no, list(header)))
            for row_no, row in enumerate(rows):
                cells = dict(zip(header, row))
                if name == "version":
                    vendors.append((wid, row_no, *[cells.get(c) for c in VENDOR_HEADER]))
                elif name == "address_map":
                    addresses.append((wid, row_no, *[cells.get(c) for c in ADDRESS_HEADER], cells.get("DESCRIPTION")))
                else:
                    registers.append((wid, name, row_no, *[cells.get(c) for c in REGISTER_HEADER]))
    return Corpus.from_frames(
        spark.createDataFrame(index, SCHEMAS["sheet_index"]),
        spark.createDataFrame(vendors, SCHEMAS["vendor_rows"]),
        spark.createDataFrame(addresses, SCHEMAS["address_rows"]),
        spark.createDataFrame(registers, SCHEMAS["register_rows"]),
    )


def register_rows(spark, sheets: dict[str, list[tuple]], workbook_id: str = "wb"):
    """register_rows of one workbook from ``{sheet: [(addr, reg, field, bit, width, attr, default[, desc])]}``."""
    rows = []
    for sheet, items in sheets.items():
        for row_no, r in enumerate(items):
            r = tuple(r) + (None,) * (8 - len(r))
            rows.append((workbook_id, sheet, row_no, *r))
    return spark.createDataFrame(rows, SCHEMAS["register_rows"])
