"""Uploaded spreadsheet files: decoding, versions and binding to register columns.

The workbooks here are tiny .xlsx packages written by the test itself, and the
'error page' file is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from builders import REGISTER_HEADER

from regloom.sources import files as S
from regloom.sources.xlsx import decode_workbook, number_text, open_error

ROOT = "file:/uploads/"
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _sheet_xml(rows: list[list], shared: list[str]) -> str:
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{_column(c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                if value not in shared:
                    shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal .xlsx package with shared strings and numeric cells."""
    shared: list[str] = []
    parts = {f"xl/worksheets/sheet{i + 1}.xml": _sheet_xml(rows, shared) for i, rows in enumerate(sheets.values())}
    sheet_list = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, name in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    rels += f'<Relationship Id="rIdS" Type="{REL_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="r1" '
                   f'Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheet_list}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN_NS}">{strings}</sst>')
        for name, body in parts.items():
            z.writestr(name, body)
    return buf.getvalue()


REGS = [
    REGISTER_HEADER[:7],
    ["0x0", "ctrl", "en", "[0]", 1, "RW", "0x0"],
    [None, None, None, None, None, None, None],
    [None, None, "mode", "[2:1]", 2, "W1C", "0x1"],
]
WORKBOOK = {
    "version": [["VENDOR", "LIBRARY", "NAME", "VERSION"], ["example.org", "periph", "soc", "1.0"]],
    "address_map": [["BLOCK", "OFFSET", "RANGE"], ["regs", "0x0", "0x100"]],
    "regs": REGS,
}


def test_decode_round_trip():
    rows = decode_workbook(xlsx(WORKBOOK))
    regs = [(r.row_no, r.cells) for r in rows if r.sheet == "regs"]
    # The blank row is dropped; whole numbers read back without '.0'.
    assert regs == [
        (-1, REGISTER_HEADER[:7]),
        (0, ["0x0", "ctrl", "en", "[0]", "1", "RW", "0x0"]),
        (1, [None, None, "mode", "[2:1]", "2", "W1C", "0x1"]),
    ]
    assert [r.sheet for r in rows if r.row_no == -1] == ["version", "address_map", "regs"]


@pytest.mark.parametrize("content", [b"<html>502 Bad Gateway</html>", b"a,b\n1,2\n", xlsx(WORKBOOK)[:200]])
def test_broken_files_do_not_open(content):
    assert open_error(content) is not None


def test_hostile_cells():
    # Made-up cells that ask for billions of digits or columns.
    assert number_text("1E999999999") == "1E999999999"
    assert number_text("1E20") == "100000000000000000000"
    content = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(xlsx(WORKBOOK))) as good, zipfile.ZipFile(content, "w") as bad:
        for name in good.namelist():
            bad.writestr(name, good.read(name).replace(b'r="B1"', b'r="ZZZZZZZ1"'))
    assert "column" in open_error(content.getvalue())


@pytest.fixture(scope="module")
def uploads(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    old = xlsx({**WORKBOOK, "regs": REGS[:2]})
    new = xlsx(WORKBOOK)
    page = b"<html>502 Bad Gateway</html>"
    rows = [
        (f"{ROOT}a/top.xlsx", t0, len(old), old),
        (f"{ROOT}a/top.xlsx", t1, len(new), new),
        (f"{ROOT}a/top.xlsx", t1, len(new), new),
        (f"{ROOT}b/copy.xlsx", t0, len(new), new),
        (f"{ROOT}b/page.xlsx", t0, len(page), page),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_latest_versions(uploads):
    got = {r["workbook_id"]: (r["modification_time"].month, r["n_versions"])
           for r in S.latest_workbook_files(uploads, ROOT).collect()}
    assert got == {"a/top.xlsx": (2, 2), "b/copy.xlsx": (1, 1), "b/page.xlsx": (1, 1)}


def test_unreadable_and_duplicates(uploads):
    assert [r["path"] for r in S.unreadable_files(uploads).collect()] == [f"{ROOT}b/page.xlsx"]
    dupes = {r["path"]: r["n_paths"] for r in S.duplicate_file_contents(uploads, ROOT).collect()}
    assert dupes == {f"{ROOT}a/top.xlsx": 2, f"{ROOT}b/copy.xlsx": 2}


def test_bound_register_rows(uploads):
    records = S.scan_workbooks(uploads, ROOT, keep=False)
    regs = S.sheet_tables(records)["register_rows"]
    got = sorted(
        (r["workbook_id"], r["row_no"], r["field"], r["width"], r["attribute"], r["description"])
        for r in regs.collect()
    )
    assert got == [
        ("a/top.xlsx", 0, "en", "1", "RW", None),
        ("a/top.xlsx", 1, "mode", "2", "W1C", None),
        ("b/copy.xlsx", 0, "en", "1", "RW", None),
        ("b/copy.xlsx", 1, "mode", "2", "W1C", None),
    ]
    errors = records.filter("error IS NOT NULL").select("workbook_id").collect()
    assert [r[0] for r in errors] == ["b/page.xlsx"]


def test_contents_are_not_shuffled(spark, uploads, tmp_path):
    """Versions are chosen by name and time; their bytes stay in the task that reads them."""
    uploads.repartition(3).write.parquet(f"{tmp_path}/files")
    placed = S.latest_contents(S.with_places(spark.read.parquet(f"{tmp_path}/files")), ROOT)
    plan = placed._jdf.queryExecution().executedPlan()
    exchanges = [line for line in plan.toString().splitlines() if "Exchange" in line]
    assert exchanges and not [line for line in exchanges if "BroadcastExchange" not in line]
    want = {(r.workbook_id, r.modification_time, bytes(r.content)) for r in S.latest_contents(uploads, ROOT).collect()}
    assert {(r.workbook_id, r.modification_time, bytes(r.content)) for r in placed.collect()} == want
    assert placed.count() == 3


def test_sheets_and_their_roles(spark):
    # A made-up workbook with an empty sheet and blank cells behind its headers.
    sheets = {"version": [["VENDOR", "LIBRARY", None, None]], "empty": [], " version": [["ADDR"], ["0x0", None]], "address_map": [["BLOCK"]]}
    files = spark.createDataFrame([("wb", bytearray(xlsx(sheets))), ("page", bytearray(b"<html>"))], "workbook_id string, content binary")
    listed = S.list_sheets(S.decode_records(files))
    assert {(r.workbook_id, r.sheet_no, r.sheet, tuple(r["columns"])) for r in listed.collect()} == {
        ("wb", 0, "version", ("VENDOR", "LIBRARY")), ("wb", 1, "empty", ()), ("wb", 2, " version", ("ADDR",)),
        ("wb", 3, "address_map", ("BLOCK",))}
    routed = S.route_sheets(listed.union(listed))
    assert sorted((r.sheet_no, r.role) for r in routed.collect()) == [(0, "vendor"), (1, "register"), (2, "register"), (3, "address")]
    named = S.route_sheets(listed, vendor_sheet=" version", address_sheet="empty")
    assert sorted((r.sheet_no, r.role) for r in named.collect()) == [(0, "register"), (1, "address"), (2, "vendor"), (3, "register")]
