"""Decoding of .xlsx spreadsheets into ordered rows of text cells.

This is the per-file step of the workbook scan; it runs inside Spark tasks
(see ``sources.files``), one file at a time, with ``zipfile`` and a
streaming XML parser, so a sheet is never held as a document tree.

Reading rules:

* Sheets come in workbook order, found through the package relationships.
* Cells are text: strings as stored (shared or inline), numbers as text with
  whole numbers written without '.0', booleans as TRUE/FALSE, errors and
  dates as stored.  Blank, empty and merged-over cells are null.
* Rows without a non-blank cell are dropped.  The first remaining row is the
  header (``row_no`` -1); the others follow with ``row_no`` from 0.
* A sheet without rows still gives its header record, with no cells.
* Any fault (not a zip archive, a truncated archive, a missing workbook or
  sheet part, unreadable XML) makes the whole file unreadable.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

OFFICE_DOCUMENT = "/officeDocument"
SHARED_STRINGS = "/sharedStrings"

# Limits of the format: the last column is XFD, and numbers are 64-bit floats.
LAST_COLUMN = 16_383
LARGEST_EXPONENT = 308

_CELL_REF = re.compile(r"([A-Za-z]+)(\d+)")


class UnreadableWorkbook(Exception):
    """The bytes do not form a readable .xlsx workbook."""


@dataclass(frozen=True)
class SheetRow:
    sheet: str
    sheet_no: int
    row_no: int
    cells: list[str | None]


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el: ET.Element, name: str) -> str | None:
    for k, v in el.attrib.items():
        if _local(k) == name:
            return v
    return None


def _read(z: zipfile.ZipFile, name: str) -> bytes:
    try:
        return z.read(name)
    except KeyError as e:
        raise UnreadableWorkbook(f"missing part {name}") from e


def _relationships(z: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """(Id, Type, resolved target) of a part's relationships; [] if none."""
    folder, base = posixpath.split(part)
    rels = posixpath.join(folder, "_rels", base + ".rels")
    if rels not in z.namelist():
        return []
    out = []
    for el in ET.fromstring(_read(z, rels)):
        if _local(el.tag) != "Relationship":
            continue
        target = el.get("Target", "")
        if el.get("TargetMode") == "External":
            continue
        resolved = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
        out.append((el.get("Id", ""), el.get("Type", ""), resolved))
    return out


def _text_of(el: ET.Element) -> str:
    """Concatenated <t> text of a string item, skipping phonetic runs."""
    parts: list[str] = []

    def walk(node: ET.Element) -> None:
        for child in node:
            name = _local(child.tag)
            if name == "t":
                parts.append(child.text or "")
            elif name not in ("rPh", "phoneticPr"):
                walk(child)

    walk(el)
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None or part not in z.namelist():
        return []
    strings = []
    for _, el in ET.iterparse(io.BytesIO(_read(z, part)), events=("end",)):
        if _local(el.tag) == "si":
            strings.append(_text_of(el))
            el.clear()
    return strings


def number_text(v: str) -> str:
    """A stored number as text; whole numbers are written without a fraction.

    Numbers beyond the range of the format stay as they are written.
    """
    try:
        number = Decimal(v.strip())
    except InvalidOperation:
        return v
    if number.is_finite() and number.adjusted() <= LARGEST_EXPONENT and number == number.to_integral_value():
        return str(int(number))
    return v


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    n = 0
    for ch in m.group(1).upper():
        n = n * 26 + (ord(ch) - 64)
        if n > LAST_COLUMN + 1:
            raise UnreadableWorkbook(f"no such column: {ref[:20]}")
    return n - 1


def _cell_value(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    v = None
    inline = None
    for child in c:
        name = _local(child.tag)
        if name == "v":
            v = child.text or ""
        elif name == "is":
            inline = _text_of(child)
    if kind == "inlineStr":
        text = inline
    elif v is None:
        text = None
    elif kind == "s":
        try:
            text = shared[int(v)]
        except (ValueError, IndexError) as e:
            raise UnreadableWorkbook(f"bad shared string index {v}") from e
    elif kind == "b":
        text = "TRUE" if v.strip() in ("1", "true") else "FALSE"
    elif kind == "n":
        text = number_text(v)
    else:
        text = v
    return None if text is None or text == "" else text


def _sheet_rows(data: bytes, shared: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """(sheet row index, cells) of each row holding a non-blank cell, in row order."""
    rows: list[tuple[int, list[str | None]]] = []
    next_row = 0
    for _, el in ET.iterparse(io.BytesIO(data), events=("end",)):
        if _local(el.tag) != "row":
            continue
        r = el.get("r")
        index = int(r) - 1 if r and r.isdigit() else next_row
        next_row = index + 1
        cells: dict[int, str] = {}
        col = 0
        for c in el:
            if _local(c.tag) != "c":
                continue
            col = _column_index(c.get("r"), col)
            value = _cell_value(c, shared)
            if value is not None:
                cells[col] = value
            col += 1
        el.clear()
        if cells:
            width = max(cells) + 1
            rows.append((index, [cells.get(i) for i in range(width)]))
    rows.sort(key=lambda t: t[0])
    return iter(rows)


def decode_workbook(content: bytes) -> list[SheetRow]:
    """All records of a workbook; raises ``UnreadableWorkbook`` on any fault."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError) as e:
        raise UnreadableWorkbook(f"not a zip archive: {e}") from e
    try:
        with z:
            roots = [t for _, typ, t in _relationships(z, "") if typ.endswith(OFFICE_DOCUMENT)]
            workbook = roots[0] if roots else "xl/workbook.xml"
            if workbook not in z.namelist():
                raise UnreadableWorkbook("no workbook part")
            rels = _relationships(z, workbook)
            targets = {rid: target for rid, _, target in rels}
            shared_part = next((t for _, typ, t in rels if typ.endswith(SHARED_STRINGS)), None)
            shared = _shared_strings(z, shared_part)
            sheets = []
            for el in ET.fromstring(_read(z, workbook)).iter():
                if _local(el.tag) == "sheet":
                    rid = _attr(el, "id")
                    if rid not in targets:
                        raise UnreadableWorkbook(f"sheet {el.get('name')!r} has no part")
                    sheets.append((el.get("name", ""), targets[rid]))
            records: list[SheetRow] = []
            for sheet_no, (name, part) in enumerate(sheets):
                rows = list(_sheet_rows(_read(z, part), shared))
                if not rows:
                    records.append(SheetRow(name, sheet_no, -1, []))
                    continue
                for row_no, (_, cells) in enumerate(rows, start=-1):
                    records.append(SheetRow(name, sheet_no, row_no, cells))
            return records
    except UnreadableWorkbook:
        raise
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, ValueError, KeyError, RuntimeError) as e:
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e


def open_error(content: bytes) -> str | None:
    """Why ``content`` does not open as a workbook, or None when it does."""
    try:
        decode_workbook(content)
    except UnreadableWorkbook as e:
        return str(e) or "unreadable workbook"
    return None
