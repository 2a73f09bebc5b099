"""Register manuals: the content of the documents with what authors wrote about each field.

Authors continue a description on the rows below a field.  Such a row, a
*note*, holds nothing but a description.  The conversion fills its other cells
from above and so repeats the field; a manual adds the text to the field instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.operators.ipxact import CLOSE, CONTENT, OPEN, escape, place_key
from regloom.operators.ordered import DEFAULT_CHUNK_ROWS, forward_fill
from regloom.session import materialize

_SHEET = ["workbook_id", "sheet"]
_CELLS = ("addr", "reg", "field", "bit", "width", "attribute", "default")

COLUMNS = (
    "workbook_id", "block_no", "block", "row_no", "n", "reg", "address_offset", "field",
    "bit_offset", "bit_width", "access", "reset", "description",
)
_SHOWN = ("field", "bit_offset", "bit_width", "access", "reset", "description")


def _is_note() -> Column:
    return reduce(Column.__and__, [F.col(c).isNull() for c in _CELLS])


def row_descriptions(register_rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``description`` of each row that is not a note, with the notes below it on lines of their own.

    Rows without any text are left out.  Exact copies of a row count once, and
    notes above a sheet's first other row are left out.  Only sheets with
    notes are put in order; elsewhere a row's own description is all there is.
    """
    noted = materialize(register_rows.where(_is_note()).select(*_SHEET).distinct(), "noted-sheets")
    above = F.when(~_is_note(), F.col("row_no")).alias("_above")
    rows = register_rows.select(*_SHEET, "row_no", above, "description").join(noted, _SHEET, "left_semi")
    placed = forward_fill(rows, _SHEET, "row_no", ["_above"], chunk_rows, copies=True)
    texts = placed.where("_above is not null and description is not null").groupBy(*_SHEET, "_above").agg(
        F.array_sort(F.collect_list(F.struct("row_no", "description"))).alias("_texts")
    )
    joined = texts.select(*_SHEET, F.col("_above").alias("row_no"), F.array_join("_texts.description", "\n").alias("description"))
    own = register_rows.where("description is not null").select(*_SHEET, "row_no", "description")
    return joined.unionByName(own.join(noted, _SHEET, "left_anti").distinct())


def describe_fields(fields: DataFrame, register_rows: DataFrame) -> DataFrame:
    """The fields of the documents with their descriptions, without those that only repeat a field for a note.

    ``register_rows`` are the rows that the fields come from.
    """
    place = ["workbook_id", "block", "row_no"]
    notes = register_rows.where(_is_note()).select("workbook_id", F.col("sheet").alias("block"), "row_no")
    texts = row_descriptions(register_rows).withColumnRenamed("sheet", "block")
    return fields.join(notes, place, "left_anti").join(texts, place, "left")


def _text(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(escape(value.cast("string")), F.lit(""))


def manual_lines(headers: DataFrame, blocks: DataFrame, registers: DataFrame, fields: DataFrame) -> DataFrame:
    """``(workbook_id, key, line)`` of an HTML page per workbook, in the order of its document.

    ``fields`` come from ``describe_fields``.  Cells are escaped, so their text
    cannot become markup.
    """

    def lines(rows: DataFrame, key: Column, *parts: Column | str) -> DataFrame:
        texts = [F.lit(p) if isinstance(p, str) else p for p in parts]
        return rows.select("workbook_id", key.alias("key"), F.concat(*texts).alias("line"))

    title = F.concat_ws(" ", *[_text(c) for c in ("vendor", "library", "name", "version")])
    head = "<!DOCTYPE html>\n<html><head><meta charset=\"utf-8\"><style>td {white-space: pre-line}</style><title>"
    columns = "".join(f"<th>{c.replace('_', ' ')}</th>" for c in _SHOWN)
    block, register = F.col("block_no"), F.col("reg_no")
    cells = [part for c in _SHOWN for part in ("<td>", _text(c), "</td>")]
    place = place_key(1, block, CONTENT, register, CONTENT, F.col("row_no"), F.col("n"))
    parts = [
        lines(headers, place_key(0), head, title, "</title></head><body>\n<h1>", title, "</h1>"),
        lines(blocks, place_key(1, block), "<h2>", _text("name"), "</h2>\n<p>Base address ", _text("base_address"),
              ", range ", _text("range"), "</p>"),
        lines(registers, place_key(1, block, CONTENT, register, OPEN), "<h3>", _text("reg"), "</h3>\n<p>Offset ",
              _text("address_offset"), "</p>\n<table><tr>", columns, "</tr>"),
        lines(fields, place, "<tr>", *cells, "</tr>"),
        lines(registers, place_key(1, block, CONTENT, register, CLOSE), "</table>"),
        lines(headers, place_key(2), "</body></html>"),
    ]
    return reduce(DataFrame.unionByName, parts)
