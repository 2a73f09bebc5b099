"""Rendering of components as IP-XACT (IEEE 1685-2014) XML text.

A document is built from flat tables, never from one nested value: every
element becomes a line keyed by its place in the tree,
``(section, block_no, part, reg_no, place, row_no, n)``.  Sorting the lines of a workbook
by that key gives the document (``part`` and ``place`` put the opening line
of a block or register before its content and the closing line behind it), so a writer can stream it from a sort that
spills instead of holding the whole tree in memory.

Element order and content follow the schema: component -> memoryMaps ->
memoryMap -> addressBlock* -> register* -> field* -> resets -> reset -> value.
Optional ``modifiedWriteValue`` and ``readAction`` are omitted when null;
a register without any width has size 0, and
other null leaves are written as the text ``None``.  Text is escaped for
``&``, ``<`` and ``>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Namespace URIs and schema location of IP-XACT 1685-2014.
IPXACT_NS = "http://www.accellera.org/XMLSchema/IPXACT/1685-2014"
XSI_NS = "http://www.w3.org/2001/XMLSchema-instance"
SCHEMA_LOCATION = (
    "http://www.accellera.org/XMLSchema/IPXACT/1685-2014 "
    "http://www.accellera.org/XMLSchema/IPXACT/1685-2014/index.xsd"
)

COMPONENT_OPEN = (
    f'<ipxact:component xmlns:ipxact="{IPXACT_NS}" xmlns:xsi="{XSI_NS}" '
    f'xsi:schemaLocation="{SCHEMA_LOCATION}">'
)
DOCUMENT_CLOSE = "</ipxact:memoryMap></ipxact:memoryMaps></ipxact:component>"

# Parts of a block and places in a register, in document order.
OPEN, CONTENT, CLOSE = 0, 1, 2


def escape(c: Column) -> Column:
    """XML text escaping of ``&``, ``<`` and ``>``."""
    for sign, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        c = F.replace(c, F.lit(sign), F.lit(reference))
    return c


def leaf(tag: str, value: Column | str, omit_null: bool = False) -> Column:
    """``<ipxact:tag>value</ipxact:tag>``; null as 'None', or omitted."""
    value = F.col(value) if isinstance(value, str) else value
    text = escape(value.cast("string"))
    if not omit_null:
        text = F.coalesce(text, F.lit("None"))
    return F.concat(F.lit(f"<ipxact:{tag}>"), text, F.lit(f"</ipxact:{tag}>"))


def _line(*parts: Column | str) -> Column:
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *cols)


def place_key(section: int, block_no=0, part=OPEN, reg_no=0, place=OPEN, row_no=0, n=0) -> Column:
    """Sort key of a line of a document."""

    def c(v, t):
        return v.cast(t) if isinstance(v, Column) else F.lit(v).cast(t)

    return F.struct(
        c(section, "int").alias("section"),
        c(block_no, "long").alias("block_no"),
        c(part, "int").alias("part"),
        c(reg_no, "int").alias("reg_no"),
        c(place, "int").alias("place"),
        c(row_no, "long").alias("row_no"),
        c(n, "int").alias("n"),
    )


def document_lines(
    headers: DataFrame, blocks: DataFrame, block_registers: DataFrame, block_fields: DataFrame
) -> DataFrame:
    """Lines ``(workbook_id, key, line)`` of the documents of the given workbooks.

    ``headers``: one identity row per workbook; ``blocks``: its address
    blocks; ``block_registers``: per block, the registers of the sheet with
    its name (``reg_no``, ``reg``, ``address_offset``, ``size``);
    ``block_fields``: per block, the fields of those registers.
    """
    head = headers.select(
        "workbook_id",
        place_key(0).alias("key"),
        _line(
            COMPONENT_OPEN,
            leaf("vendor", "vendor"),
            leaf("library", "library"),
            leaf("name", "name"),
            leaf("version", "version"),
            "<ipxact:memoryMaps><ipxact:memoryMap>",
            leaf("name", "name"),
        ).alias("line"),
    )
    tail = headers.select("workbook_id", place_key(2).alias("key"), F.lit(DOCUMENT_CLOSE).alias("line"))
    block_open = blocks.select(
        "workbook_id",
        place_key(1, F.col("block_no"), OPEN).alias("key"),
        _line(
            "<ipxact:addressBlock>",
            leaf("name", "name"),
            leaf("baseAddress", "base_address"),
            leaf("range", "range"),
            leaf("width", "width"),
        ).alias("line"),
    )
    block_close = blocks.select(
        "workbook_id",
        place_key(1, F.col("block_no"), CLOSE).alias("key"),
        F.lit("</ipxact:addressBlock>").alias("line"),
    )
    reg_open = block_registers.select(
        "workbook_id",
        place_key(1, F.col("block_no"), CONTENT, F.col("reg_no"), OPEN).alias("key"),
        _line(
            "<ipxact:register>",
            leaf("name", "reg"),
            leaf("addressOffset", "address_offset"),
            leaf("size", F.coalesce("size", F.lit(0))),
        ).alias("line"),
    )
    reg_close = block_registers.select(
        "workbook_id",
        place_key(1, F.col("block_no"), CONTENT, F.col("reg_no"), CLOSE).alias("key"),
        F.lit("</ipxact:register>").alias("line"),
    )
    fields = block_fields.select(
        "workbook_id",
        place_key(1, F.col("block_no"), CONTENT, F.col("reg_no"), CONTENT, F.col("row_no"), F.col("n")).alias("key"),
        _line(
            "<ipxact:field>",
            leaf("name", "field"),
            leaf("bitOffset", "bit_offset"),
            leaf("bitWidth", "bit_width"),
            leaf("access", "access"),
            leaf("modifiedWriteValue", "modified_write_value", omit_null=True),
            leaf("readAction", "read_action", omit_null=True),
            "<ipxact:resets><ipxact:reset>",
            leaf("value", "reset"),
            "</ipxact:reset></ipxact:resets></ipxact:field>",
        ).alias("line"),
    )
    return reduce(DataFrame.unionByName, [head, block_open, reg_open, fields, reg_close, block_close, tail])


def render_documents(lines: DataFrame) -> DataFrame:
    """``(workbook_id, xml)``: each workbook's lines in key order, newline-joined."""
    ordered = F.array_sort(F.collect_list(F.struct("key", "line")))
    return lines.groupBy("workbook_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("xml")
    )
