"""Values of the documents that tools reading them cannot use.

The conversion copies names and numbers as their authors typed them.  Design
tools need names made of plain characters, one of each kind in its place, and
numbers written in decimal or hexadecimal digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\r\n"
IDENTITY = ("vendor", "library", "name", "version")

# Where a value stands; null above its level.
_PLACE = {"block_no": "long", "reg": "string", "row_no": "long", "n": "int"}


def _trimmed(value: Column) -> Column:
    return F.btrim(value, F.lit(BLANKS))


def is_bad_name(value: Column) -> Column:
    """Null, empty, or with an ASCII character that names cannot hold."""
    name = _trimmed(value)
    return value.isNull() | (name == "") | name.rlike(r"[\x00-\x7F&&[^A-Za-z0-9._:-]]")


def is_bad_number(value: Column) -> Column:
    """Null, or neither decimal digits nor ``0x`` and hex digits; underscores between them are left out."""
    digits = F.replace(_trimmed(value), F.lit("_"), F.lit(""))
    return value.isNull() | ~digits.rlike(r"\A(?:0[xX][0-9A-Fa-f]+|[0-9]+)\z")


def _found(rows: DataFrame, place: tuple[str, ...], element: Column, rule: Column, value: Column) -> DataFrame:
    places = [(F.col(c) if c in place else F.lit(None)).cast(t).alias(c) for c, t in _PLACE.items()]
    return rows.select("workbook_id", *places, element.alias("element"), rule.alias("rule"), value.alias("value"))


def _malformed(rows: DataFrame, place: tuple[str, ...], names: dict[str, str], numbers: dict[str, str]) -> DataFrame:
    """A row for each broken value; ``names`` and ``numbers`` map an element to its column."""

    def checked(element: str, column: str, rule: str, bad: Column) -> Column:
        value = F.col(column).cast("string").alias("value")
        return F.when(bad, F.struct(F.lit(element).alias("element"), F.lit(rule).alias("rule"), value))

    values = [checked(e, c, "bad_name", is_bad_name(F.col(c))) for e, c in names.items()]
    values += [checked(e, c, "bad_number", is_bad_number(F.col(c).cast("string"))) for e, c in numbers.items()]
    broken = rows.select("*", F.explode(F.array_compact(F.array(*values))).alias("_b"))
    return _found(broken, place, F.col("_b.element"), F.col("_b.rule"), F.col("_b.value"))


def _repeated(rows: DataFrame, group: tuple[str, ...], place: tuple[str, ...], element: str, column: str) -> DataFrame:
    """Rows whose name another row of their group has too.

    Names are counted before they are joined back, so a name that fills much
    of the corpus is not gathered in one task.
    """
    # Nulls inside a structure equal each other: registers without a name are compared as well.
    named = rows.where(F.col(column).isNotNull()).withColumn("_same", F.struct(*group, _trimmed(F.col(column)).alias("_name")))
    several = named.groupBy("_same").agg(F.count(F.lit(1)).alias("_count")).where("_count > 1").select("_same")
    return _found(named.join(several, "_same", "left_semi"), place, F.lit(element), F.lit("repeated_name"), F.col(column))


def check_documents(headers: DataFrame, blocks: DataFrame, registers: DataFrame, fields: DataFrame) -> DataFrame:
    """One row for each value of the documents and rule that it breaks.

    The arguments are the identities, blocks, registers and fields of the
    converted workbooks.  Rules are ``bad_name``, ``bad_number`` and
    ``repeated_name`` (for blocks of a workbook and fields of a register).
    ``value`` is the text as written; blanks around it do not count.
    """
    register, field = ("block_no", "reg"), tuple(_PLACE)
    found = [
        _malformed(headers, (), {c: c for c in IDENTITY}, {}),
        _malformed(blocks, ("block_no",), {"block": "name"}, {c: c for c in ("base_address", "range")}),
        _malformed(registers, register, {"reg": "reg"}, {"address_offset": "address_offset"}),
        _malformed(fields, field, {"field": "field"}, {c: c for c in ("bit_offset", "bit_width", "reset")}),
        _repeated(blocks, ("workbook_id",), ("block_no",), "block", "name"),
        _repeated(fields, ("workbook_id", *register), field, "field", "field"),
    ]
    return reduce(DataFrame.unionByName, found)
