"""C headers with the register addresses and bit masks of a register map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.functions.parse import int_text

# The widest mask that a constant holds.
MASK_BITS = 64

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def constant_name(*parts: Column | str) -> Column:
    """A C name from texts: ASCII capitals, digits and underscores, with no digit in front."""
    plain = F.regexp_replace(F.translate(F.concat_ws("_", *parts), _LOWER, _UPPER), "[^A-Z0-9_]", "_")
    return F.when(plain.rlike("^[0-9]"), F.concat(F.lit("_"), plain)).otherwise(plain)


def field_mask(bit_offset: Column, bit_width: Column) -> Column:
    """Hex number with a 1 at each bit of a field; null without a place or beyond 64 bits."""
    first, width = int_text(bit_offset), int_text(bit_width)
    fits = (width >= 1) & (first.cast("long") + width <= MASK_BITS)
    ones = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), MASK_BITS - width)
    return F.when(fits, F.concat(F.lit("0x"), F.hex(F.call_function("shiftleft", ones, first))))


def firmware_constants(registers: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per workbook and constant: the ``_ADDR`` of each register, the ``_MASK`` of each field.

    ``registers`` are rows of the absolute register map, ``fields`` those of
    the documents.  ``value`` is null where constants that share a name differ,
    or where one of them has no value.
    """
    addresses = registers.select(
        "workbook_id", constant_name("block", "reg", F.lit("ADDR")).alias("name"), F.col("absolute_address").alias("value")
    )
    masks = fields.select(
        "workbook_id",
        constant_name("block", "reg", "field", F.lit("MASK")).alias("name"),
        field_mask(F.col("bit_offset"), F.col("bit_width")).alias("value"),
    )
    lowest, highest = F.min("value"), F.max("value")
    clear = (lowest == highest) & (F.count("value") == F.count(F.lit(1)))
    return addresses.unionByName(masks).groupBy("workbook_id", "name").agg(F.when(clear, lowest).alias("value"))


def header_lines(constants: DataFrame, workbooks: DataFrame) -> DataFrame:
    """``(workbook_id, key, line)`` of the C header of each workbook, constants by name.

    A name without a clear value is named in a comment and left undefined.
    """
    define = F.concat(F.lit("#define "), "name", F.lit(" "), "value", F.lit("ULL"))
    comment = F.concat(F.lit("/* "), "name", F.lit(" has no clear value */"))
    body = constants.select("workbook_id", F.concat(F.lit("1"), "name").alias("key"), F.coalesce(define, comment).alias("line"))
    frame = workbooks.select(
        "workbook_id", F.explode(F.create_map(F.lit("0"), F.lit("#pragma once"), F.lit("2"), F.lit(""))).alias("key", "line")
    )
    return frame.unionByName(body)
