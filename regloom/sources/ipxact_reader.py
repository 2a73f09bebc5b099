"""Reading of IP-XACT documents back into bit fields, with Spark's XML functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD = (
    "struct<name: string, bitOffset: string, bitWidth: string, access: string, modifiedWriteValue: string, "
    "readAction: string, resets: struct<reset: struct<value: string>>>"
)
_REGISTER = f"struct<name: string, addressOffset: string, size: string, field: array<{_FIELD}>>"
_BLOCK = f"struct<name: string, baseAddress: string, range: string, register: array<{_REGISTER}>>"
COMPONENT = (
    "vendor string, library string, name string, version string, "
    f"memoryMaps struct<memoryMap: struct<addressBlock: array<{_BLOCK}>>>"
)
# Texts are taken as they are written, with the spaces around them.
OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}


def document_fields(documents: DataFrame) -> DataFrame:
    """One row per field of ``(workbook_id, xml)`` documents, numbered in document order."""
    component = documents.select("workbook_id", F.from_xml("xml", COMPONENT, OPTIONS).alias("c"))
    blocks = component.select("workbook_id", "c", F.posexplode("c.memoryMaps.memoryMap.addressBlock").alias("block_no", "b"))
    head = ["workbook_id", "block_no", "c.vendor", "c.library", "c.name", "c.version"]
    registers = blocks.select(
        *head,
        F.col("b.name").alias("block"),
        F.col("b.baseAddress").alias("base_address"),
        "b.range",
        F.posexplode("b.register").alias("reg_no", "r"),
    )
    fields = registers.select("*", F.posexplode("r.field").alias("field_no", "f"))
    return fields.select(
        "workbook_id",
        *(F.col(c).cast("long").alias(c) for c in ("block_no", "reg_no", "field_no")),
        "vendor", "library", "name", "version", "block", "base_address", "range",
        F.col("r.name").alias("reg"),
        F.col("r.addressOffset").alias("address_offset"),
        "r.size",
        F.col("f.name").alias("field"),
        F.col("f.bitOffset").alias("bit_offset"),
        F.col("f.bitWidth").alias("bit_width"),
        "f.access",
        F.col("f.modifiedWriteValue").alias("modified_write_value"),
        F.col("f.readAction").alias("read_action"),
        F.col("f.resets.reset.value").alias("reset"),
    )
