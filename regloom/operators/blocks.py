"""Address blocks, component identity and the join of blocks to registers.

A workbook's address-map sheet lists its blocks in order; each block takes the
registers of the register sheet with exactly its name (case-sensitive).
Blocks without such a sheet stay empty and sheets that no block names are
left out.  All inputs here hold one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regloom.functions.parse import base_address

BLOCK_WIDTH = "32"  # every address block is declared 32 bits wide


def address_blocks(address_rows: DataFrame) -> DataFrame:
    """One block per address-map row, in sheet order, text kept as written."""
    return address_rows.select(
        "workbook_id",
        F.col("row_no").alias("block_no"),
        F.col("block").alias("name"),
        F.col("offset").alias("base_address"),
        "range",
        F.lit(BLOCK_WIDTH).alias("width"),
    )


def component_header(vendor_rows: DataFrame) -> DataFrame:
    """Vendor, library, name and version from each workbook's first vendor row."""
    first = F.min_by(F.struct("vendor", "library", "name", "version"), "row_no")
    return vendor_rows.groupBy("workbook_id").agg(first.alias("_h")).select(
        "workbook_id", "_h.vendor", "_h.library", "_h.name", "_h.version"
    )


def register_sheets(sheet_index: DataFrame, vendor_sheet: str, address_sheet: str) -> DataFrame:
    """(workbook_id, sheet) of every sheet that is neither vendor nor address map."""
    return sheet_index.filter(
        (F.col("sheet") != F.lit(vendor_sheet)) & (F.col("sheet") != F.lit(address_sheet))
    ).select("workbook_id", "sheet")


def registers_by_sheet(heads: DataFrame) -> DataFrame:
    """Register names of each sheet in ``reg_no`` order."""
    return heads.groupBy("workbook_id", "sheet").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("reg_no", "reg"))), lambda x: x["reg"]
        ).alias("registers")
    )


def _on_block_sheet(blocks: DataFrame, sheets: DataFrame):
    return [blocks["workbook_id"] == sheets["_s_wb"], blocks["name"] == sheets["_s_sheet"]]


def _renamed(sheets: DataFrame) -> DataFrame:
    return sheets.withColumnRenamed("workbook_id", "_s_wb").withColumnRenamed("sheet", "_s_sheet")


def attach_registers(blocks: DataFrame, by_sheet: DataFrame) -> DataFrame:
    """Every block with the register names of the sheet named exactly like it.

    The registers are collected per sheet before the left join, so a block
    without a sheet gets an empty list rather than one null register.
    """
    s = _renamed(by_sheet)
    joined = blocks.join(s, on=_on_block_sheet(blocks, s), how="left")
    return joined.select(
        "workbook_id",
        "block_no",
        "name",
        F.coalesce("registers", F.array().cast("array<string>")).alias("registers"),
    )


def block_register_counts(blocks: DataFrame, sheets: DataFrame, counts: DataFrame) -> DataFrame:
    """Registers mapped to each block that has a register sheet of its name."""
    s = _renamed(sheets)
    matched = blocks.join(s, on=_on_block_sheet(blocks, s), how="left_semi")
    c = _renamed(counts)
    joined = matched.join(c, on=_on_block_sheet(matched, c), how="left")
    return joined.select(
        "workbook_id", "block_no", "name", F.coalesce("n_registers", F.lit(0)).cast("long").alias("n_registers")
    )


def blocks_without_sheet(blocks: DataFrame, sheets: DataFrame) -> DataFrame:
    """Blocks whose name equals no register sheet of their workbook."""
    s = _renamed(sheets)
    return blocks.join(s, on=_on_block_sheet(blocks, s), how="left_anti").select(
        "workbook_id", "block_no", "name"
    )


def assemble_component(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each workbook's identity and its one memory map of ordered block names."""
    per_wb = blocks.groupBy("workbook_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("block_no", "name"))), lambda x: x["name"]
        ).alias("blocks")
    )
    return headers.join(per_wb, on="workbook_id", how="inner").select(
        "workbook_id",
        "vendor",
        "library",
        "name",
        "version",
        F.col("name").alias("memory_map"),
        "blocks",
        F.size("blocks").cast("long").alias("n_blocks"),
    )


def unattached_sheets(sheets: DataFrame, blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Register sheets that no block names, with their number of registers."""
    named = blocks.select(F.col("workbook_id").alias("_b_wb"), F.col("name").alias("_b_name"))
    lonely = sheets.join(
        named,
        on=[sheets["workbook_id"] == named["_b_wb"], sheets["sheet"] == named["_b_name"]],
        how="left_anti",
    )
    return lonely.join(counts, on=["workbook_id", "sheet"], how="left").select(
        "workbook_id", "sheet", F.coalesce("n_registers", F.lit(0)).cast("long").alias("n_registers")
    )


def block_name_case_mismatches(orphans: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sheetless blocks whose lower-cased name equals a register sheet's."""
    s = sheets.select(
        F.col("workbook_id").alias("_s_wb"), "sheet", F.lower("sheet").alias("_s_lower")
    )
    joined = orphans.join(
        s,
        on=[orphans["workbook_id"] == s["_s_wb"], F.lower(orphans["name"]) == s["_s_lower"]],
        how="inner",
    )
    return joined.groupBy("workbook_id", "block_no", "name").agg(
        F.array_sort(F.collect_list("sheet")).alias("sheets")
    )


def empty_register_sheets(
    sheets: DataFrame, counts: DataFrame, row_counts: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Register sheets without registers, their row count and whether a block names them."""
    empty = sheets.join(counts, on=["workbook_id", "sheet"], how="left_anti")
    named = blocks.select(
        "workbook_id", F.col("name").alias("sheet"), F.lit(True).alias("attached")
    ).distinct()
    return (
        empty.join(row_counts, on=["workbook_id", "sheet"], how="left")
        .join(named, on=["workbook_id", "sheet"], how="left")
        .select(
            "workbook_id",
            "sheet",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("attached", F.lit(False)).alias("attached"),
        )
    )


def overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs of blocks in one workbook whose byte ranges intersect.

    Intervals are ``[base, base + size)`` from the parsed offset and range
    text; blocks with an unparsable value or a zero size are ignored.  Only
    intersecting pairs are generated: blocks are ranked by start, each block
    counts the blocks starting before its end, and the positions between
    its own and that count are exactly its later-starting partners.
    """
    parsed = blocks.select(
        "workbook_id",
        "block_no",
        "name",
        base_address("base_address").alias("start"),
        base_address("range").alias("size"),
    ).filter(F.col("start").isNotNull() & F.col("size").isNotNull() & (F.col("size") != 0))
    wide = "decimal(20,0)"
    ranked = parsed.withColumn(
        "pos", F.row_number().over(Window.partitionBy("workbook_id").orderBy("start", "block_no")) - 1
    ).withColumn("end", F.col("start").cast(wide) + F.col("size").cast(wide))

    # Events sorted by value; at equal values an end comes before a start,
    # because a block starting exactly at another's end does not overlap it.
    starts = ranked.select(
        "workbook_id", F.col("start").cast(wide).alias("v"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("pos")
    )
    ends = ranked.select("workbook_id", F.col("end").alias("v"), F.lit(0).alias("kind"), "pos")
    running = Window.partitionBy("workbook_id").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = (
        starts.unionByName(ends)
        .withColumn("starts_before", F.sum("kind").over(running))
        .filter(F.col("kind") == 0)
        .select("workbook_id", "pos", "starts_before")
    )
    pairs = ranked.join(reach, on=["workbook_id", "pos"]).filter(F.col("starts_before") > F.col("pos") + 1)
    partners = pairs.select(
        "workbook_id",
        F.col("block_no").alias("a_no"),
        F.col("name").alias("a_name"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("starts_before") - 1)).alias("pos"),
    )
    other = ranked.select("workbook_id", "pos", F.col("block_no").alias("b_no"), F.col("name").alias("b_name"))
    matched = partners.join(other, on=["workbook_id", "pos"])
    first_is_a = F.col("a_no") < F.col("b_no")
    return matched.select(
        "workbook_id",
        F.least("a_no", "b_no").alias("block_no_a"),
        F.greatest("a_no", "b_no").alias("block_no_b"),
        F.when(first_is_a, F.col("a_name")).otherwise(F.col("b_name")).alias("name_a"),
        F.when(first_is_a, F.col("b_name")).otherwise(F.col("a_name")).alias("name_b"),
    )
