"""Validation rules: which workbooks can be converted, and why others cannot.

``sheet_faults`` checks all rows of a sheet in one pass, and
``validate_workbooks`` gathers what the sheets of a workbook break into one
row per workbook and rule.  The other functions list the offending items.
Any error rejects its workbook; the only warning is ``block_without_sheet``.
Rules cover every sheet, including sheets that no block names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.functions import access_type
from regloom.functions.parse import array_spec, bound_overflows, int_text, is_reserved_name

# Columns each sheet role needs, in the order they are reported.
REGISTER_COLUMNS = ("ADDR", "REG", "FIELD", "BIT", "WIDTH", "ATTRIBUTE", "DEFAULT")
FIELD_ONLY_COLUMNS = ("ATTRIBUTE", "DEFAULT")  # needed only when a field survives
VENDOR_COLUMNS = ("VENDOR", "LIBRARY", "NAME", "VERSION")
ADDRESS_COLUMNS = ("BLOCK", "OFFSET", "RANGE")

WARNING_RULES = ("block_without_sheet",)


def bad_widths(register_rows: DataFrame) -> DataFrame:
    """Rows whose WIDTH is written but is not a 32-bit integer text."""
    return register_rows.filter(F.col("width").isNotNull() & int_text("width").isNull()).select(
        "workbook_id", "sheet", "row_no", "width"
    )


def missing_columns(register_sheet_index: DataFrame, surviving_sheets: DataFrame) -> DataFrame:
    """Register sheets whose header lacks a needed column.

    ``register_sheet_index`` holds the register sheets with their ``columns``;
    ``surviving_sheets`` the (workbook_id, sheet) pairs with a surviving field,
    for which ATTRIBUTE and DEFAULT are needed too.
    """
    flagged = register_sheet_index.join(
        surviving_sheets.withColumn("_has_fields", F.lit(True)), on=["workbook_id", "sheet"], how="left"
    )
    has_fields = F.coalesce(F.col("_has_fields"), F.lit(False))
    wanted = F.array(*[F.lit(c) for c in REGISTER_COLUMNS])
    optional = F.array(*[F.lit(c) for c in FIELD_ONLY_COLUMNS])
    missing = F.filter(
        wanted,
        lambda c: ~F.array_contains(F.col("columns"), c) & (has_fields | ~F.array_contains(optional, c)),
    )
    return flagged.select("workbook_id", "sheet", missing.alias("missing")).filter(F.size("missing") > 0)


def bad_array_bounds(sized: DataFrame) -> DataFrame:
    """(workbook_id, sheet, head) whose array bounds exceed 32 bits."""
    heads = sized.select("workbook_id", "sheet", "head").filter(F.col("head").isNotNull()).distinct()
    spec = heads.withColumn("_spec", array_spec("head"))
    return spec.filter(
        bound_overflows("_spec.start_text") | bound_overflows("_spec.end_text")
    ).select(
        "workbook_id",
        "sheet",
        "head",
        F.col("_spec.start_text").alias("start_text"),
        F.col("_spec.end_text").alias("end_text"),
    )


def unknown_access_codes(surviving: DataFrame, sheets_with_attribute: DataFrame) -> DataFrame:
    """Surviving fields whose access code is null or unknown.

    Only sheets whose header has ATTRIBUTE are checked; a sheet without it
    is reported by ``missing_columns`` instead.
    """
    unknown = surviving.filter(access_type("attribute").isNull()).select(
        "workbook_id", "sheet", "row_no", "n", "attribute"
    )
    return unknown.join(sheets_with_attribute, on=["workbook_id", "sheet"], how="left_semi")


def dropped_array_registers(sized: DataFrame) -> DataFrame:
    """Array names that vanish silently: a missing, too large or descending range."""
    spec = sized.withColumn("_spec", array_spec("head")).filter(F.col("_spec.is_array"))
    start, end = F.col("_spec.start"), F.col("_spec.end")
    reason = F.when(start.isNull() | end.isNull(), F.lit("no_range")).when(start > end, F.lit("descending"))
    return (
        spec.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("workbook_id", "sheet", "head", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _first_seen(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys`` group: distinct ``value``s in order of first (row_no, n)."""
    firsts = df.groupBy(*keys, value).agg(F.min(F.struct("row_no", "n")).alias("_first"))
    return firsts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_first").alias("k"), F.col(value).alias("v")))),
            lambda x: x["v"],
        ).alias("_values"),
    )


def duplicate_register_names(surviving: DataFrame) -> DataFrame:
    """Register names found at two or more addresses of a sheet."""
    rows = surviving.select("workbook_id", "sheet", "row_no", "n", F.col("element_reg").alias("reg"), "address")
    seen = _first_seen(rows, ["workbook_id", "sheet", "reg"], "address")
    return seen.filter(F.col("_distinct") >= 2).select(
        "workbook_id", "sheet", "reg", F.col("_values").alias("addresses")
    )


def shared_address_registers(surviving: DataFrame) -> DataFrame:
    """Addresses claimed by two or more differently named registers of a sheet."""
    rows = surviving.filter(F.col("address").isNotNull()).select(
        "workbook_id", "sheet", "row_no", "n", "address", F.col("element_reg").alias("reg")
    )
    seen = _first_seen(rows, ["workbook_id", "sheet", "address"], "reg")
    return seen.filter(F.col("_distinct") >= 2).select(
        "workbook_id", "sheet", "address", F.col("_values").alias("regs")
    )


def reserved_only_registers(placed: DataFrame) -> DataFrame:
    """Register names all of whose rows are reserved (or unnamed) fields."""
    kept = F.sum(F.when(~is_reserved_name("field"), 1).otherwise(0))
    return (
        placed.groupBy("workbook_id", "sheet", F.col("element_reg").alias("reg"))
        .agg(F.count(F.lit(1)).alias("n_rows"), kept.alias("_kept"))
        .filter(F.col("_kept") == 0)
        .select("workbook_id", "sheet", "reg", "n_rows")
    )


def sheet_faults(sized: DataFrame) -> DataFrame:
    """Per register sheet, what its rows tell about it, found in one pass.

    ``has_fields`` tells whether any field survives, ``bad_width`` and
    ``bad_array_bound`` whether a width or an array bound is no 32-bit integer,
    and ``unknown_attribute`` whether a surviving field has no known access code.
    Array rows survive as a whole, so they are not repeated for this.
    """
    # Blank cells take the width above them, so a sheet has a bad width before and after filling or not at all.
    spec = array_spec("head")
    named = F.when(F.col("is_array"), F.col("start") <= F.col("end")).otherwise(F.col("field") != "")
    survives = F.coalesce(named & F.col("is_array").isNotNull() & ~is_reserved_name("field"), F.lit(False))

    def any_row(condition: Column) -> Column:
        return F.coalesce(F.bool_or(condition), F.lit(False))

    return sized.groupBy("workbook_id", "sheet").agg(
        any_row(survives).alias("has_fields"),
        any_row(F.col("width").isNotNull() & int_text("width").isNull()).alias("bad_width"),
        any_row(bound_overflows(spec["start_text"]) | bound_overflows(spec["end_text"])).alias("bad_array_bound"),
        any_row(survives & access_type("attribute").isNull()).alias("unknown_attribute"),
    )


def _lacks(columns: str, names: Sequence[str]) -> Column:
    return F.size(F.array_except(F.array(*map(F.lit, names)), columns)) > 0


def _rules(**broken: Column) -> Column:
    """The names of the rules whose condition holds."""
    return F.array_compact(F.array(*(F.when(condition, name) for name, condition in broken.items())))


def validate_workbooks(
    sheet_index: DataFrame,
    headers: DataFrame,
    address_rows: DataFrame,
    faults: DataFrame,
    orphans: DataFrame,
    vendor_sheet: str,
    address_sheet: str,
) -> DataFrame:
    """One row per (workbook_id, rule) that holds, with its severity.

    ``faults`` are the ``sheet_faults`` of the register sheets.  Each sheet
    gives the rules that it breaks, and its workbook collects them.
    """
    is_vendor, is_address = F.col("sheet") == vendor_sheet, F.col("sheet") == address_sheet
    is_register = ~is_vendor & ~is_address
    with_blocks = address_rows.select("workbook_id").distinct().withColumn("has_blocks", F.lit(True))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("vendor", "library", "name", "version")])
    identified = headers.filter(complete).select("workbook_id", F.lit(True).alias("identified"))
    sheets = (
        sheet_index.join(faults, ["workbook_id", "sheet"], "left")
        .join(with_blocks, "workbook_id", "left")
        .join(identified, "workbook_id", "left")
    )
    needed = F.when(F.col("has_fields"), _lacks("columns", REGISTER_COLUMNS)).otherwise(
        _lacks("columns", [c for c in REGISTER_COLUMNS if c not in FIELD_ONLY_COLUMNS])
    )
    lacking = (
        F.when(is_vendor, _lacks("columns", VENDOR_COLUMNS))
        .when(is_address, _lacks("columns", ADDRESS_COLUMNS) & F.col("has_blocks").isNotNull())
        .otherwise(needed)
    )
    broken = _rules(
        bad_vendor_row=is_vendor & F.col("identified").isNull(),
        missing_column=lacking,
        bad_width=is_register & F.col("bad_width"),
        bad_array_bound=is_register & F.col("bad_array_bound"),
        # A sheet without the column is reported for lacking it.
        unknown_attribute=is_register & F.col("unknown_attribute") & F.array_contains("columns", "ATTRIBUTE"),
    )
    workbooks = sheets.groupBy("workbook_id").agg(
        F.array_distinct(F.flatten(F.collect_set(broken))).alias("broken"),
        F.bool_or(is_vendor).alias("has_vendor"),
        F.bool_or(is_address & F.col("has_blocks").isNotNull()).alias("has_map"),
    )
    lonely = orphans.select("workbook_id").distinct().withColumn("orphan", F.lit(True))
    absent = _rules(
        missing_vendor_sheet=~F.col("has_vendor"),
        no_address_blocks=~F.coalesce("has_map", F.lit(False)),
        block_without_sheet=F.col("orphan"),
    )
    found = workbooks.join(lonely, "workbook_id", "left").select("workbook_id", F.explode(F.concat("broken", absent)).alias("rule"))
    severity = F.when(F.col("rule").isin(*WARNING_RULES), F.lit("warning")).otherwise(F.lit("error"))
    return found.select("workbook_id", "rule", severity.alias("severity"))
