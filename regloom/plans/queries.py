"""Named queries over a tabular corpus stored as Parquet in one folder.

Each function takes a Spark session and the folder holding
``sheet_index``, ``vendor_rows``, ``address_rows`` and ``register_rows``
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write
documents or tables put them under the session's output folder (see
``regloom.session.output_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.functions import access_type as decode_access
from regloom.functions import read_effect as decode_read
from regloom.functions import write_effect as decode_write
from regloom.functions.parse import array_spec as parse_array_spec
from regloom.functions.parse import base_address as parse_base_address
from regloom.functions.parse import bit_offset as parse_bit_offset
from regloom.operators import document_check, manual
from regloom.operators import reports as R
from regloom.operators.firmware import firmware_constants, header_lines
from regloom.operators.registers import RegisterChain
from regloom.plans.analysis import CorpusAnalysis
from regloom.session import materialize, output_root
from regloom.sources.tables import read_corpus


def analyze(spark: SparkSession, folder: str) -> CorpusAnalysis:
    """The lazily derived tables of the corpus in ``folder``."""
    return CorpusAnalysis(read_corpus(spark, folder))


def _distinct_text(spark: SparkSession, folder: str, column: str) -> DataFrame:
    rows = read_corpus(spark, folder).register_rows
    return rows.select(column).filter(F.col(column).isNotNull()).distinct()


# -- scalar parsers over the distinct texts of register_rows -----------------


def array_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Array notation of every distinct register name."""
    spec = parse_array_spec("reg")
    return _distinct_text(spark, folder, "reg").select(
        "reg", spec["is_array"].alias("is_array"), spec["stem"].alias("stem"),
        spec["start"].alias("start"), spec["end"].alias("end"),
    )


def base_address(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed value of every distinct address text."""
    return _distinct_text(spark, folder, "addr").select("addr", parse_base_address("addr").alias("base"))


def bit_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest bit of every distinct bit-range text."""
    return _distinct_text(spark, folder, "bit").select("bit", parse_bit_offset("bit").alias("bit_offset"))


def access_type(spark: SparkSession, folder: str) -> DataFrame:
    """Access value of every distinct access code."""
    return _distinct_text(spark, folder, "attribute").select("attribute", decode_access("attribute").alias("access"))


def write_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Modified-write value of every distinct access code."""
    return _distinct_text(spark, folder, "attribute").select(
        "attribute", decode_write("attribute").alias("modified_write_value")
    )


def read_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Read action of every distinct access code."""
    return _distinct_text(spark, folder, "attribute").select("attribute", decode_read("attribute").alias("read_action"))


# -- the register chain, stage by stage ---------------------------------------


def _chain(spark: SparkSession, folder: str) -> RegisterChain:
    """The register chain for one of its stages."""
    return RegisterChain(read_corpus(spark, folder).register_rows, read_once=True)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows with merged and blank cells filled from above."""
    return _chain(spark, folder).filled_with_description


def register_width(spark: SparkSession, folder: str) -> DataFrame:
    """Per filled row: its address's summed width and byte stride."""
    return _chain(spark, folder).sized.select("workbook_id", "sheet", "row_no", "addr", "width", "size", "stride")


def leading_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per filled row: the first register name written at its address."""
    return _chain(spark, folder).sized.select("workbook_id", "sheet", "row_no", "addr", "reg", "head")


def expand_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeated once per array index."""
    return _chain(spark, folder).expanded.select("workbook_id", "sheet", "row_no", "n", "head", "is_array")


def drop_unusable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that can become fields."""
    return _chain(spark, folder).usable.select("workbook_id", "sheet", "row_no", "n", "field")


def element_address(spark: SparkSession, folder: str) -> DataFrame:
    """Register address of every kept row."""
    return _chain(spark, folder).placed.select("workbook_id", "sheet", "row_no", "n", "address")


def element_name(spark: SparkSession, folder: str) -> DataFrame:
    """Register name of every kept row."""
    return _chain(spark, folder).placed.select(
        "workbook_id", "sheet", "row_no", "n", F.col("element_reg").alias("reg")
    )


def drop_reserved(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows without reserved fields."""
    return _chain(spark, folder).surviving.select("workbook_id", "sheet", "row_no", "n", "field")


def field_records(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving rows shaped as bit fields."""
    return _chain(spark, folder).fields


def group_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Registers with their first address, size and ordered fields."""
    return _chain(spark, folder).registers


def register_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every surviving field with its register's name, number, address and size."""
    return _chain(spark, folder).register_fields


# -- blocks and components -----------------------------------------------------


def address_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Address blocks in sheet order, text as written."""
    return analyze(spark, folder).blocks


def component_header(spark: SparkSession, folder: str) -> DataFrame:
    """Component identity from each workbook's first vendor row."""
    return analyze(spark, folder).headers


def block_register_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registers mapped to each block that has a sheet of its name."""
    return analyze(spark, folder).block_register_counts


def attach_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Each block with the register names of its sheet, in order."""
    return analyze(spark, folder).attached


def blocks_without_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with no register sheet of their name."""
    return analyze(spark, folder).orphan_blocks


def assemble_component(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook's identity and its ordered memory map of blocks."""
    return analyze(spark, folder).components


def unattached_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Register sheets that no block names."""
    return analyze(spark, folder).unattached_sheets


def block_name_case_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Sheetless blocks that match a sheet only when case is ignored."""
    return analyze(spark, folder).case_mismatches


def empty_register_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Register sheets that yield no registers."""
    return analyze(spark, folder).empty_register_sheets


def overlapping_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of blocks of one workbook whose address ranges intersect."""
    return analyze(spark, folder).overlapping_blocks


# -- validation -------------------------------------------------------------------


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every (workbook, rule) that holds, with its severity."""
    return analyze(spark, folder).diagnostics


def bad_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose width is written but is not a 32-bit integer."""
    return analyze(spark, folder).bad_widths


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Register sheets lacking a needed header."""
    return analyze(spark, folder).missing_columns


def bad_array_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Register names with array bounds beyond 32 bits."""
    return analyze(spark, folder).bad_array_bounds


def unknown_access_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving fields with a missing or unknown access code."""
    return analyze(spark, folder).unknown_access_codes


def dropped_array_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Register arrays that vanish without an error."""
    return analyze(spark, folder).dropped_array_registers


def duplicate_register_names(spark: SparkSession, folder: str) -> DataFrame:
    """Register names used at more than one address of a sheet."""
    return analyze(spark, folder).duplicate_register_names


def shared_address_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses claimed by differently named registers of a sheet."""
    return analyze(spark, folder).shared_address_registers


def reserved_only_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Registers that vanish because all their fields are reserved."""
    return analyze(spark, folder).reserved_only_registers


# -- the documents and reports over converted workbooks ---------------------------


def memory_map_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every block of each converted workbook."""
    return analyze(spark, folder).memory_map_fields


def absolute_register_map(spark: SparkSession, folder: str) -> DataFrame:
    """Registers of converted workbooks with their absolute addresses."""
    return analyze(spark, folder).absolute_register_map


def vlnv_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Component identities claimed by more than one converted workbook."""
    return R.vlnv_conflicts(analyze(spark, folder).converted_headers)


def access_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the documents per decoded access behaviour."""
    return R.access_profile(analyze(spark, folder).memory_map_fields)


def vendor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Components, registers and fields per vendor of converted workbooks."""
    a = analyze(spark, folder)
    return R.vendor_summary(a.headers, a.workbook_status)


def diagnostics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks breaking each rule and their share of the corpus."""
    a = analyze(spark, folder)
    return R.diagnostics_summary(a.diagnostics, a.workbooks)


def approx_field_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent field names of the documents."""
    return R.frequent_field_names(analyze(spark, folder).memory_map_fields)


def approx_distinct_registers_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct register names per vendor of converted workbooks."""
    a = analyze(spark, folder)
    return R.distinct_registers_by_vendor(a.converted_headers, a.attached)


def render_ipxact(spark: SparkSession, folder: str) -> DataFrame:
    """``(workbook_id, xml)``: the document of each converted workbook."""
    return analyze(spark, folder).documents


def register_manual(spark: SparkSession, folder: str) -> DataFrame:
    """Write an HTML manual for each converted workbook; return its fields with their descriptions."""
    a = analyze(spark, folder)
    a.diagnostics = materialize(a.diagnostics, "diagnostics")
    a.document_chain.store_numbered()
    rows = a.corpus.register_rows.join(a.converted, "workbook_id", "left_semi")
    fields = materialize(manual.describe_fields(a.memory_map_fields, rows), "described")
    lines = manual.manual_lines(a.converted_headers, a.converted_blocks, a.block_registers, fields)
    target = f"{output_root(spark)}/manuals"
    return fields.select(*manual.COLUMNS)


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Names and numbers in the documents that tools reading them cannot use."""
    a = analyze(spark, folder)
    fields = materialize(a.memory_map_fields, "document-fields")
    return document_check.check_documents(a.converted_headers, a.converted_blocks, a.block_registers, fields)
