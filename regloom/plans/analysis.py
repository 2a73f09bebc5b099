"""All derived tables of one corpus, built lazily from the operators.

``CorpusAnalysis`` wires the operators together once: the register chain,
blocks and their registers, validation, and the content of the documents of
converted workbooks.  Every attribute is a lazy DataFrame; queries and jobs
take the ones they report, and Spark plans each as one job that reuses
shared exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.parse import base_address, hex_text
from regloom.operators import blocks as B
from regloom.operators import validate as V
from regloom.operators.ipxact import document_lines, render_documents
from regloom.operators.ordered import DEFAULT_CHUNK_ROWS
from regloom.operators.registers import RegisterChain
from regloom.session import materialize
from regloom.sources.tables import Corpus


class CorpusAnalysis:
    """Lazily derived tables of a corpus."""

    def __init__(self, corpus: Corpus, chunk_rows: int = DEFAULT_CHUNK_ROWS):
        self.corpus = corpus
        self.chain = RegisterChain(corpus.register_rows, chunk_rows)

    # -- inputs, one row per key -------------------------------------------

    @cached_property
    def sheet_index(self) -> DataFrame:
        return self.corpus.rows("sheet_index")

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.sheet_index.select("workbook_id").distinct()

    @cached_property
    def register_sheet_index(self) -> DataFrame:
        """Register sheets with their header cells."""
        c = self.corpus
        return self.sheet_index.filter(
            (F.col("sheet") != F.lit(c.vendor_sheet)) & (F.col("sheet") != F.lit(c.address_sheet))
        ).select("workbook_id", "sheet", "columns")

    @cached_property
    def register_sheets(self) -> DataFrame:
        return self.register_sheet_index.select("workbook_id", "sheet")

    @cached_property
    def address_rows(self) -> DataFrame:
        return self.corpus.rows("address_rows", ["workbook_id", "row_no", "block", "offset", "range"])

    @cached_property
    def vendor_rows(self) -> DataFrame:
        return self.corpus.rows("vendor_rows")

    # -- blocks and components --------------------------------------------

    @cached_property
    def blocks(self) -> DataFrame:
        return B.address_blocks(self.address_rows)

    @cached_property
    def headers(self) -> DataFrame:
        return B.component_header(self.vendor_rows)

    @cached_property
    def register_counts(self) -> DataFrame:
        return self.chain.register_counts

    @cached_property
    def registers_by_sheet(self) -> DataFrame:
        return B.registers_by_sheet(self.chain.heads)

    @cached_property
    def attached(self) -> DataFrame:
        return B.attach_registers(self.blocks, self.registers_by_sheet)

    @cached_property
    def block_register_counts(self) -> DataFrame:
        return B.block_register_counts(self.blocks, self.register_sheets, self.register_counts)

    @cached_property
    def orphan_blocks(self) -> DataFrame:
        return B.blocks_without_sheet(self.blocks, self.register_sheets)

    @cached_property
    def components(self) -> DataFrame:
        return B.assemble_component(self.headers, self.blocks)

    @cached_property
    def unattached_sheets(self) -> DataFrame:
        return B.unattached_sheets(self.register_sheets, self.blocks, self.register_counts)

    @cached_property
    def case_mismatches(self) -> DataFrame:
        return B.block_name_case_mismatches(self.orphan_blocks, self.register_sheets)

    @cached_property
    def sheet_row_counts(self) -> DataFrame:
        rows = self.corpus.rows("register_rows", ["workbook_id", "sheet", "row_no"])
        return rows.groupBy("workbook_id", "sheet").agg(F.count(F.lit(1)).alias("n_rows"))

    @cached_property
    def empty_register_sheets(self) -> DataFrame:
        return B.empty_register_sheets(
            self.register_sheets, self.register_counts, self.sheet_row_counts, self.blocks
        )

    @cached_property
    def overlapping_blocks(self) -> DataFrame:
        return B.overlapping_blocks(self.blocks)

    # -- validation ---------------------------------------------------------

    @cached_property
    def bad_widths(self) -> DataFrame:
        rows = self.corpus.rows("register_rows", ["workbook_id", "sheet", "row_no", "width"])
        return V.bad_widths(rows)

    @cached_property
    def surviving_sheets(self) -> DataFrame:
        return self.chain.surviving.select("workbook_id", "sheet").distinct()

    @cached_property
    def missing_columns(self) -> DataFrame:
        return V.missing_columns(self.register_sheet_index, self.surviving_sheets)

    @cached_property
    def bad_array_bounds(self) -> DataFrame:
        return V.bad_array_bounds(self.chain.sized)

    @cached_property
    def unknown_access_codes(self) -> DataFrame:
        with_attribute = self.sheet_index.filter(F.array_contains("columns", "ATTRIBUTE")).select(
            "workbook_id", "sheet"
        )
        return V.unknown_access_codes(self.chain.surviving, with_attribute)

    @cached_property
    def dropped_array_registers(self) -> DataFrame:
        return V.dropped_array_registers(self.chain.sized)

    @cached_property
    def duplicate_register_names(self) -> DataFrame:
        return V.duplicate_register_names(self.chain.surviving)

    @cached_property
    def shared_address_registers(self) -> DataFrame:
        return V.shared_address_registers(self.chain.surviving)

    @cached_property
    def reserved_only_registers(self) -> DataFrame:
        return V.reserved_only_registers(self.chain.placed)

    @cached_property
    def diagnostics(self) -> DataFrame:
        """One row per (workbook_id, rule) that holds, with its severity."""
        c = self.corpus
        return V.validate_workbooks(
            self.sheet_index,
            self.headers,
            self.address_rows,
            V.sheet_faults(self.chain.sized),
            self.orphan_blocks,
            c.vendor_sheet,
            c.address_sheet,
        )

    @cached_property
    def rejected(self) -> DataFrame:
        return self.diagnostics.filter(F.col("severity") == "error").select("workbook_id").distinct()

    @cached_property
    def converted(self) -> DataFrame:
        """Workbooks without errors, stored, since every part of the documents starts from them."""
        return materialize(self.workbooks.join(self.rejected, on="workbook_id", how="left_anti"), "converted")

    # -- content of the documents -------------------------------------------

    def _converted_only(self, df: DataFrame) -> DataFrame:
        return df.join(self.converted, on="workbook_id", how="left_semi")

    @cached_property
    def converted_blocks(self) -> DataFrame:
        return self._converted_only(self.blocks)

    @cached_property
    def converted_headers(self) -> DataFrame:
        return self._converted_only(self.headers)

    @cached_property
    def document_chain(self) -> RegisterChain:
        """The register chain of the sheets whose registers are in a document."""
        named = self.converted_blocks.where("name is not null").select("workbook_id", F.col("name").alias("sheet"))
        return self.chain.of_sheets(materialize(named.distinct(), "document-sheets"))

    @cached_property
    def block_registers(self) -> DataFrame:
        """Per converted block, the registers of the sheet with its name."""
        b = self.converted_blocks
        h = self.document_chain.heads.select(
            F.col("workbook_id").alias("_h_wb"),
            F.col("sheet").alias("_h_sheet"),
            "reg", "reg_no", "address_offset", "size",
        )
        joined = b.join(h, on=[b["workbook_id"] == h["_h_wb"], b["name"] == h["_h_sheet"]], how="inner")
        return joined.select(
            "workbook_id", "block_no", F.col("name").alias("block"), "base_address",
            "reg", "reg_no", "address_offset", "size",
        )

    @cached_property
    def memory_map_fields(self) -> DataFrame:
        """Every field of every block of each converted workbook."""
        b = self.converted_blocks.select(
            "workbook_id", "block_no", F.col("name").alias("block"), "base_address"
        )
        f = self.document_chain.register_fields.withColumnRenamed("workbook_id", "_f_wb")
        joined = b.join(f, on=[b["workbook_id"] == f["_f_wb"], b["block"] == f["sheet"]], how="inner")
        return joined.select(
            "workbook_id", "block_no", "block", "base_address", "row_no", "n", "reg", "reg_no",
            "address_offset", "size", "field", "bit_offset", "bit_width", "access",
            "modified_write_value", "read_action", "reset",
        )

    @cached_property
    def absolute_register_map(self) -> DataFrame:
        r = self.block_registers
        total = F.try_add(base_address("base_address"), base_address("address_offset"))
        return r.select(
            "workbook_id", "block_no", "block", "reg", "reg_no", "address_offset", "size",
            hex_text(total).alias("absolute_address"),
        )

    @cached_property
    def document_lines(self) -> DataFrame:
        self.document_chain.store_numbered()
        return document_lines(
            self.converted_headers, self.converted_blocks, self.block_registers, self.memory_map_fields
        )

    @cached_property
    def documents(self) -> DataFrame:
        """``(workbook_id, xml)`` for each converted workbook."""
        return render_documents(self.document_lines)

    @cached_property
    def workbook_status(self) -> DataFrame:
        """Per workbook: converted or rejected, diagnostics counts and document size."""
        d = self.diagnostics.groupBy("workbook_id").agg(
            F.count(F.when(F.col("severity") == "error", 1)).alias("n_errors"),
            F.count(F.when(F.col("severity") == "warning", 1)).alias("n_warnings"),
        )
        # Registers and fields are counted per sheet first (small, reduced
        # map-side) and summed over the blocks that name each sheet, rather
        # than building register lists or joining every field to its block.
        per_sheet = (
            self.register_counts.join(self.chain.field_counts, on=["workbook_id", "sheet"], how="full")
            .withColumnRenamed("workbook_id", "_s_wb")
        )
        b = self.blocks
        per_block = b.join(
            per_sheet, on=[b["workbook_id"] == per_sheet["_s_wb"], b["name"] == per_sheet["sheet"]], how="left"
        )
        blocks = per_block.groupBy("workbook_id").agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.sum(F.coalesce("n_registers", F.lit(0))).alias("n_registers"),
            F.sum(F.coalesce("n_fields", F.lit(0))).alias("n_fields"),
        )
        ok = self.converted.withColumn("_ok", F.lit(True))
        s = (
            self.workbooks.join(ok, on="workbook_id", how="left")
            .join(d, on="workbook_id", how="left")
            .join(blocks, on="workbook_id", how="left")
        )
        converted = F.coalesce(F.col("_ok"), F.lit(False))

        def when_ok(c: str) -> F.Column:
            return F.when(converted, F.coalesce(F.col(c), F.lit(0))).cast("long")

        return s.select(
            "workbook_id",
            F.when(converted, F.lit("converted")).otherwise(F.lit("rejected")).alias("status"),
            F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
            F.coalesce("n_warnings", F.lit(0)).cast("long").alias("n_warnings"),
            when_ok("n_blocks").alias("n_blocks"),
            when_ok("n_registers").alias("n_registers"),
            when_ok("n_fields").alias("n_fields"),
        )
