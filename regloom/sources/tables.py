"""The tabular corpus: sheets of many workbooks, already decoded into tables.

Four tables describe a corpus, every one keyed by ``workbook_id``:

* ``sheet_index``   -- one row per sheet: name, position, header cells.
* ``vendor_rows``   -- rows of the vendor sheet (component identity).
* ``address_rows``  -- rows of the address-map sheet (one per block).
* ``register_rows`` -- rows of every other sheet, one per bit field.

Rows delivered twice are exact copies of each other, so each table is reduced
to one row per key.  The reduction is an aggregate with a map-side partial
step, so even a hot group of copies is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("sheet_index", "vendor_rows", "address_rows", "register_rows")

# Keys under which rows are copies of one another.
KEYS = {
    "sheet_index": ("workbook_id", "sheet"),
    "vendor_rows": ("workbook_id", "row_no"),
    "address_rows": ("workbook_id", "row_no"),
    "register_rows": ("workbook_id", "sheet", "row_no"),
}

# Columns of each table, in order.
COLUMNS = {
    "sheet_index": ("workbook_id", "sheet", "sheet_no", "columns"),
    "vendor_rows": ("workbook_id", "row_no", "vendor", "library", "name", "version"),
    "address_rows": ("workbook_id", "row_no", "block", "offset", "range", "description"),
    "register_rows": (
        "workbook_id", "sheet", "row_no", "addr", "reg", "field", "bit",
        "width", "attribute", "default", "description",
    ),
}

SCHEMAS = {
    "sheet_index": "workbook_id string, sheet string, sheet_no int, columns array<string>",
    "vendor_rows": "workbook_id string, row_no long, vendor string, library string, "
    "name string, version string",
    "address_rows": "workbook_id string, row_no long, block string, offset string, "
    "range string, description string",
    "register_rows": "workbook_id string, sheet string, row_no long, addr string, reg string, "
    "field string, bit string, width string, attribute string, default string, "
    "description string",
}

VENDOR_SHEET = "version"
ADDRESS_SHEET = "address_map"


def distinct_rows(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, projected to ``columns`` (all columns by default).

    Rows sharing a key are exact copies, so ``distinct`` over any projection
    that keeps the key gives one row per key.  It plans as a hash aggregate
    without buffers, with a partial step before the shuffle, and projecting
    first keeps wide unused text (descriptions) out of the shuffle.
    """
    wanted = list(columns) if columns is not None else list(COLUMNS[table])
    missing = [k for k in KEYS[table] if k not in wanted]
    # Keys are never null; saying so up front keeps later joins from adding
    # their own not-null filters, so plans that share this input stay equal
    # and Spark reuses one exchange for all of them.
    keys_present = F.lit(True)
    for k in KEYS[table]:
        keys_present = keys_present & F.col(k).isNotNull()
    return df.select(*missing, *wanted).filter(keys_present).distinct()


@dataclass(frozen=True)
class Corpus:
    """The four tables of a corpus as read; ``rows`` gives one row per key.

    Tables are kept as read so that each consumer can project the columns it
    needs before the rows are reduced to one per key.
    """

    sheet_index: DataFrame
    vendor_rows: DataFrame
    address_rows: DataFrame
    register_rows: DataFrame
    vendor_sheet: str = VENDOR_SHEET
    address_sheet: str = ADDRESS_SHEET

    @classmethod
    def from_frames(
        cls,
        sheet_index: DataFrame,
        vendor_rows: DataFrame,
        address_rows: DataFrame,
        register_rows: DataFrame,
        vendor_sheet: str = VENDOR_SHEET,
        address_sheet: str = ADDRESS_SHEET,
    ) -> "Corpus":
        return cls(sheet_index, vendor_rows, address_rows, register_rows, vendor_sheet, address_sheet)

    def rows(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """``table`` reduced to one row per key, projected to ``columns``."""
        return distinct_rows(getattr(self, table), table, columns)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of a corpus stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_corpus(spark: SparkSession, folder: str) -> Corpus:
    """Read the four corpus tables from a folder of Parquet files."""
    return Corpus.from_frames(*(read_table(spark, folder, t) for t in TABLES))
