"""Uploaded spreadsheet files: versions, decoding and binding to tables.

``workbook_files`` is a binary-file listing (``path``, ``modification_time``,
``length``, ``content``), as ``spark.read.format("binaryFile")`` gives it.  A
path may hold several versions, and a version may be delivered twice.  The
current version of a path is its newest.  Versions are chosen by their names
and times alone.  The bytes of a file never leave the task that reads them:
the places of the chosen rows come to the tasks as bitmaps, one bit for each
row of the listing, and the files are decoded where they lie.

Decoding runs in ``mapInArrow`` tasks, one file at a time (``sources.xlsx``);
the decoded records are stored so later stages read them, not the
files.  Records are then bound to the register, vendor and address-map
columns by header name with built-in array functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.session import materialize
from regloom.sources.tables import ADDRESS_SHEET, VENDOR_SHEET, Corpus
from regloom.sources.xlsx import UnreadableWorkbook, decode_workbook, open_error

RECORD_SCHEMA = (
    "workbook_id string, sheet string, sheet_no int, row_no long, cells array<string>, error string"
)


# Column that tells where a row of a listing is stored.
PLACE = "_place"
# Size of one bitmap, which covers 32,768 rows, and how much of them each task may get.
BITMAP_BYTES = 4096
BROADCAST_BYTES = 256 << 20

REGISTER_HEADERS = ("ADDR", "REG", "FIELD", "BIT", "WIDTH", "ATTRIBUTE", "DEFAULT", "DESCRIPTION")
VENDOR_HEADERS = ("VENDOR", "LIBRARY", "NAME", "VERSION")
ADDRESS_HEADERS = ("BLOCK", "OFFSET", "RANGE", "DESCRIPTION")


def read_workbook_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The ``.xlsx`` files below ``folder`` as a listing, and the root of their paths."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
    )
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return files, f"{root.toString()}/"


def workbook_id(path: F.Column, root: str) -> F.Column:
    """The path relative to the corpus root (the path itself outside it)."""
    return F.when(path.startswith(root), path.substr(len(root) + 1, 2**31 - 1)).otherwise(path)


def latest_workbook_files(files: DataFrame, root: str) -> DataFrame:
    """One row per path: its newest version, its length and number of versions."""
    listing = files.select("path", "modification_time", "length")
    newest = F.max_by(F.struct("modification_time", "length"), "modification_time")
    return listing.groupBy("path").agg(
        newest.alias("_v"), F.count_distinct("modification_time").alias("n_versions")
    ).select(
        "path",
        workbook_id(F.col("path"), root).alias("workbook_id"),
        F.col("_v.modification_time").alias("modification_time"),
        F.col("_v.length").alias("length"),
        F.col("n_versions").cast("long").alias("n_versions"),
    )


def with_places(listing: DataFrame) -> DataFrame:
    """A listing read from Parquet, with the file and row where each of its rows is stored."""
    return listing.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE))


def pick_contents(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """``path``, ``modification_time``, ``length`` and ``content`` of the wanted versions, one row each.

    ``wanted`` lists them by ``path`` and ``modification_time``.  If ``files``
    comes from ``with_places``, contents are not shuffled.  The bitmaps are sent to all tasks
    while they take less than ``BROADCAST_BYTES``; beyond that they are joined like any table.
    """
    version = ["path", "modification_time"]
    columns = [*version, "length", "content"]
    if PLACE not in files.columns:
        one = F.max_by(F.struct("length", "content"), "length").alias("_v")
        chosen = files.join(wanted, version, "left_semi").groupBy(*version).agg(one)
        return chosen.select(*version, "_v.length", "_v.content")
    # Rows count from 1 here, as the first bit of a bitmap stands for 1.
    row = F.col(f"{PLACE}.row_index") + 1
    first = files.join(wanted, version, "left_semi").groupBy(*version).agg(F.min(PLACE).alias(PLACE))
    marks = materialize(
        first.groupBy(F.col(f"{PLACE}.file_path").alias("_file"), F.bitmap_bucket_number(row).alias("_bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("_bits")
        ),
        "chosen-rows",
    )
    small = marks.count() * BITMAP_BYTES < BROADCAST_BYTES
    placed = files.select(*columns, F.col(f"{PLACE}.file_path").alias("_file"), F.bitmap_bucket_number(row).alias("_bucket"),
                          F.bitmap_bit_position(row).alias("_bit"))
    byte = "int(conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10))"
    marked = placed.join(F.broadcast(marks) if small else marks, ["_file", "_bucket"])
    return marked.where(f"getbit({byte}, int(_bit % 8)) = 1").select(*columns)


def latest_contents(files: DataFrame, root: str) -> DataFrame:
    """One row per path with the bytes of its newest version."""
    newest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return pick_contents(files, newest).select(
        "path", workbook_id(F.col("path"), root).alias("workbook_id"), "modification_time", "length", "content"
    )


def _error_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column("content").to_pylist()
        errors = [open_error(c) if c is not None else "no content" for c in contents]
        yield pa.RecordBatch.from_pydict(
            {
                "path": batch.column("path"),
                "modification_time": batch.column("modification_time"),
                "length": batch.column("length"),
                "error": pa.array(errors, pa.string()),
            }
        )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Every distinct version whose bytes do not open as a workbook."""
    checked = files.mapInArrow(
        _error_batches, "path string, modification_time timestamp, length long, error string"
    )
    return checked.filter(F.col("error").isNotNull()).select("path", "modification_time", "length").distinct()


def duplicate_file_contents(files: DataFrame, root: str) -> DataFrame:
    """Current files whose bytes equal another path's current file."""
    hashed = files.select("path", "modification_time", "length", F.sha2("content", 256).alias("_digest"))
    newest = F.max_by(F.struct("_digest", "length"), "modification_time")
    latest = hashed.groupBy("path").agg(newest.alias("_v")).select("path", "_v.*")
    groups = latest.groupBy("_digest", "length").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("n_paths")
    ).filter(F.col("n_paths") >= 2)
    return latest.join(groups, on=["_digest", "length"]).select(
        "path", "group_path", F.col("n_paths").cast("long").alias("n_paths")
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_type = pa.schema(
        [
            ("workbook_id", pa.string()),
            ("sheet", pa.string()),
            ("sheet_no", pa.int32()),
            ("row_no", pa.int64()),
            ("cells", pa.list_(pa.string())),
            ("error", pa.string()),
        ]
    )
    for batch in batches:
        ids = batch.column("workbook_id").to_pylist()
        contents = batch.column("content").to_pylist()
        for wid, content in zip(ids, contents):
            cols: dict[str, list] = {name: [] for name in out_type.names}
            try:
                records = decode_workbook(content if content is not None else b"")
                for r in records:
                    cols["workbook_id"].append(wid)
                    cols["sheet"].append(r.sheet)
                    cols["sheet_no"].append(r.sheet_no)
                    cols["row_no"].append(r.row_no)
                    cols["cells"].append(r.cells)
                    cols["error"].append(None)
            except UnreadableWorkbook as e:
                for name, value in (
                    ("workbook_id", wid), ("sheet", None), ("sheet_no", None),
                    ("row_no", None), ("cells", None), ("error", str(e) or "unreadable workbook"),
                ):
                    cols[name].append(value)
            yield pa.RecordBatch.from_pydict(cols, schema=out_type)


def decode_records(contents: DataFrame) -> DataFrame:
    """Sheet records of files given as ``(workbook_id, content)`` rows."""
    return contents.select("workbook_id", "content").mapInArrow(_decode_batches, RECORD_SCHEMA)


def scan_workbooks(files: DataFrame, root: str, keep: bool = True) -> DataFrame:
    """Records of the current version of each file, stored when ``keep``.

    Keeping them writes the decoded records once into the shared checkpoint
    folder, so every later stage reads them instead of decoding again.
    """
    records = decode_records(latest_contents(files, root))
    return materialize(records, "records") if keep else records


def list_sheets(records: DataFrame) -> DataFrame:
    """One row per sheet of each readable file with its header cells."""
    header = records.filter(F.col("error").isNull() & (F.col("row_no") == -1))
    trimmed = F.expr(
        "slice(cells, 1, coalesce(array_max(filter(transform(cells, (c, i) -> if(c is null, -1, i + 1)), x -> x > 0)), 0))"
    )
    return header.select("workbook_id", "sheet_no", "sheet", trimmed.alias("columns"))


def route_sheets(sheet_index: DataFrame, vendor_sheet: str = VENDOR_SHEET, address_sheet: str = ADDRESS_SHEET) -> DataFrame:
    """Each sheet with its role: 'vendor', 'address' or 'register', by exact name."""
    role = (
        F.when(F.col("sheet") == F.lit(vendor_sheet), F.lit("vendor"))
        .when(F.col("sheet") == F.lit(address_sheet), F.lit("address"))
        .otherwise(F.lit("register"))
    )
    return sheet_index.select("workbook_id", "sheet", "sheet_no", role.alias("role")).distinct()


def bind_cells(records: DataFrame, sheets: DataFrame, headers: tuple[str, ...]) -> DataFrame:
    """Data rows of ``sheets``, with one column per header name."""
    data = records.filter(F.col("error").isNull() & (F.col("row_no") >= 0)).select(
        "workbook_id", "sheet_no", "row_no", "cells"
    )
    joined = data.join(sheets, on=["workbook_id", "sheet_no"], how="inner")
    bound = [
        F.try_element_at(
            "cells", F.nullif(F.array_position("columns", F.lit(h)), F.lit(0)).cast("int")
        ).alias(h.lower())
        for h in headers
    ]
    return joined.select("workbook_id", "sheet", "row_no", *bound)


def sheet_tables(
    records: DataFrame, vendor_sheet: str = VENDOR_SHEET, address_sheet: str = ADDRESS_SHEET
) -> dict[str, DataFrame]:
    """The four corpus tables of decoded files, cells bound by header name."""
    index = list_sheets(records)
    routed = route_sheets(index, vendor_sheet, address_sheet).join(
        index.select("workbook_id", "sheet_no", "columns"), on=["workbook_id", "sheet_no"]
    )

    def of(role: str) -> DataFrame:
        return routed.filter(F.col("role") == role).select("workbook_id", "sheet_no", "sheet", "columns")

    registers = bind_cells(records, of("register"), REGISTER_HEADERS)
    vendors = bind_cells(records, of("vendor"), VENDOR_HEADERS).drop("sheet")
    addresses = bind_cells(records, of("address"), ADDRESS_HEADERS).drop("sheet")
    return {
        "sheet_index": index.select("workbook_id", "sheet", "sheet_no", "columns"),
        "vendor_rows": vendors,
        "address_rows": addresses,
        "register_rows": registers,
    }


def corpus_from_records(
    records: DataFrame, vendor_sheet: str = VENDOR_SHEET, address_sheet: str = ADDRESS_SHEET
) -> Corpus:
    t = sheet_tables(records, vendor_sheet, address_sheet)
    return Corpus.from_frames(
        t["sheet_index"], t["vendor_rows"], t["address_rows"], t["register_rows"], vendor_sheet, address_sheet
    )


def unreadable_workbooks(records: DataFrame) -> DataFrame:
    """Workbook ids whose file did not open."""
    return records.filter(F.col("error").isNotNull()).select("workbook_id").distinct()
