"""Named queries and jobs over uploaded spreadsheet files.

Each function takes a Spark session and the folder holding
``workbook_files.parquet`` (a binary-file listing of the uploads).  Workbook
ids are upload paths relative to the corpus root, ``spark.regloom.corpus.root`` in
the session settings or ``DEFAULT_CORPUS_ROOT``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.operators.registers import RegisterChain
from regloom.operators.reports import access_codes_by_team
from regloom.plans.analysis import CorpusAnalysis
from regloom.session import materialize, output_root
from regloom.sources import files as S
from regloom.sources.ipxact_sink import read_documents, write_documents
from regloom.sources.tables import read_corpus, read_table

# The folder uploads are listed under; workbook ids are paths below it.
DEFAULT_CORPUS_ROOT = "file:/data/regmaps/"

# Default cutoff of the incremental conversion: versions after it are new.
DEFAULT_CUTOFF = "2026-01-01 00:00:00"

# Between a workbook id and its version.
_SEP = "\u0000"

STATUS_SCHEMA = "workbook_id string, path string, modification_time timestamp, status string, n_registers long"


def corpus_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.regloom.corpus.root", DEFAULT_CORPUS_ROOT)


def read_files(spark: SparkSession, folder: str, table: str = "workbook_files") -> DataFrame:
    """A listing of uploads, with the place of each row."""
    return S.with_places(read_table(spark, folder, table))


def latest_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each uploaded path and its number of versions."""
    return S.latest_workbook_files(read_files(spark, folder), corpus_root(spark))


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded versions that cannot be opened as spreadsheets."""
    return S.unreadable_files(read_files(spark, folder))


def duplicate_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Current files byte-for-byte equal to another path's current file."""
    return S.duplicate_file_contents(read_files(spark, folder), corpus_root(spark))


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sheet records of the current version of each file."""
    return S.scan_workbooks(read_files(spark, folder), corpus_root(spark))


def list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of each readable file with their header cells."""
    return S.list_sheets(scan_workbooks(spark, folder))


def route_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every sheet of the tabular corpus, by exact name."""
    return S.route_sheets(read_corpus(spark, folder).rows("sheet_index"))


def sheet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows bound from the cells of the uploaded files."""
    return S.sheet_tables(scan_workbooks(spark, folder))["register_rows"]


def access_code_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Access codes written by each upload team, to find teams that need a style guide."""
    return access_codes_by_team(sheet_table(spark, folder))


def file_analysis(
    records: DataFrame, vendor_sheet: str = S.VENDOR_SHEET, address_sheet: str = S.ADDRESS_SHEET
) -> CorpusAnalysis:
    """The derived tables of decoded files, whose identity and blocks are in the named sheets."""
    return CorpusAnalysis(S.corpus_from_records(records, vendor_sheet, address_sheet))


def file_diagnostics(records: DataFrame, analysis: CorpusAnalysis) -> DataFrame:
    """Diagnostics of decoded files: unreadable ones, then the corpus rules."""
    unreadable = S.unreadable_workbooks(records).select(
        "workbook_id", F.lit("unreadable_workbook").alias("rule"), F.lit("error").alias("severity")
    )
    return unreadable.unionByName(analysis.diagnostics)


def validate_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every (workbook, rule) that holds for the current uploaded files."""
    records = scan_workbooks(spark, folder)
    return file_diagnostics(records, file_analysis(records))


def file_status(versions: DataFrame, diagnostics: DataFrame, analysis: CorpusAnalysis) -> DataFrame:
    """Outcome per version: converted or rejected, and its attached registers."""
    rejected = diagnostics.filter(F.col("severity") == "error").select("workbook_id").distinct()
    counts = analysis.block_register_counts.groupBy("workbook_id").agg(F.sum("n_registers").alias("_regs"))
    flagged = (
        versions.select("workbook_id", "path", "modification_time")
        .join(rejected.withColumn("_bad", F.lit(True)), on="workbook_id", how="left")
        .join(counts, on="workbook_id", how="left")
    )
    bad = F.coalesce(F.col("_bad"), F.lit(False))
    return flagged.select(
        "workbook_id",
        "path",
        "modification_time",
        F.when(bad, F.lit("rejected")).otherwise(F.lit("converted")).alias("status"),
        F.when(~bad, F.coalesce(F.col("_regs"), F.lit(0))).cast("long").alias("n_registers"),
    )


def convert_records(
    versions: DataFrame, analysis: CorpusAnalysis, diagnostics: DataFrame, out_dir: str, replace: str = "all"
) -> dict[str, str]:
    """Write diagnostics, documents and the status of decoded files below ``out_dir``.

    The diagnostics are worked out once: what follows reads the written table.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("diagnostics", "documents", "status")}
    diagnostics.write.mode("overwrite").parquet(paths["diagnostics"])
    analysis.diagnostics = versions.sparkSession.read.parquet(paths["diagnostics"])
    write_documents(analysis.document_lines, paths["documents"], replace=replace)
    file_status(versions, analysis.diagnostics, analysis).write.mode("overwrite").parquet(paths["status"])
    return paths


def convert_files(files: DataFrame, root: str, out_dir: str, replace: str = "all") -> dict[str, str]:
    """Convert the current version of each file: documents, diagnostics, status."""
    versions = S.latest_workbook_files(files, root)
    records = materialize(S.decode_records(S.latest_contents(files, root)), "records")
    analysis = file_analysis(records)
    return convert_records(versions, analysis, file_diagnostics(records, analysis), out_dir, replace)


def convert_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Entry job: convert uploads into documents with diagnostics; return the status."""
    paths = convert_files(read_files(spark, folder), corpus_root(spark), f"{output_root(spark)}/file-conversion")
    return spark.read.parquet(paths["status"])


# -- incremental conversion ------------------------------------------------------


def _newest_per_workbook(checked: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("path", "modification_time", "status", "n_registers"), "modification_time")
    return checked.groupBy("workbook_id").agg(newest.alias("_s")).select(
        "workbook_id", "_s.path", "_s.modification_time", "_s.status", "_s.n_registers"
    )


def read_outcomes(spark: SparkSession, status_path: str) -> DataFrame:
    """Outcome of every version checked so far and its run; no rows before the first run.

    Only a missing folder counts as no rows.  Any other failure to read it is raised.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status_path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], f"{STATUS_SCHEMA}, run string")
    return spark.read.schema(f"{STATUS_SCHEMA}, run string").parquet(status_path)


def read_checked(spark: SparkSession, status_path: str) -> DataFrame:
    """Outcome of every version checked so far."""
    return read_outcomes(spark, status_path).drop("run")


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    """The status table: the outcome of each workbook's newest version."""
    return _newest_per_workbook(read_checked(spark, status_path))


def read_current_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(workbook_id, xml)`` of the workbooks whose newest version was converted."""
    current = read_status(spark, f"{out_dir}/status").where("status = 'converted'")
    return read_documents(spark, f"{out_dir}/documents", current)


def convert_versions(files: DataFrame, fresh: DataFrame, root: str, status_path: str, out_dir: str, run: str) -> None:
    """Check the ``fresh`` versions of ``files`` and add their outcomes, documents and diagnostics.

    Every version is checked, late ones as well.  A workbook's document is that
    of its newest version that converts, so a newer version with errors leaves
    it in place.  Each run adds parts of its own, labelled with ``run`` and a
    digest of its versions, and the outcomes come last: a run that was stopped
    leaves the earlier ones as they are, and replaces its own parts when it is
    repeated.  Nothing that earlier runs wrote is read.
    """
    key = ["path", "modification_time"]
    digest = fresh.agg(F.sum(F.xxhash64(*key).cast("decimal(38,0)")), F.count(F.lit(1))).first()
    label = f"{run} {zlib.crc32(repr(tuple(digest)).encode()):08x}"
    # Each version is a workbook of its own while it is checked.
    name = S.workbook_id(F.col("path"), root)
    version = F.concat_ws(_SEP, name, F.unix_micros("modification_time"))
    contents = S.pick_contents(files, fresh)
    records = materialize(S.decode_records(contents.select(version.alias("workbook_id"), "content")), "records")
    analysis = file_analysis(records)
    found = analysis.diagnostics = materialize(file_diagnostics(records, analysis), "diagnostics")
    versions = fresh.withColumn("workbook_id", version)
    outcomes = materialize(file_status(versions, found, analysis).withColumn("workbook_id", name), "outcomes")

    newest = _newest_per_workbook(outcomes.filter("status = 'converted'")).select(
        "workbook_id", F.unix_micros("modification_time").alias("version")
    )
    plain = F.substring_index("workbook_id", _SEP, 1)
    current = newest.select(F.concat_ws(_SEP, "workbook_id", "version").alias("workbook_id"))
    lines = analysis.document_lines.join(current, "workbook_id", "left_semi")
    write_documents(lines.withColumn("workbook_id", plain), f"{out_dir}/documents", replace="touched", versions=newest)

    def add(part: DataFrame, path: str) -> None:
        labelled = part.withColumn("run", F.lit(label)).write.mode("overwrite").partitionBy("run")
        labelled.option("partitionOverwriteMode", "dynamic").parquet(path)

    found = found.join(versions.select("workbook_id", "modification_time"), "workbook_id")
    add(found.withColumn("workbook_id", plain), f"{out_dir}/diagnostics")
    add(outcomes, status_path)


def merge_versions(
    files: DataFrame, root: str, status_path: str, out_dir: str, after=None, run: str = "all"
) -> DataFrame:
    """Check versions that no earlier run has checked, merge their outcomes in and return the status.

    ``after`` limits the run to versions after that time (all when None).
    """
    spark = files.sparkSession
    candidates = files if after is None else files.filter(F.col("modification_time") > F.lit(after).cast("timestamp"))
    checked = read_checked(spark, status_path)
    key = ["path", "modification_time"]
    fresh = materialize(candidates.select(*key).distinct().join(checked.select(*key), key, "left_anti"), "new-versions")
    if fresh.isEmpty():
        return _newest_per_workbook(checked)
    convert_versions(candidates, fresh, root, status_path, out_dir, run)
    return read_status(spark, status_path)


def incremental_convert_files(
    files: DataFrame, root: str, out_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Status after converting versions up to ``cutoff``, then merging the rest."""
    status_path = f"{out_dir}/status"
    before = files.filter(F.col("modification_time") <= F.lit(cutoff).cast("timestamp"))
    merge_versions(before, root, status_path, out_dir, run="initial")
    return merge_versions(files, root, status_path, out_dir, after=cutoff, run=f"after {cutoff}")


def incremental_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert conversions of files changed after the cutoff into the status table."""
    return incremental_convert_files(
        read_files(spark, folder), corpus_root(spark), f"{output_root(spark)}/incremental/{source_name(folder)}"
    )


def source_name(folder: str) -> str:
    """A name for the outputs of one input folder, so that corpora do not mix."""
    return f"{folder.rstrip('/').rpartition('/')[2]}-{zlib.crc32(folder.rstrip('/').encode()):08x}"


# -- changes between versions --------------------------------------------------


def register_changes(files: DataFrame, root: str) -> DataFrame:
    """Registers added, removed or changed by each path's latest upload."""
    versions = files.select("path", "modification_time").distinct()
    ranked = versions.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("modification_time").alias("latest_time"),
    ).filter(F.col("_n") >= 2)
    previous = versions.join(ranked, on="path").filter(F.col("modification_time") < F.col("latest_time")).groupBy(
        "path", "latest_time"
    ).agg(F.max("modification_time").alias("previous_time"))
    pairs = materialize(previous.select("path", "latest_time", "previous_time"), "compared-versions")
    wanted = pairs.select("path", F.explode(F.array("latest_time", "previous_time")).alias("modification_time"))
    # Each version is a workbook of its own until its registers are known.
    version = F.concat_ws(_SEP, "path", F.unix_micros("modification_time"))
    contents = S.pick_contents(files, wanted).select(version.alias("workbook_id"), "content")
    tables = S.sheet_tables(materialize(S.decode_records(contents), "records"))
    sides = pairs.select(
        S.workbook_id(F.col("path"), root).alias("name"),
        "path",
        F.explode(F.create_map(F.lit("latest"), "latest_time", F.lit("previous"), "previous_time")).alias("side", "modification_time"),
    ).select("name", "side", version.alias("workbook_id"))
    regs = RegisterChain(tables["register_rows"]).registers.join(sides, "workbook_id").select(
        F.col("name").alias("workbook_id"), "side", "sheet", "reg", F.struct("address_offset", "size", "fields").alias("value")
    )
    latest = regs.filter(F.col("side") == "latest").select("workbook_id", "sheet", "reg", F.col("value").alias("new"))
    prior = regs.filter(F.col("side") == "previous").select("workbook_id", "sheet", "reg", F.col("value").alias("old"))
    both = latest.join(prior, on=["workbook_id", "sheet", "reg"], how="full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("new").eqNullSafe(F.col("old")), F.lit("changed"))
    )
    times = pairs.select(S.workbook_id(F.col("path"), root).alias("workbook_id"), "previous_time", "latest_time")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).join(
        times, on="workbook_id"
    ).select("workbook_id", "sheet", "reg", "change", "previous_time", "latest_time")


def register_changes_between_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register changes of each re-uploaded file against its previous version."""
    return register_changes(read_files(spark, folder), corpus_root(spark))


def stream_convert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the uploads as a stream of arriving files; return the status table."""
    from regloom.streaming.stream_convert import stream_convert

    out_dir = f"{output_root(spark)}/stream/{source_name(folder)}"
    return stream_convert(
        spark, folder, out_dir, f"{out_dir}/_checkpoint", corpus_root(spark), glob="workbook_files*.parquet"
    )
