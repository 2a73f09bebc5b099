"""A library of components in which every identity has one document.

Several uploads can claim the same vendor, library, name and version.  Design
tools refuse such a library, so the newest upload of each identity is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.plans import file_jobs as jobs
from regloom.session import materialize, output_root
from regloom.sources.ipxact_sink import read_documents, write_documents

IDENTITY = ["vendor", "library", "name", "version"]


def newest_claims(claims: DataFrame) -> DataFrame:
    """The workbook published for each identity, and those it supersedes.

    ``claims`` holds the identity, ``workbook_id`` and ``modification_time`` of
    each workbook.  Of those modified last, the smallest id is published.
    """
    newest = F.min(F.struct((-F.unix_micros("modification_time")).alias("age"), "workbook_id", "modification_time"))
    listed = claims.groupBy(*IDENTITY).agg(newest.alias("_n"), F.collect_list("workbook_id").alias("_all"))
    return listed.select(
        *IDENTITY,
        "_n.workbook_id",
        "_n.modification_time",
        F.array_sort(F.array_remove("_all", F.col("_n.workbook_id"))).alias("superseded"),
    )


def publish(versions: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Publish decoded workbooks without errors below ``out_dir``; return the index.

    ``versions`` gives the ``modification_time`` of each workbook.  The table
    ``identities`` is the index: it leads from an identity to the workbook
    whose document stands in ``documents``.  Publishing again replaces both,
    so documents that have been superseded are no longer found.
    """
    analysis = jobs.file_analysis(records)
    analysis.diagnostics = materialize(analysis.diagnostics, "diagnostics")
    claims = analysis.headers.join(analysis.converted, "workbook_id", "left_semi").join(
        versions.select("workbook_id", "modification_time"), "workbook_id"
    )
    published = materialize(newest_claims(claims), "published")
    analysis.converted = published.select("workbook_id")
    write_documents(analysis.document_lines, f"{out_dir}/documents")
    published.write.mode("overwrite").parquet(f"{out_dir}/identities")
    return versions.sparkSession.read.parquet(f"{out_dir}/identities")


def find_components(spark: SparkSession, out_dir: str, wanted: DataFrame) -> DataFrame:
    """The documents (``xml``) of the ``wanted`` identities; only their bytes are read."""
    found = spark.read.parquet(f"{out_dir}/identities").join(wanted.select(*IDENTITY).distinct(), IDENTITY)
    return found.join(read_documents(spark, f"{out_dir}/documents", found), "workbook_id").select(*IDENTITY, "xml")


def publish_library(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current uploads as a component library."""
    out_dir = f"{output_root(spark)}/library/{jobs.source_name(folder)}"
    return publish(jobs.latest_workbook_files(spark, folder), jobs.scan_workbooks(spark, folder), out_dir)
