"""Conversion of spreadsheet files as they arrive, with Structured Streaming.

New files of a binary-file listing are read as a stream.  The stream's state
holds the name and time of every version seen, so a version that is delivered
again counts once, in whichever batch it comes.  What is left of each
micro-batch is converted: every version gets an outcome and diagnostics, and a
workbook's document is that of its newest version that converts.  A version
that arrives after a newer one replaces nothing.

A batch reads neither the outcomes of earlier batches nor their documents, and
file contents do not enter the state: they are read from the listing's own
files when their versions are converted.

The stream's checkpoint records which input files each batch took, so after
a stop the query resumes with the next files; a batch re-run after a failure
rewrites exactly what it wrote before.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.plans.file_jobs import convert_versions, read_status
from regloom.session import materialize
from regloom.sources.files import PLACE, with_places

FILE_SCHEMA = "path string, modification_time timestamp, length long, content binary"


def start_conversion_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_location: str,
    root: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    glob: str | None = None,
):
    """Start the streaming conversion of the Parquet listing files in folder ``source``.

    ``glob`` restricts the stream to file names matching it.
    """
    status_path = f"{out_dir}/status"

    def convert_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(batch, "new-versions")
        # As many files as a batch takes; their names come as URIs.
        places = [unquote(r[0]) for r in fresh.select("file").distinct().collect()]
        if places:
            files = with_places(fresh.sparkSession.read.schema(FILE_SCHEMA).parquet(*places))
            convert_versions(files, fresh.drop("file"), root, status_path, out_dir, f"batch {batch_id}")

    reader = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    versions = with_places(reader.parquet(source)).select("path", "modification_time", F.col(f"{PLACE}.file_path").alias("file"))
    unseen = versions.dropDuplicates(["path", "modification_time"])
    writer = unseen.writeStream.foreachBatch(convert_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_convert(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_location: str,
    root: str,
    files_per_batch: int = 1,
    glob: str | None = None,
) -> DataFrame:
    """Convert everything available under ``source``; return the status table."""
    query = start_conversion_stream(
        spark, source, out_dir, checkpoint_location, root, files_per_batch, available_now=True, glob=glob
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_status(spark, f"{out_dir}/status")
