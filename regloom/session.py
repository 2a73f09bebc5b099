"""Spark session settings and shared-folder locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: ANSI semantics, AQE with skew-join splitting and
# runtime broadcast of small sides, UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Rows can hold whole files; batches for Python are bounded by bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
}


def build_session(master: str = "local[*]", app: str = "regloom", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders made by this process and not yet released.
_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir``, otherwise from the context's
    checkpoint folder.  Raises when neither is set, since lineage must be cut
    into a folder that every executor can reach.  The setting is only read:
    each call returns the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run below the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/regloom/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process has made since the last call.

    Call it when the results built on them have been written or read;
    DataFrames that still refer to them can no longer be computed afterwards.
    Returns how many folders were deleted.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    deleted = 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        deleted += bool(path.getFileSystem(conf).delete(path, True))
    return deleted


def output_root(spark: SparkSession) -> str:
    """Where jobs write documents and tables: ``spark.regloom.output.dir`` if set,
    otherwise a fresh folder below the shared checkpoint root."""
    root = spark.conf.get("spark.regloom.output.dir", None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/regloom/output-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back.

    This cuts the lineage like a checkpoint: later plans start from the
    written files, and a lost executor costs a re-read.  Parquet keeps the
    intermediate columnar and compressed.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_by(df: DataFrame, name: str, buckets: int, *keys: str) -> DataFrame:
    """Like ``materialize``, with all rows of equal ``keys`` in one of ``buckets`` buckets.

    Spark knows how a bucketed table is laid out, so windows, groups and joins
    by these keys read it without a shuffle.  ``df`` should come from
    ``repartition`` by the same keys into as many parts.  Only tables can have buckets; this one leaves the
    catalog as soon as it is open, and its files stay with the other scratch folders.
    """
    spark = df.sparkSession
    path, table = scratch_folder(spark, name), f"regloom_{uuid.uuid4().hex}"
    df.write.format("parquet").option("path", path).bucketBy(buckets, *keys).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return kept
