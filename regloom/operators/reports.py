"""Corpus-level reports over converted workbooks and their diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.access import is_known_code
from regloom.session import materialize

# Heavy-hitter bounds for field names, as shares of all named fields: every
# name at or above REPORT_SHARE is listed and none below OMIT_SHARE.
REPORT_SHARE = 0.001
OMIT_SHARE = 0.0005


def access_profile(fields: DataFrame) -> DataFrame:
    """Fields per (access, modified_write_value, read_action); null is a value."""
    return fields.groupBy("access", "modified_write_value", "read_action").agg(
        F.count(F.lit(1)).alias("n_fields"), F.count_distinct("workbook_id").alias("n_workbooks")
    )


def vendor_summary(headers: DataFrame, status: DataFrame) -> DataFrame:
    """Per vendor of converted workbooks: components, registers and fields."""
    joined = headers.join(status.filter(F.col("status") == "converted"), on="workbook_id", how="inner")
    return joined.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.coalesce(F.sum("n_registers"), F.lit(0)).cast("long").alias("n_registers"),
        F.coalesce(F.sum("n_fields"), F.lit(0)).cast("long").alias("n_fields"),
    )


def diagnostics_summary(diagnostics: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Workbooks per (rule, severity) and their share of all workbooks."""
    per_rule = diagnostics.groupBy("rule", "severity").agg(
        F.count_distinct("workbook_id").alias("n_workbooks")
    )
    # One row: the total; joining on a constant key pairs it with every rule.
    total = workbooks.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return per_rule.withColumn("_k", F.lit(1)).join(F.broadcast(total), on="_k").select(
        "rule",
        "severity",
        F.col("n_workbooks").cast("long").alias("n_workbooks"),
        (F.col("n_workbooks") / F.col("_total")).cast("double").alias("share"),
    )


def frequent_field_names(fields: DataFrame) -> DataFrame:
    """Field names whose count is a large enough share of all named fields.

    Counts are exact (a partial aggregate per name, shuffled once), which
    meets any error bound; names are kept from the midpoint between the
    omit and report shares, so every name at REPORT_SHARE is listed and none
    below OMIT_SHARE.
    """
    named = fields.filter(F.col("field").isNotNull())
    # Stored, so that the fields are worked out once for both the counts and their sum.
    counts = materialize(named.groupBy("field").agg(F.count(F.lit(1)).alias("est_count")), "field-names")
    total = counts.agg(F.sum("est_count").alias("_n")).withColumn("_k", F.lit(1))
    cut = (REPORT_SHARE + OMIT_SHARE) / 2
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), on="_k")
        .filter(F.col("est_count") >= F.col("_n") * F.lit(cut))
        .select("field", F.col("est_count").cast("long").alias("est_count"))
    )


def distinct_registers_by_vendor(headers: DataFrame, attached: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct register names per vendor."""
    names = attached.select("workbook_id", F.explode("registers").alias("reg"))
    joined = names.join(headers.select("workbook_id", "vendor"), on="workbook_id", how="inner")
    per_vendor = joined.groupBy("vendor").agg(F.approx_count_distinct("reg", rsd).cast("double").alias("est_registers"))
    # Vendors whose components hold no register still get a row, with 0.
    vendors = headers.select("vendor").distinct()
    return vendors.join(per_vendor, on=vendors["vendor"].eqNullSafe(per_vendor["vendor"]), how="left").select(
        vendors["vendor"], F.coalesce(per_vendor["est_registers"], F.lit(0.0)).alias("est_registers")
    )


def vlnv_conflicts(headers: DataFrame) -> DataFrame:
    """Component identities held by two or more workbooks."""
    return (
        headers.groupBy("vendor", "library", "name", "version")
        .agg(F.count(F.lit(1)).alias("n_workbooks"), F.array_sort(F.collect_list("workbook_id")).alias("workbook_ids"))
        .filter(F.col("n_workbooks") >= 2)
    )


def access_codes_by_team(register_rows: DataFrame) -> DataFrame:
    """How often each upload team writes each access code, known or not.

    The team is the folder below ``uploads/`` in the workbook id, null without
    one.  Codes are compared in upper case and count where they are written.
    """
    written = register_rows.filter(F.col("attribute").isNotNull()).select(
        F.nullif(F.regexp_extract("workbook_id", "^uploads/([^/]+)/", 1), F.lit("")).alias("team"),
        F.upper("attribute").alias("code"),
        "workbook_id",
    )
    return written.groupBy("team", "code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("workbook_id").alias("n_workbooks")
    ).select("team", "code", is_known_code("code").alias("known"), "n_rows", "n_workbooks")
