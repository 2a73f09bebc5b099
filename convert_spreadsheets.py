"""Convert a folder of register spreadsheets into IP-XACT files, as one submitted job.

    spark-submit convert_spreadsheets.py INPUT OUTPUT [--vendor-sheet NAME] [--address-sheet NAME]

Each spreadsheet without errors gives an XML file below OUTPUT, under its own
relative path.  The places of all faults are stored in OUTPUT/_conversion/faults.
The job ends with exit code 1 if any spreadsheet was rejected, otherwise with 0.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from regloom.plans.uploads import convert_to_files
from regloom.session import RECOMMENDED_CONF, release_scratch
from regloom.sources.tables import ADDRESS_SHEET, VENDOR_SHEET


def main(arguments: list[str]) -> int:
    parser = argparse.ArgumentParser(description="Convert register spreadsheets into IP-XACT files.")
    parser.add_argument("input", help="folder with .xlsx files")
    parser.add_argument("output", help="folder for the XML files, shared by all executors")
    parser.add_argument("--vendor-sheet", default=VENDOR_SHEET, help="sheet with vendor, library, name and version")
    parser.add_argument("--address-sheet", default=ADDRESS_SHEET, help="sheet with the address blocks")
    given = parser.parse_args(arguments)

    builder = SparkSession.builder.appName("convert-spreadsheets")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{given.output.rstrip('/')}/_conversion/steps")

    results = convert_to_files(spark, given.input, given.output, given.vendor_sheet, given.address_sheet)
    counts = {r["status"]: r["count"] for r in results.groupBy("status").count().collect()}
    release_scratch(spark)
    print(f"{counts.get('converted', 0)} converted, {counts.get('rejected', 0)} rejected")
    return int("rejected" in counts)


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
