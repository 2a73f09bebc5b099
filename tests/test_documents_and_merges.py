"""Documents at large row numbers, and merging of arriving file versions.

All workbooks are made up for the tests; the broken ones are deliberately no spreadsheets.
"""

from __future__ import annotations

import datetime as dt
import re

from builders import golden_workbook
from test_files import xlsx
from regloom.plans.file_jobs import incremental_convert_files, merge_versions, read_current_documents
from regloom.session import checkpoint_root
from regloom.sources.xlsx import number_text

ROOT = "file:/data/"
SCHEMA = "path string, modification_time timestamp, length long, content binary"


def good_file() -> bytes:
    return xlsx({name: [list(header), *map(list, rows)] for name, (header, rows) in golden_workbook().items()})


def listing(spark, versions: list[tuple[str, int, bytes]]):
    rows = [(f"{ROOT}{name}", dt.datetime(2026, 1, day), len(content), content) for name, day, content in versions]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_version_is_checked_and_the_newest_decides(spark, tmp_path):
    good, bad = good_file(), b"not a spreadsheet"
    files = listing(spark, [("a", 1, good), ("a", 2, bad), ("b", 1, bad), ("b", 2, good), ("b", 2, good), ("c", 3, good)])
    out = str(tmp_path)
    first = merge_versions(files.where("path not like '%c'"), ROOT, f"{out}/status", out, run="1")
    assert {(r.workbook_id, r.modification_time.day, r.status) for r in first.collect()} == {
        ("a", 2, "rejected"), ("b", 2, "converted")}
    broken = spark.read.parquet(f"{out}/diagnostics").where("rule = 'unreadable_workbook'")
    assert {(r.workbook_id, r.modification_time.day) for r in broken.collect()} == {("a", 2), ("b", 1)}
    assert [r.workbook_id for r in read_current_documents(spark, out).collect()] == ["b"]

    # A late version never replaces a newer one, and a repeated run changes nothing.
    late = files.union(listing(spark, [("b", 1, bad)])).union(listing(spark, [("a", 3, good)]))
    for _ in range(2):
        second = merge_versions(late, ROOT, f"{out}/status", out, run="2")
        assert {(r.workbook_id, r.modification_time.day, r.status) for r in second.collect()} == {
            ("a", 3, "converted"), ("b", 2, "converted"), ("c", 3, "converted")}
    assert sorted(r.workbook_id for r in read_current_documents(spark, out).collect()) == ["a", "b", "c"]


def test_result_does_not_depend_on_the_cutoff(spark, tmp_path):
    files = listing(spark, [("a", 1, good_file()), ("a", 5, b"broken"), ("b", 4, good_file())])
    results = [
        sorted(map(tuple, incremental_convert_files(files, ROOT, f"{tmp_path}/{day}", f"2026-01-0{day} 12:00:00").collect()))
        for day in (1, 4)
    ]
    assert results[0] == results[1]
    assert [r[3] for r in results[0]] == ["rejected", "converted"]


def test_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_root(spark) for _ in range(200)}) == 1


def test_whole_numbers_of_any_size_keep_their_value():
    assert [number_text(v) for v in ("8.0", "1E3", "9007199254740993", "12345678901234567890.0", "8.5", "x", "NaN")] == [
        "8", "1000", "9007199254740993", "12345678901234567890", "8.5", "x", "NaN"]
