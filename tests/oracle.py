"""Helpers that compare a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

PROJECT_TABLES = ("sheet_index", "vendor_rows", "address_rows", "register_rows", "workbook_files")


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """Compare a Spark result with expected rows as multisets of tuples."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in Spark: {only_spark}; only expected: {only_duck}"
        )
