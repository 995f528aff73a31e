"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = (
    "review_records", "catalogue_records", "export_lines", "bulk_lines", "pivot_sheet",
    "search_requests",
)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows_of(con.sql(sql).fetchall())
