"""Access to the raw input tables, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "review_records",
    "catalogue_records",
    "export_lines",
    "bulk_lines",
    "pivot_sheet",
    "search_requests",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with ``df`` and return the written table, read back.

    ``target`` is a storage path (it contains '/' or a scheme) written as Parquet, or a
    catalog table name, optionally database-qualified, saved with ``saveAsTable``.
    """
    spark = df.sparkSession
    if "/" in target or ":" in target:
        df.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    df.write.mode("overwrite").saveAsTable(target)
    return spark.table(target)
