"""Stores that grow by batches, where each batch becomes visible in one step.

A store is a folder. Every batch, and every snapshot that folds earlier batches, is written to a new
sub-folder and only then entered in the store's log, as one small file that appears at once. Readers
follow the log alone. So a writer that stops half-way leaves nothing to read, and nothing that is being
read is ever overwritten. A batch that is written again after a stop takes the place of the first one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A snapshot (``complete``) holds everything up to its number; a batch holds its own changes.
LOG = "number long, complete boolean, folder string"


def publish(tables: dict[str, DataFrame], store_dir: str, number: int, complete: bool = False) -> None:
    """Write the named tables of one batch or snapshot, then make all of them visible together."""
    base, folder = store_dir.rstrip("/"), uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{base}/data/{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    entry = spark.createDataFrame([(number, complete, folder)], LOG).coalesce(1)
    entry.write.parquet(f"{base}/log/{folder}")


def published(spark: SparkSession, store_dir: str, before: int | None = None) -> tuple[int | None, list[str]]:
    """The last number in a store, and the folders that make up its content.

    These are the newest snapshot and the batches after it. With ``before``, the store is read as it
    was before the batch of that number. An empty or missing store has neither.
    """
    log = spark.read.schema(LOG).option("recursiveFileLookup", "true")
    try:
        entries = log.parquet(f"{store_dir.rstrip('/')}/log").collect()  # one row for each batch
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, []
    entries = sorted((e for e in entries if before is None or e.number < before), key=tuple)
    start = max((e for e in entries if e.complete), default=None)
    later = {e.number: e.folder for e in entries if not e.complete and (not start or e.number > start.number)}
    folders = ([start.folder] if start else []) + list(later.values())
    return max((e.number for e in entries), default=None), folders


def read_published(
    spark: SparkSession, store_dir: str, name: str, schema: T.StructType | str, before: int | None = None
) -> DataFrame:
    """The rows of one table in a store's newest snapshot and later batches."""
    _, folders = published(spark, store_dir, before)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store_dir.rstrip('/')}/data/{f}/{name}" for f in folders])
