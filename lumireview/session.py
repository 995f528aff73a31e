"""Session helpers: where shared intermediate data may be written."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Jobs that cut lineage or keep state write below this folder. It is read from the session
    (``spark.checkpoint.dir`` or the SparkContext's checkpoint directory). Only a session that runs
    on a single machine gets a temporary folder where none is set; on a cluster that would be
    lost with its executor, so there it is an error.
    """
    ctx_dir = _context_checkpoint_dir(spark)
    if ctx_dir:
        return ctx_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.conf.get("spark.master", "")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) only have the configuration.
        return None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Used for intermediate tables that several later steps read: the work is done in one pass
    instead of once per reader, and the lineage is cut at the files, so a lost executor does
    not send Spark back to the raw input.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
