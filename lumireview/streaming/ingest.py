"""Streaming ingest of review files and bulk chunks into versioned stores.

Every micro-batch adds its records as new versions, and becomes visible in one step. The current table
is the latest version of each key, resolved on read with ``max_by``, so the result does not depend on
the order in which files arrive or on how batches were retried. Compaction folds all versions into a
snapshot that later reads start from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumireview.operators import documents, validation
from lumireview.operators.cleaning import REVIEW_COLUMNS, cleaned_review_rows
from lumireview.sources.versions import publish, published, read_published

REVIEW_KEY = ["source_file", "source_row_number"]
ARRIVED = "file_modified_at"
INT_REVIEW_COLUMNS = (
    "rating", "is_recommended", "total_feedback_count", "total_neg_feedback_count",
    "total_pos_feedback_count",
)
REVIEW_VERSIONS = f"source_file string, source_row_number long, batch_id long, {ARRIVED} timestamp_ntz, " + ", ".join(
    f"{c} {'int' if c in INT_REVIEW_COLUMNS else 'double' if c == 'helpfulness' else 'string'}"
    for c in REVIEW_COLUMNS
)
DOCUMENT_VERSIONS = T.StructType(
    [
        T.StructField("chunk_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        *documents.DOCUMENT_SCHEMA.fields,
        T.StructField("accepted", T.BooleanType()),
    ]
)
CHUNK_AUDIT = "chunk_file string, line_count long, is_odd boolean"


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    apply_batch: Callable[[DataFrame, int], None],
    files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Hand arriving Parquet files to ``apply_batch``, resuming at the first unfinished batch."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    writer = files.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_reviews(versions: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The latest version of each record; only the wanted columns are read and shuffled."""
    order = F.struct(ARRIVED, "batch_id")
    latest = versions.groupBy(*REVIEW_KEY).agg(F.max_by(F.struct(*columns), order).alias("_row"))
    return latest.select(*REVIEW_KEY, "_row.*")


def write_review_batch(batch: DataFrame, store_dir: str, batch_id: int) -> None:
    """Clean one micro-batch and add its latest version of each record to the store."""
    cleaned = cleaned_review_rows(batch, keep=(ARRIVED,)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    latest = _latest_reviews(cleaned, ("batch_id", ARRIVED, *REVIEW_COLUMNS))
    publish({"reviews": latest}, store_dir, batch_id)


def start_review_ingest(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, schema: T.StructType, **options
) -> StreamingQuery:
    """Clean arriving review files and add them to the cleaned store, one version per batch.

    Each micro-batch is cleaned as the batch table is (same drops and types) and reduced to one row
    per (source_file, source_row_number). Of a record that was delivered more than once, the latest
    file's version counts, whichever batches they fell in. Further options as ``start_file_stream``.
    """
    apply_batch = lambda batch, batch_id: write_review_batch(batch, store_dir, batch_id)
    return start_file_stream(spark, landing_dir, checkpoint_dir, schema, apply_batch, **options)


def current_reviews(
    spark: SparkSession, store_dir: str, columns: tuple[str, ...] = REVIEW_COLUMNS
) -> DataFrame:
    """The merged cleaned table: the latest stored version of each review record."""
    return _latest_reviews(read_published(spark, store_dir, "reviews", REVIEW_VERSIONS), columns)


def compact_reviews(spark: SparkSession, store_dir: str) -> int | None:
    """Fold all stored versions into a snapshot that later reads start from.

    Returns the last batch in it; None if the store is empty. Batches that arrive meanwhile stay
    outside and are read on top of the snapshot.
    """
    last, _ = published(spark, store_dir)
    if last is not None:
        versions = read_published(spark, store_dir, "reviews", REVIEW_VERSIONS, before=last + 1)
        latest = _latest_reviews(versions, ("batch_id", ARRIVED, *REVIEW_COLUMNS))
        publish({"reviews": latest}, store_dir, last, complete=True)
    return last


def start_skin_type_counts(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    **options,
) -> StreamingQuery:
    """Keep review counts per skin type current as review files arrive.

    Every batch is merged into the review store, and new counts of the merged store replace the former
    ones in one step; ``current_skin_type_counts`` reads them. So files may arrive in any order, and a
    record counts once however late it is delivered again. Counting reads the keys and skin types only.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_review_batch(batch, store_dir, batch_id)
        counts = current_reviews(spark, store_dir, ("skin_type",)).groupBy("skin_type")
        counts = counts.agg(F.count(F.lit(1)).alias("review_count"))
        publish({"counts": counts}, output_dir, batch_id, complete=True)

    return start_file_stream(spark, landing_dir, checkpoint_dir, schema, apply_batch, **options)


def current_skin_type_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """(skin_type, review_count) after the last batch."""
    return read_published(spark, output_dir, "counts", "skin_type string, review_count long")


def apply_chunks(bulk: DataFrame, store_dir: str, batch_id: int) -> None:
    """Add the document versions of some whole bulk chunks, and the chunks' audit, to a store.

    Action and document lines are paired; every version keeps its read position and acceptance.
    """
    tables = {"versions": documents.paired_bulk_documents(bulk), "chunks": validation.audit_chunks(bulk)}
    publish(tables, store_dir, batch_id)


def start_document_upsert(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, schema: T.StructType, **options
) -> StreamingQuery:
    """Apply arriving bulk chunks to the document store. A chunk file must arrive whole.

    Further options as ``start_file_stream``.
    """
    apply_batch = lambda batch, batch_id: apply_chunks(batch, store_dir, batch_id)
    return start_file_stream(spark, landing_dir, checkpoint_dir, schema, apply_batch, **options)


def current_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """The document table: the last accepted version of each review_id in read order."""
    return documents.latest_documents(read_published(spark, store_dir, "versions", DOCUMENT_VERSIONS))


def chunk_audits(spark: SparkSession, store_dir: str) -> DataFrame:
    """(chunk_file, line_count, is_odd) of all chunks applied so far."""
    return read_published(spark, store_dir, "chunks", CHUNK_AUDIT).distinct()


def compact_documents(spark: SparkSession, store_dir: str) -> int | None:
    """Fold all document versions into a snapshot with one current version per document.

    Versions keep their read position, so later batches still win or lose by chunk order. Returns the
    last batch in the snapshot; None if the store is empty.
    """
    last, _ = published(spark, store_dir)
    if last is not None:
        versions = read_published(spark, store_dir, "versions", DOCUMENT_VERSIONS, before=last + 1)
        kept = versions.where(F.col("accepted") & F.col("review_id").isNotNull()).groupBy("review_id")
        row = F.max_by(F.struct(*versions.columns), F.struct("chunk_file", "line_number"))
        chunks = read_published(spark, store_dir, "chunks", CHUNK_AUDIT, before=last + 1).distinct()
        publish({"versions": kept.agg(row.alias("_v")).select("_v.*"), "chunks": chunks}, store_dir, last, complete=True)
    return last
