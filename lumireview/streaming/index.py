"""A search index that follows arriving document versions, with retractions.

The index is kept as changes. When a document is replaced, its former terms are taken back and its new
ones added, so sums over all changes give the postings and document frequencies of the current
versions. A version that is older than the indexed one, as in a chunk delivered again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumireview.functions.text import content_tokens
from lumireview.operators import documents, textindex
from lumireview.session import materialize
from lumireview.sources.versions import publish, published, read_published
from lumireview.streaming.ingest import start_file_stream

LENGTHS = "review_id long, chunk_file string, line_number long, dl int"
POSTINGS = "review_id long, term string, tf long"
FREQUENCIES = "term string, df long"
POSITION = ("chunk_file", "line_number")


def _latest_lengths(lengths: DataFrame) -> DataFrame:
    """The indexed version of each document: its read position and number of tokens."""
    row = F.max(F.struct(*POSITION, "dl")).alias("_row")
    return lengths.groupBy("review_id").agg(row).select("review_id", "_row.*")


def _sum_postings(postings: DataFrame) -> DataFrame:
    summed = postings.groupBy("review_id", "term").agg(F.sum("tf").alias("tf"))
    return summed.where(F.col("tf") != 0)


def _sum_frequencies(frequencies: DataFrame) -> DataFrame:
    return frequencies.groupBy("term").agg(F.sum("df").alias("df")).where(F.col("df") != 0)


def index_chunks(bulk: DataFrame, store_dir: str, batch_id: int, text_col: str = "review_text") -> None:
    """Bring the index in step with some whole bulk chunks.

    Only documents of the batch are analysed. What they replace is taken from the stored postings.
    """
    spark = bulk.sparkSession
    versions = documents.paired_bulk_documents(bulk).where("accepted and review_id is not null")
    last = versions.groupBy("review_id").agg(F.max_by(F.struct(*POSITION, text_col), F.struct(*POSITION)).alias("_v"))
    known = _latest_lengths(read_published(spark, store_dir, "lengths", LENGTHS, before=batch_id))
    known = known.select("review_id", F.struct(*POSITION).alias("_known"))
    arrived = last.select("review_id", "_v.*").join(known, "review_id", "left")
    newer = F.col("_known").isNull() | (F.struct(*POSITION) > F.col("_known"))
    arrived = materialize(arrived.where(newer), "arrived-documents")

    analysed = textindex.TextIndex(arrived, text_col).postings
    replaced = arrived.where(F.col("_known").isNotNull()).select("review_id")
    former = read_published(spark, store_dir, "postings", POSTINGS, before=batch_id)
    former = _sum_postings(former.join(replaced, "review_id", "left_semi"))
    present = F.lit(1).cast("long")
    changes = materialize(
        analysed.select("review_id", "term", F.col("tf").cast("long").alias("tf"), present.alias("df"))
        .unionAll(former.select("review_id", "term", -F.col("tf"), -present))
        .groupBy("review_id", "term")
        .agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
        .where("tf != 0"),
        "posting-changes",
    )
    length = F.coalesce(F.size(content_tokens(text_col)), F.lit(0)).alias("dl")
    tables = {
        "lengths": arrived.select("review_id", *POSITION, F.greatest(length, F.lit(0)).alias("dl")),
        "postings": changes.select("review_id", "term", "tf"),
        "frequencies": _sum_frequencies(changes),
    }
    publish(tables, store_dir, batch_id)


def start_review_index(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, schema: T.StructType, **options
) -> StreamingQuery:
    """Keep review text searchable while bulk chunks arrive; options as ``start_file_stream``."""
    apply_batch = lambda batch, batch_id: index_chunks(batch, store_dir, batch_id)
    return start_file_stream(spark, landing_dir, checkpoint_dir, schema, apply_batch, **options)


def current_postings(spark: SparkSession, store_dir: str) -> DataFrame:
    """(review_id, term, tf) of the current documents."""
    postings = _sum_postings(read_published(spark, store_dir, "postings", POSTINGS))
    return postings.withColumn("tf", F.col("tf").cast("int"))


def current_lengths(spark: SparkSession, store_dir: str) -> DataFrame:
    """(review_id, dl) of the current documents: tokens after stop words, 0 included."""
    return _latest_lengths(read_published(spark, store_dir, "lengths", LENGTHS)).select("review_id", "dl")


def current_frequencies(spark: SparkSession, store_dir: str) -> DataFrame:
    """(term, df): how many current documents have each term."""
    return _sum_frequencies(read_published(spark, store_dir, "frequencies", FREQUENCIES))


def compact_index(spark: SparkSession, store_dir: str) -> int | None:
    """Fold all changes into a snapshot; returns its last batch, or None if the store is empty."""
    last, _ = published(spark, store_dir)
    if last is not None:
        read = lambda name, schema: read_published(spark, store_dir, name, schema, before=last + 1)
        tables = {
            "lengths": _latest_lengths(read("lengths", LENGTHS)),
            "postings": _sum_postings(read("postings", POSTINGS)),
            "frequencies": _sum_frequencies(read("frequencies", FREQUENCIES)),
        }
        publish(tables, store_dir, last, complete=True)
    return last
