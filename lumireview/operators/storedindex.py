"""A search index that is written once and then searched from its files.

Postings lie in folders by a hash of their term, so a search only opens the folders of its own terms.
Beside them are the documents' lengths, the terms' document frequencies and the fields of a result page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.operators import matching, textindex

#: Folders that the terms are dealt into, and files in each, at most.
TERM_FOLDERS = 64
FOLDER_FILES = 16


def _folder(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_FOLDERS)).cast("int").alias("folder")


def write_index(docs: DataFrame, index_dir: str, text_col: str = "review_text") -> None:
    """Analyse the documents' text once and write the index, replacing an earlier one."""
    base = index_dir.rstrip("/")
    index = textindex.TextIndex(docs, text_col)
    # A very common term is spread over the files of its folder.
    postings = index.postings.withColumn("folder", _folder("term"))
    postings = postings.repartition("folder", F.pmod("review_id", F.lit(FOLDER_FILES)))
    postings.write.mode("overwrite").partitionBy("folder").parquet(f"{base}/postings")
    index.lengths.write.mode("overwrite").parquet(f"{base}/document_lengths")
    stored = docs.sparkSession.read.parquet(f"{base}/postings")
    frequencies = textindex.document_frequencies(stored)
    frequencies.write.mode("overwrite").parquet(f"{base}/document_frequencies")
    fields = docs.select("review_id", *textindex.DISPLAY_FIELDS)
    fields.write.mode("overwrite").parquet(f"{base}/documents")


def search_index(spark: SparkSession, index_dir: str, requests: DataFrame) -> DataFrame:
    """(request_id, rank, review_id, score): each request's best matches, from the stored index alone."""
    base = index_dir.rstrip("/")
    terms = textindex.analyse_queries(requests.select("query_text").distinct(), [])
    folders = [row["folder"] for row in terms.select(_folder("term")).distinct().collect()]
    postings = spark.read.parquet(f"{base}/postings").where(F.col("folder").isin(folders)).drop("folder")
    wanted = postings.join(F.broadcast(terms), "term", "left_semi")
    lengths = spark.read.parquet(f"{base}/document_lengths")
    return textindex.batch_search(matching.posting_words(wanted), requests, lengths=lengths)


def with_display_fields(spark: SparkSession, index_dir: str, hits: DataFrame) -> DataFrame:
    """Hits with the fields that a result page shows."""
    documents = spark.read.parquet(f"{index_dir.rstrip('/')}/documents")
    return hits.join(documents, "review_id").select(*hits.columns, *textindex.DISPLAY_FIELDS)
