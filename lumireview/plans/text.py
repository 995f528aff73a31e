"""Jobs over the analysed review text: tokens, stems, postings, matching, search and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview import session
from lumireview.operators import facets, groups, matching, significance, storedindex, textindex
from lumireview.plans import inputs, loading
from lumireview.plans.duckdb_sql import DOCS_CTES, tokens_of, with_ctes

STANDARD_QUERY = "sensitive skin irritation"


def _index(
    spark: SparkSession, tables_dir: str, materialize: bool = True, write_docs: bool = True
) -> textindex.TextIndex:
    """The review-text index over the searchable documents.

    Stemming reads the documents' tokens twice (distinct vocabulary, then the token stream),
    so the documents are written once by default. With ``materialize`` the term stream and
    postings are also written once, for jobs that read them in several places.
    """
    docs = inputs.search_docs(spark, tables_dir)
    if write_docs:
        docs = session.materialize(docs, "search-documents")
    return textindex.TextIndex(docs, materialize=materialize)


def _query_documents(
    spark: SparkSession, tables_dir: str, queries: DataFrame, key: str, *fields: str
) -> tuple[DataFrame, matching.Queries]:
    """The queries, and (fields..., query_terms) of the documents with a term of any query.

    The terms are found where the reviews are read, so no text is shuffled or written.
    """
    asked = matching.Queries(textindex.analyse_queries(queries, [key]), [key])
    found = {"query_terms": asked.terms_in_text()}
    docs = inputs.analysed_docs(spark, tables_dir, found, numbered="review_id" in fields)
    docs = session.materialize(docs.select(*fields, "query_terms"), "query-documents")
    return docs.where(F.size("query_terms") > 0), asked


def _cohort_members(
    spark: SparkSession, tables_dir: str, *fields: str
) -> tuple[DataFrame, matching.Queries]:
    """The cohorts, and the given fields of the documents that fall into any."""
    cohorts = inputs.requests(spark, tables_dir, "cohort").select(F.col("name").alias("cohort"), "query_text")
    return _query_documents(spark, tables_dir, cohorts, "cohort", *fields)


def tokenize_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, position, token) of every document's kept tokens."""
    return _index(spark, tables_dir, materialize=False, write_docs=False).tokens


TOKENIZE_REVIEW_TEXT_SQL = with_ctes(
    *DOCS_CTES,
    body=f"""
SELECT review_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS position,
  unnest(toks) AS token
FROM (SELECT review_id, {tokens_of('review_text')} AS toks FROM review_docs)
WHERE len(toks) > 0""",
)


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, term) for every distinct review token."""
    return _index(spark, tables_dir, materialize=False).vocabulary


def build_review_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, term, tf) postings of review_text."""
    return _index(spark, tables_dir, materialize=False).postings.select("review_id", "term", "tf")


def review_title_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, term, tf) postings of review_title, analysed exactly like review_text."""
    docs = inputs.search_docs(spark, tables_dir)
    return textindex.TextIndex(docs, "review_title").postings.select("review_id", "term", "tf")


def write_review_index(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Write postings, document lengths and document frequencies of review_text and review_title.

    Returns the written folders by name. Each field's postings are written first and its
    frequencies are computed from the written postings.
    """
    docs = session.materialize(inputs.search_docs(spark, tables_dir), "search-documents")
    written = {}
    for field in ("review_text", "review_title"):
        index = textindex.TextIndex(docs, field)
        base = f"{output_dir.rstrip('/')}/{field}"
        index.postings.select("review_id", "term", "tf").write.mode("overwrite").parquet(f"{base}/postings")
        index.lengths.write.mode("overwrite").parquet(f"{base}/document_lengths")
        stored = spark.read.parquet(f"{base}/postings")
        textindex.document_frequencies(stored).write.mode("overwrite").parquet(f"{base}/document_frequencies")
        written.update({f"{field}/{n}": f"{base}/{n}" for n in ("postings", "document_lengths", "document_frequencies")})
    return written


def corpus_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, documents with tokens, tokens, vocabulary and mean length."""
    index = _index(spark, tables_dir)
    return textindex.corpus_stats(index.docs, index.tokens, index.vocabulary)


def match_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, review_id) for documents sharing an analysed term with a request."""
    requests = inputs.read_table(spark, tables_dir, "search_requests")
    return matching.match(*_query_documents(spark, tables_dir, requests, "request_id", "review_id"))


def tag_text_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cohort, review_id) for every cohort a document falls into."""
    return matching.match(*_cohort_members(spark, tables_dir, "review_id"))


def text_cohort_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort: document count, rating statistics and its ten largest secondary categories."""
    fields = ["secondary_category", "rating"]
    members, cohorts = _cohort_members(spark, tables_dir, *fields)
    counts = matching.count_matches(matching.deal_alike(members, *fields), cohorts, *fields)
    counts = session.materialize(facets.cohort_counts(counts), "cohort-counts")
    return facets.cohort_facets(counts)


def cohort_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per (cohort, rating)."""
    members = _cohort_members(spark, tables_dir, "rating")
    return facets.cohort_rating_distribution(matching.count_matches(*members, "rating"))


def bm25_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best BM25 matches for 'sensitive skin irritation' with display fields."""
    index = _index(spark, tables_dir, materialize=False)
    query = spark.createDataFrame([(STANDARD_QUERY,)], "query_text string")
    hits = textindex.query_postings(index.docs, textindex.analyse_queries(query, []))
    return textindex.search(index.docs, hits, index.lengths, STANDARD_QUERY, 10)


def batch_bm25_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, rank, review_id, score) for every search request."""
    docs = session.materialize(matching.document_words(inputs.search_docs(spark, tables_dir)), "document-words")
    requests = inputs.requests(spark, tables_dir, "search")
    return textindex.batch_search(docs, requests, textindex.word_vocabulary(docs))


def search_stored_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the loaded bulk documents once, then answer all search requests from that index.

    The index is written to ``index_dir``, by default a new folder under the shared one. Later requests
    are answered from there with ``storedindex.search_index``.
    """
    folder = index_dir or session.new_work_dir(spark, "search-index")
    loaded = session.materialize(loading.upsert_review_documents(spark, tables_dir), "loaded-documents")
    storedindex.write_index(loaded, folder)
    hits = storedindex.search_index(spark, folder, inputs.requests(spark, tables_dir, "search"))
    return storedindex.with_display_fields(spark, folder, hits)


def significant_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most over-represented terms of the low and high rating buckets."""
    docs = inputs.search_docs(spark, tables_dir)
    return significance.bucket_terms(significance.analysed(docs, facets.rating_bucket().alias("bucket")))


def cohort_significant_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most over-represented terms of each text cohort."""
    cohorts = inputs.requests(spark, tables_dir, "cohort").select(F.col("name").alias("cohort"), "query_text")
    docs = significance.analysed(inputs.search_docs(spark, tables_dir))
    return significance.query_terms(docs, textindex.analyse_queries(cohorts, ["cohort"]), "cohort")


def brand_significant_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 terms that set each brand's documents apart from all others, repeated passages ignored."""
    docs = inputs.search_docs(spark, tables_dir)
    top = significance.bucket_terms(significance.analysed(docs, F.col("brand_name").alias("bucket")))
    return top.withColumnRenamed("bucket", "brand_name")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-token passages found in at least two documents."""
    return textindex.repeated_passages(inputs.search_docs(spark, tables_dir))


REPEATED_PASSAGES_SQL = with_ctes(
    *DOCS_CTES,
    body=f"""
SELECT passage, count(DISTINCT review_id) AS doc_count, min(review_id) AS first_review_id
FROM (
  SELECT review_id, array_to_string(toks[i:i + 5], ' ') AS passage
  FROM (SELECT review_id, {tokens_of('review_text')} AS toks FROM review_docs),
    range(1, len(toks) - 4) AS t(i)
  WHERE len(toks) >= 6
)
GROUP BY passage HAVING count(DISTINCT review_id) >= 2""",
)


def copied_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied and promotional reviews as groups that shared six-token passages tie together."""
    return groups.copied_groups(inputs.search_docs(spark, tables_dir))
