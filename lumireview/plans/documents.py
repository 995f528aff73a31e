"""Jobs over review documents: the export join and the facets of the searchable store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumireview.operators import documents, facets, textindex
from lumireview.plans import inputs
from lumireview.plans.duckdb_sql import (
    CLEANED_REVIEWS_CTE,
    PRODUCTS_CTE,
    REVIEW_DOCS_CTE,
    TOKEN_LITERAL,
    with_ctes,
)

DOCS = (CLEANED_REVIEWS_CTE, PRODUCTS_CTE, REVIEW_DOCS_CTE)


def export_review_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (review, catalogue row) pair as a 21-field document, for the delimited export."""
    return documents.review_documents(
        inputs.reviews(spark, tables_dir), inputs.products(spark, tables_dir)
    )


EXPORT_REVIEW_DOCUMENTS_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    PRODUCTS_CTE,
    body="""
SELECT r.review_id, r.product_id, p.product_name, p.brand_name, p.primary_category,
  p.secondary_category, p.tertiary_category, p.price_usd, r.rating, r.is_recommended,
  r.helpfulness, r.total_feedback_count, r.total_neg_feedback_count, r.total_pos_feedback_count,
  r.submission_time, r.review_text, r.review_title, r.skin_tone, r.eye_color, r.skin_type,
  r.hair_color
FROM cleaned_reviews r JOIN product_info p ON r.product_id = p.product_id""",
)


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of review documents in the searchable store."""
    return facets.document_count(inputs.search_doc_rows(spark, tables_dir))


DOCUMENT_COUNT_SQL = with_ctes(*DOCS, body="SELECT count(*) AS document_count FROM review_docs")


def rating_field_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, min, max, avg and sum of document ratings."""
    return facets.field_stats(inputs.search_doc_rows(spark, tables_dir), "rating")


RATING_FIELD_STATS_SQL = with_ctes(
    *DOCS,
    body="SELECT count(rating) AS count, min(rating) AS min, max(rating) AS max, "
    "avg(rating) AS avg, CAST(coalesce(sum(rating), 0) AS BIGINT) AS sum FROM review_docs",
)


def rating_terms_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document counts for the five lowest rating values."""
    return facets.lowest_keys_facet(inputs.search_doc_rows(spark, tables_dir), "rating", 5)


RATING_TERMS_FACET_SQL = with_ctes(
    *DOCS,
    body="SELECT rating, count(*) AS doc_count FROM review_docs WHERE rating IS NOT NULL "
    "GROUP BY rating ORDER BY rating LIMIT 5",
)


def category_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, ratings and recommendations by category and month, with a twelve-month average."""
    return facets.monthly_trend(inputs.search_doc_rows(spark, tables_dir))


def top_brands_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 brands with the most documents and their average rating."""
    return facets.top_brands(inputs.search_doc_rows(spark, tables_dir))


TOP_BRANDS_FACET_SQL = with_ctes(
    *DOCS,
    body="SELECT brand_name, count(*) AS doc_count, avg(rating) AS average_rating FROM review_docs "
    "WHERE brand_name IS NOT NULL GROUP BY brand_name ORDER BY doc_count DESC, brand_name LIMIT 15",
)


def skin_type_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest skin types with average rating and recommendation rate."""
    return facets.skin_type_facet(inputs.search_doc_rows(spark, tables_dir))


SKIN_TYPE_FACET_SQL = with_ctes(
    *DOCS,
    body="SELECT skin_type, count(*) AS doc_count, avg(rating) AS average_rating, "
    "avg(is_recommended) AS recommendation_rate FROM review_docs WHERE skin_type IS NOT NULL "
    "GROUP BY skin_type ORDER BY doc_count DESC, skin_type LIMIT 10",
)


def rating_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in the low (<= 2) and high (>= 5) rating buckets."""
    return facets.rating_bucket_counts(inputs.search_doc_rows(spark, tables_dir))


RATING_BUCKET_COUNTS_SQL = with_ctes(
    *DOCS,
    body="""
SELECT 'low_rating_reviews' AS bucket, count(*) FILTER (WHERE rating <= 2) AS doc_count FROM review_docs
UNION ALL
SELECT 'high_rating_reviews', count(*) FILTER (WHERE rating >= 5) FROM review_docs""",
)


def rating_distribution_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating counts of documented cleaned reviews against document rating counts."""
    reviews = inputs.reviews(spark, tables_dir)
    docs = documents.search_documents(reviews, inputs.products(spark, tables_dir))
    return facets.rating_distribution_reconciliation(reviews, docs)


RATING_DISTRIBUTION_RECONCILIATION_SQL = with_ctes(
    *DOCS,
    body="""
SELECT coalesce(t.rating, d.rating) AS rating, coalesce(t.n, 0) AS table_count,
  coalesce(d.n, 0) AS document_count, coalesce(t.n, 0) = coalesce(d.n, 0) AS matches
FROM (SELECT rating, count(*) AS n FROM cleaned_reviews
      WHERE review_id IN (SELECT review_id FROM review_docs) AND rating IS NOT NULL GROUP BY rating) t
FULL JOIN (SELECT rating, count(*) AS n FROM review_docs WHERE rating IS NOT NULL GROUP BY rating) d
  ON t.rating = d.rating""",
)


def range_filtered_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with rating between 1 and 2 inclusive."""
    return facets.range_filter(inputs.search_docs(spark, tables_dir), 1, 2, None)


RANGE_FILTERED_REVIEWS_SQL = with_ctes(
    *DOCS,
    body="SELECT review_id, rating, helpfulness FROM review_docs WHERE rating >= 1 AND rating <= 2",
)


def product_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-name tokens and exact keyword per document."""
    return textindex.name_fields(inputs.search_docs(spark, tables_dir))


PRODUCT_NAME_FIELDS_SQL = with_ctes(
    *DOCS,
    body=f"""
SELECT review_id,
  coalesce(regexp_extract_all(lower(product_name), {TOKEN_LITERAL}), []) AS name_tokens,
  CASE WHEN length(product_name) <= 256 THEN product_name END AS name_keyword
FROM review_docs""",
)
