"""Jobs computing table statistics, quality profiles and rankings of the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumireview import session
from lumireview.operators import ingredients, profiling, rankings
from lumireview.operators.effects import ingredient_effects
from lumireview.operators.shifts import rating_shifts
from lumireview.operators.summaries import SUMMARY, product_summaries, products_so_far
from lumireview.plans import inputs
from lumireview.plans.duckdb_sql import (
    CLEANED_REVIEWS_CTE,
    PRODUCTS_CTE,
    with_ctes,
)
from lumireview.sources.versions import publish, published, read_published

REVIEWS_AND_PRODUCTS = (CLEANED_REVIEWS_CTE, PRODUCTS_CTE)
JOINED_CTE = """
joined AS (
  SELECT r.*, p.product_name, p.brand_name, p.primary_category, p.secondary_category
  FROM cleaned_reviews r JOIN product_info p ON r.product_id = p.product_id
)"""


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the cleaned tables."""
    return profiling.dataset_profile(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


def exact_duplicate_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows repeating another row in every column but review_id."""
    return profiling.exact_duplicate_review_rows(inputs.review_rows(spark, tables_dir))


EXACT_DUPLICATE_REVIEW_ROWS_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    body="""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS exact_duplicate_review_rows FROM (
  SELECT count(*) AS n FROM cleaned_reviews
  GROUP BY rating, is_recommended, helpfulness, total_feedback_count, total_neg_feedback_count,
    total_pos_feedback_count, submission_time, review_text, review_title, skin_tone, eye_color,
    skin_type, hair_color, product_id
)""",
)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per rating value, NULL included."""
    return profiling.rating_distribution(inputs.review_rows(spark, tables_dir))


RATING_DISTRIBUTION_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    body="SELECT rating, count(*) AS review_count FROM cleaned_reviews GROUP BY rating "
    "ORDER BY rating NULLS FIRST",
)


def rating_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive rating, recommendation and feedback statistics."""
    return profiling.rating_statistics(inputs.review_rows(spark, tables_dir))


RATING_STATISTICS_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    body="""
SELECT count(*) AS review_count, avg(rating) AS mean_rating,
  CAST(quantile_disc(rating, 0.5) AS DOUBLE) AS median_rating,
  stddev_pop(rating) AS rating_stddev, var_pop(rating) AS rating_variance,
  avg(is_recommended) AS recommendation_rate, avg(total_feedback_count) AS mean_feedback_count
FROM cleaned_reviews""",
)


def rating_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star counts and recommendation-rating contradictions."""
    return profiling.rating_noise(inputs.review_rows(spark, tables_dir))


def missingness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value counts for seven review fields."""
    return profiling.missingness(inputs.review_rows(spark, tables_dir))


def skin_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per skin type, largest first."""
    return profiling.skin_type_distribution(inputs.review_rows(spark, tables_dir))


SKIN_TYPE_DISTRIBUTION_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    body="SELECT skin_type, count(*) AS review_count FROM cleaned_reviews GROUP BY skin_type "
    "ORDER BY review_count DESC, skin_type",
)


def profile_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per skin type and secondary category with at least 100 reviews."""
    return rankings.profile_category_stats(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


def _profile_sql(group: str, min_reviews: int = 100) -> str:
    return with_ctes(
        *REVIEWS_AND_PRODUCTS,
        JOINED_CTE,
        body=f"""
SELECT {group}, count(*) AS review_count, avg(rating) AS mean_rating,
  avg(is_recommended) AS recommendation_rate,
  CAST(sum(total_pos_feedback_count) AS DOUBLE) / NULLIF(sum(total_feedback_count), 0) AS positive_feedback_ratio
FROM joined GROUP BY {group} HAVING count(*) >= {min_reviews}""",
    )


PROFILE_CATEGORY_STATS_SQL = _profile_sql("skin_type, secondary_category")


def brand_profile_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per brand and skin type with at least 100 reviews."""
    return rankings.brand_profile_stats(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


BRAND_PROFILE_STATS_SQL = _profile_sql("brand_name, skin_type")


def top_products_by_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 products with the best reliability score among those with 50+ reviews."""
    return rankings.top_products(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


TOP_PRODUCTS_BY_RELIABILITY_SQL = with_ctes(
    *REVIEWS_AND_PRODUCTS,
    JOINED_CTE,
    body="""
SELECT product_id, product_name, brand_name, secondary_category, count(*) AS review_count,
  avg(rating) AS mean_rating, avg(is_recommended) AS recommendation_rate,
  avg(rating) * log10(count(*) + 1) AS reliability_score
FROM joined GROUP BY product_id, product_name, brand_name, secondary_category
HAVING count(*) >= 50
ORDER BY round(reliability_score, 9) DESC NULLS LAST, product_id NULLS FIRST,
  product_name NULLS FIRST, brand_name NULLS FIRST, secondary_category NULLS FIRST
LIMIT 25""",
)


def category_rating_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating statistics per secondary category of joined reviews."""
    return rankings.category_rating_statistics(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


CATEGORY_RATING_STATISTICS_SQL = with_ctes(
    *REVIEWS_AND_PRODUCTS,
    JOINED_CTE,
    body="""
SELECT secondary_category, count(*) AS review_count, avg(rating) AS mean_rating,
  CAST(quantile_disc(rating, 0.5) AS DOUBLE) AS median_rating,
  stddev_pop(rating) AS rating_stddev, var_pop(rating) AS rating_variance,
  avg(is_recommended) AS recommendation_rate, avg(total_feedback_count) AS mean_feedback_count
FROM joined GROUP BY secondary_category""",
)


def orphan_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose product is missing from the catalogue, per product id."""
    return profiling.orphan_review_report(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


ORPHAN_REVIEW_REPORT_SQL = with_ctes(
    *REVIEWS_AND_PRODUCTS,
    body="""
SELECT product_id, count(*) AS review_count FROM cleaned_reviews r
WHERE NOT EXISTS (SELECT 1 FROM product_info p WHERE p.product_id = r.product_id)
GROUP BY product_id""",
)


def duplicate_catalogue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids listed more than once in the cleaned catalogue."""
    return profiling.duplicate_catalogue_keys(inputs.products(spark, tables_dir))


DUPLICATE_CATALOGUE_KEYS_SQL = with_ctes(
    PRODUCTS_CTE,
    body="""
SELECT product_id, count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM product_info q WHERE q.product_id = p.product_id)) AS distinct_rows
FROM product_info p GROUP BY product_id HAVING count(*) > 1""",
)


def product_rating_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review rating against catalogue rating per product."""
    return profiling.product_rating_consistency(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


PRODUCT_RATING_CONSISTENCY_SQL = with_ctes(
    *REVIEWS_AND_PRODUCTS,
    body="""
SELECT r.product_id, r.review_count, r.mean_review_rating, c.catalogue_rating,
  r.mean_review_rating - c.catalogue_rating AS rating_gap
FROM (SELECT product_id, count(*) AS review_count, avg(rating) AS mean_review_rating
      FROM cleaned_reviews GROUP BY product_id) r
JOIN (SELECT product_id, avg(product_rating) AS catalogue_rating FROM product_info GROUP BY product_id) c
  ON r.product_id = c.product_id""",
)


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed product: volume, rating, recommendation, feedback, dates and reliability."""
    return profiling.product_review_summary(inputs.review_rows(spark, tables_dir))


PRODUCT_REVIEW_SUMMARY_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    body="""
SELECT product_id, count(*) AS review_count, avg(rating) AS mean_rating,
  avg(is_recommended) AS recommendation_rate,
  CAST(sum(total_pos_feedback_count) AS DOUBLE) / NULLIF(sum(total_feedback_count), 0) AS positive_feedback_ratio,
  min(submission_time) AS first_review_date, max(submission_time) AS last_review_date,
  avg(rating) * log10(count(*) + 1) AS reliability_score
FROM cleaned_reviews GROUP BY product_id""",
)


def approx_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewed products per skin type and overall."""
    return profiling.approx_reviewed_products(inputs.review_rows(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of rating and feedback count per secondary category of joined reviews."""
    return profiling.value_quantiles(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


def top_ingredients_by_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 ingredients found in the most distinct skincare products."""
    return ingredients.top_ingredients(inputs.terms(spark, tables_dir))


def ingredient_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review outcomes for the 30 skincare ingredients with most review mentions."""
    return ingredients.ingredient_review_stats(
        inputs.terms(spark, tables_dir), inputs.review_rows(spark, tables_dir)
    )


def ingredient_rating_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each skincare ingredient by itself raises or lowers ratings, in stars."""
    return ingredient_effects(inputs.review_rows(spark, tables_dir), inputs.terms(spark, tables_dir))


def ingredient_skin_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per ingredient and skin type with at least 100 review mentions."""
    return ingredients.ingredient_skin_type_stats(
        inputs.terms(spark, tables_dir), inputs.review_rows(spark, tables_dir)
    )




def reviewed_products_so_far(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct reviewed products of each file, and of all files up to it, from stored summaries.

    The summaries of these tables are added to ``store_dir`` (by default a new folder under the shared
    one); files that were summarised there before count as well, without being read again.
    """
    store = store_dir or session.new_work_dir(spark, "product-summaries")
    last, _ = published(spark, store)
    summaries = product_summaries(inputs.raw_reviews(spark, tables_dir))
    publish({"files": summaries}, store, 0 if last is None else last + 1)
    return products_so_far(read_published(spark, store, "files", SUMMARY))


def product_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each product's ratings changed most, as after a new formula."""
    return rating_shifts(inputs.review_rows(spark, tables_dir))
