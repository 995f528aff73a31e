"""Jobs producing the recommendation-rate report matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.operators import matrix, rankings
from lumireview.plans import inputs
from lumireview.plans.duckdb_sql import CLEANED_REVIEWS_CTE, PRODUCTS_CTE, WS, with_ctes

PROFILE_CTE = """
profile AS (
  SELECT r.skin_type, p.secondary_category, avg(r.is_recommended) AS recommendation_rate
  FROM cleaned_reviews r JOIN product_info p ON r.product_id = p.product_id
  GROUP BY r.skin_type, p.secondary_category HAVING count(*) >= 100
)"""


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.profile_category_stats(
        inputs.review_rows(spark, tables_dir), inputs.products(spark, tables_dir)
    )


def recommendation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category by skin type grid of recommendation rates, in long form."""
    return matrix.recommendation_matrix(_profile(spark, tables_dir))


RECOMMENDATION_MATRIX_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    PRODUCTS_CTE,
    PROFILE_CTE,
    body="""
SELECT c.category, s.skin_type, p.recommendation_rate
FROM (SELECT DISTINCT secondary_category AS category FROM profile WHERE secondary_category IS NOT NULL) c
CROSS JOIN (SELECT DISTINCT skin_type FROM profile) s
LEFT JOIN profile p ON p.secondary_category = c.category AND p.skin_type = s.skin_type""",
)


def recommendation_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart-ready heatmap cells: relabelled, covered, ordered, scaled and labelled."""
    stats = _profile(spark, tables_dir).where(F.col("secondary_category").isNotNull())
    grid = matrix.recommendation_matrix(stats).withColumnRenamed("recommendation_rate", "rate")
    return matrix.heatmap_cells(grid)


_ORDER = "['Cleansers', 'Eye Care', 'Lip Balms', 'Masks', 'Mini Size', 'Moisturizers', 'Treatments', 'Gift Sets']"
_RELABEL = (
    "CASE {c} WHEN 'Lip Balms & Treatments' THEN 'Lip Balms' "
    "WHEN 'Value & Gift Sets' THEN 'Gift Sets' ELSE {c} END"
)

RECOMMENDATION_HEATMAP_SQL = with_ctes(
    CLEANED_REVIEWS_CTE,
    PRODUCTS_CTE,
    PROFILE_CTE,
    f"""
grid AS (
  SELECT {_RELABEL.format(c='c.category')} AS category, s.skin_type, p.recommendation_rate AS rate
  FROM (SELECT DISTINCT secondary_category AS category FROM profile WHERE secondary_category IS NOT NULL) c
  CROSS JOIN (SELECT DISTINCT skin_type FROM profile WHERE secondary_category IS NOT NULL) s
  LEFT JOIN profile p ON p.secondary_category = c.category AND p.skin_type = s.skin_type
),
kept AS (
  SELECT * FROM grid WHERE category IN
    (SELECT category FROM grid GROUP BY category HAVING count(rate) >= 4)
),
bounds AS (SELECT min(rate) AS lo, max(rate) AS hi FROM kept)
""",
    body=f"""
SELECT category, skin_type, rate,
  CASE WHEN hi <> lo THEN (rate - lo) / (hi - lo) END AS scaled,
  coalesce(printf('%.1f', round(rate * 100, 1)) || '%', 'N/A') AS label,
  CAST(nullif(list_position({_ORDER}, category), 0) AS INTEGER) AS category_rank
FROM kept, bounds""",
)


def tidy_pivot_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet pivot rows as tidy (category, skin_type, rate, category_rank) cells."""
    return matrix.tidy_pivot_sheet(inputs.read_table(spark, tables_dir, "pivot_sheet"))


TIDY_PIVOT_SHEET_SQL = f"""
WITH header AS (
  SELECT min(sheet_row) AS header_row FROM pivot_sheet WHERE cells[1] = 'Row Labels'
),
columns AS (
  SELECT i, cells[i] AS skin_type FROM pivot_sheet, header, range(2, len(cells) + 1) AS t(i)
  WHERE sheet_row = header_row AND cells[i] IS NOT NULL
),
data AS (
  SELECT sheet_row, {_RELABEL.format(c='cells[1]')} AS category, c.skin_type,
    regexp_replace(translate(cells[c.i], chr(9) || chr(13) || chr(10), '   '), '^{WS}+|{WS}+$', '', 'g') AS v
  FROM pivot_sheet, header, columns c
  WHERE sheet_row > header_row AND cells[1] IS NOT NULL
),
rates AS (
  SELECT sheet_row, category, skin_type,
    CASE WHEN regexp_matches(v, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS rate
  FROM data
)
SELECT category, skin_type, rate,
  CAST(nullif(list_position({_ORDER}, category), 0) AS INTEGER) AS category_rank
FROM rates WHERE sheet_row IN (SELECT sheet_row FROM rates GROUP BY sheet_row HAVING count(rate) >= 4)"""
