"""Staging and cleaning of raw review and catalogue records.

Raw records hold every field as text. Staging makes each cell load-safe for tab-separated text;
cleaning types the fields, drops records without a product id and numbers reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.functions.cells import lenient_double, lenient_int, sanitize

# Staging layout of a review record: lineage, the two index columns, then the CSV fields.
REVIEW_STAGING_COLUMNS = (
    "source_file", "source_row_number", "loaded_index", "unnamed_index", "rating",
    "is_recommended", "helpfulness", "total_feedback_count", "total_neg_feedback_count",
    "total_pos_feedback_count", "submission_time", "review_text", "review_title", "skin_tone",
    "eye_color", "skin_type", "hair_color", "product_id", "product_name", "brand_name",
    "price_usd",
)

# The 27 catalogue columns in file order.
CATALOGUE_COLUMNS = (
    "product_id", "product_name", "brand_id", "brand_name", "loves_count", "rating", "reviews",
    "size", "variation_type", "variation_value", "variation_desc", "ingredients", "price_usd",
    "value_price_usd", "sale_price_usd", "limited_edition", "new", "online_only",
    "out_of_stock", "store_exclusive", "highlights", "primary_category", "secondary_category",
    "tertiary_category", "child_count", "child_max_price", "child_min_price",
)

# The 14 cleaned review measures and attributes, in table order (review_id precedes them).
REVIEW_COLUMNS = (
    "rating", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_text",
    "review_title", "skin_tone", "eye_color", "skin_type", "hair_color", "product_id",
)

PRODUCT_COLUMNS = (
    "product_id", "product_name", "brand_id", "brand_name", "loves_count", "product_rating",
    "product_review_count", "ingredients", "price_usd", "limited_edition", "new_flag",
    "online_only", "out_of_stock", "store_exclusive", "highlights", "primary_category",
    "secondary_category", "tertiary_category",
)

INGREDIENT_TERM_COLUMNS = (
    "product_id", "brand_name", "product_name", "primary_category", "secondary_category",
    "ingredient",
)


def _cell(raw: DataFrame, name: str):
    """A raw column, or NULL when the input lacks it (a file without that header)."""
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def stage_review_records(raw: DataFrame) -> DataFrame:
    """Load-safe staging rows: the 21 review fields as text, sanitised, NULL written as ''."""
    cols = []
    for name in REVIEW_STAGING_COLUMNS:
        cell = _cell(raw, name).cast("string")
        cols.append(F.coalesce(sanitize(cell), F.lit("")).alias(name))
    return raw.select(*cols)


def stage_catalogue_records(raw: DataFrame) -> DataFrame:
    """Load-safe staging rows: the 27 catalogue columns as text, sanitised, NULL written as ''."""
    return raw.select(
        *[F.coalesce(sanitize(_cell(raw, n)), F.lit("")).alias(n) for n in CATALOGUE_COLUMNS]
    )


def blank_cells(raw: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Sanitise the named cells and turn empty results into NULL.

    Sanitising and parsing are separate projections so that each regular expression runs once
    per cell and the generated code of each stage stays small.
    """
    sanitized = raw.select(*keep, *[sanitize(_cell(raw, n)).alias(n) for n in names])
    return sanitized.select(*keep, *[F.nullif(F.col(n), F.lit("")).alias(n) for n in names])


REVIEW_SOURCE_FIELDS = (
    "rating", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_text",
    "review_title", "skin_tone", "eye_color", "skin_type", "hair_color", "product_id",
)


def cleaned_review_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed review rows with their file lineage, before numbering.

    Records whose product id is blank after sanitising are dropped; repeats are kept. Columns
    named in ``keep`` are passed through unchanged.
    """
    lineage = ("source_file", "source_row_number") + tuple(keep)
    cells = blank_cells(raw, REVIEW_SOURCE_FIELDS, keep=lineage)
    kept = cells.where(F.col("product_id").isNotNull())
    return kept.select(
        *lineage,
        lenient_int("rating").alias("rating"),
        lenient_int("is_recommended").alias("is_recommended"),
        lenient_double("helpfulness").alias("helpfulness"),
        lenient_int("total_feedback_count").alias("total_feedback_count"),
        lenient_int("total_neg_feedback_count").alias("total_neg_feedback_count"),
        lenient_int("total_pos_feedback_count").alias("total_pos_feedback_count"),
        "submission_time",
        "review_text",
        "review_title",
        "skin_tone",
        "eye_color",
        F.coalesce(F.lower("skin_type"), F.lit("unknown")).alias("skin_type"),
        "hair_color",
        "product_id",
    )


def assign_review_id(
    rows: DataFrame,
    file_col: str = "source_file",
    row_col: str = "source_row_number",
    block_rows: int = 4096,
) -> DataFrame:
    """Number rows 1..n without gaps, ordered by file name (binary) then record number.

    A single global ``row_number()`` would pull every row into one task. Instead each file is
    cut into blocks of ``block_rows`` record numbers and rows are numbered inside their block.
    A block's offset is the rows of all earlier files (a running total over one row per file)
    plus the rows of earlier blocks of its own file (a running total per file over one row per
    block). Only these small count tables are ever ordered.
    """
    keyed = rows.withColumn("_block", F.floor(F.col(row_col) / F.lit(block_rows)))
    counts = keyed.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.unboundedPreceding, -1
    file_totals = counts.groupBy(file_col).agg(F.sum("_rows").alias("_file_rows"))
    file_offsets = file_totals.select(
        file_col,
        F.coalesce(
            F.sum("_file_rows").over(Window.orderBy(file_col).rowsBetween(*earlier)), F.lit(0)
        ).alias("_file_offset"),
    )
    block_offsets = counts.select(
        file_col,
        "_block",
        F.coalesce(
            F.sum("_rows").over(Window.partitionBy(file_col).orderBy("_block").rowsBetween(*earlier)),
            F.lit(0),
        ).alias("_block_offset"),
    )
    offsets = block_offsets.join(file_offsets, file_col).select(
        file_col, "_block", (F.col("_file_offset") + F.col("_block_offset")).alias("_offset")
    )
    in_block = Window.partitionBy(file_col, "_block").orderBy(row_col)
    numbered = keyed.withColumn("_rn", F.row_number().over(in_block))
    return (
        numbered.join(offsets, [file_col, "_block"])
        .withColumn("review_id", (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_block", "_rn", "_offset")
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The cleaned review table: review_id then the 14 typed columns."""
    return assign_review_id(cleaned_review_rows(raw)).select("review_id", *REVIEW_COLUMNS)


CATALOGUE_SOURCE_FIELDS = (
    "product_id", "product_name", "brand_id", "brand_name", "loves_count", "rating", "reviews",
    "ingredients", "price_usd", "limited_edition", "new", "online_only", "out_of_stock",
    "store_exclusive", "highlights", "primary_category", "secondary_category",
    "tertiary_category",
)


def clean_products(raw: DataFrame) -> DataFrame:
    """The 18-column product table; rows without a product id are dropped, repeats kept."""
    cells = blank_cells(raw, CATALOGUE_SOURCE_FIELDS)
    kept = cells.where(F.col("product_id").isNotNull())
    return kept.select(
        "product_id",
        "product_name",
        lenient_int("brand_id").alias("brand_id"),
        "brand_name",
        lenient_int("loves_count").alias("loves_count"),
        lenient_double("rating").alias("product_rating"),
        lenient_int("reviews").alias("product_review_count"),
        "ingredients",
        lenient_double("price_usd").alias("price_usd"),
        lenient_int("limited_edition").alias("limited_edition"),
        lenient_int("new").alias("new_flag"),
        lenient_int("online_only").alias("online_only"),
        lenient_int("out_of_stock").alias("out_of_stock"),
        lenient_int("store_exclusive").alias("store_exclusive"),
        "highlights",
        "primary_category",
        "secondary_category",
        "tertiary_category",
    )


def in_category(products: DataFrame, category: str = "Skincare") -> DataFrame:
    """Products whose primary category equals ``category`` exactly (case-sensitive)."""
    return products.where(F.col("primary_category") == F.lit(category))


def ingredient_terms(
    products: DataFrame,
    category: str = "Skincare",
    strip_chars: str = "[]'\"",
) -> DataFrame:
    """One row per ingredient mention of the category's products, lower-cased.

    Lists are split at every comma, ``strip_chars`` are removed, spaces trimmed, empty terms
    dropped. Repeated terms and repeated catalogue rows give repeated rows.
    """
    strip_class = "[" + "".join("\\" + ch for ch in strip_chars) + "]"
    pieces = in_category(products, category).where(F.col("ingredients").isNotNull()).select(
        "product_id", "brand_name", "product_name", "primary_category", "secondary_category",
        F.explode(F.split("ingredients", ",")).alias("_piece"),
    )
    terms = pieces.withColumn(
        "ingredient", F.lower(F.trim(F.regexp_replace("_piece", strip_class, "")))
    ).drop("_piece")
    return terms.where(F.col("ingredient") != "").select(*INGREDIENT_TERM_COLUMNS)
