"""Table statistics and data-quality profiles of the cleaned review and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.operators.cleaning import REVIEW_COLUMNS, in_category
from lumireview.operators.common import combine_single_rows, ratio, sum_if

MISSINGNESS_FIELDS = (
    "helpfulness", "review_title", "hair_color", "eye_color", "is_recommended", "skin_tone",
    "skin_type",
)


def dataset_profile(reviews: DataFrame, products: DataFrame, category: str = "Skincare") -> DataFrame:
    """One-row profile: review, product and brand counts, category coverage and date range."""
    review_side = reviews.agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("product_id").alias("reviewed_products"),
        F.min("submission_time").alias("first_review_date"),
        F.max("submission_time").alias("last_review_date"),
    )
    in_cat = F.col("primary_category") == F.lit(category)
    product_side = products.agg(
        F.count(F.lit(1)).alias("catalogue_product_rows"),
        F.count(F.when(in_cat, F.lit(1))).alias("catalogue_skincare_product_rows"),
        F.count_distinct("brand_name").alias("brand_count"),
        sum_if(in_cat & (F.col("ingredients").isNull() | (F.col("ingredients") == ""))).alias(
            "skincare_products_missing_ingredients"
        ),
        sum_if(in_cat).alias("skincare_products"),
    )
    category_ids = in_category(products, category).select("product_id")
    covered = reviews.join(category_ids, "product_id", "left_semi").agg(
        F.count_distinct("product_id").alias("reviewed_skincare_products")
    )
    return combine_single_rows(review_side, product_side, covered).select(
        "review_rows", "reviewed_products", "catalogue_product_rows",
        "catalogue_skincare_product_rows", "reviewed_skincare_products", "brand_count",
        "first_review_date", "last_review_date", "skincare_products_missing_ingredients",
        "skincare_products",
    )


def row_fingerprint(cols: list[str]):
    """A 256-bit digest of a row's values (NULL kept distinct from any value).

    Grouping on the digest instead of the full text moves 32 bytes per row through the
    shuffle instead of the whole review.
    """
    packed = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.sha2(packed, 256)


def exact_duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows repeating another row in all 14 columns but review_id: sum of (group size - 1)."""
    groups = reviews.groupBy(row_fingerprint(list(REVIEW_COLUMNS)).alias("_fp")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(
            "exact_duplicate_review_rows"
        )
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per rating value, NULL as its own group, ascending with NULL first."""
    return (
        reviews.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.col("rating").asc_nulls_first())
    )


def rating_measures(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregated review measures per (keys, rating), NULL rating included.

    Summing these partial rows after a join is the same as aggregating the joined reviews, but
    the join then moves one row per key instead of one per review.
    """
    return reviews.groupBy(*keys, "rating").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_recommended").alias("_rec_sum"),
        F.count("is_recommended").alias("_rec_n"),
        F.sum("total_feedback_count").alias("_fb_sum"),
        F.count("total_feedback_count").alias("_fb_n"),
    )


def rating_profile(measures: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rating statistics per group from ``rating_measures`` rows.

    review_count counts all rows; mean, lower median, population deviation and variance are
    over non-NULL ratings, worked out on the small per-group rating histogram.
    """
    per_value = measures.groupBy(*group_cols, "rating").agg(
        F.sum("_n").alias("_n"), F.sum("_rec_sum").alias("_rec_sum"),
        F.sum("_rec_n").alias("_rec_n"), F.sum("_fb_sum").alias("_fb_sum"),
        F.sum("_fb_n").alias("_fb_n"),
    )
    whole = Window.partitionBy(*group_cols)
    running = whole.orderBy(F.col("rating").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = F.when(F.col("rating").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    staged = (
        per_value.withColumn("_c", counted)
        .withColumn("_cnt", F.sum("_c").over(whole))
        .withColumn("_mean", ratio(F.sum(F.col("_c") * F.col("rating")).over(whole), F.col("_cnt")))
        .withColumn("_cum", F.sum("_c").over(running))
    )
    variance = ratio(
        F.sum(F.col("_c") * F.pow(F.col("rating") - F.col("_mean"), 2)), F.max("_cnt")
    )
    return staged.groupBy(*group_cols).agg(
        F.sum("_n").cast("bigint").alias("review_count"),
        F.max("_mean").alias("mean_rating"),
        F.min(
            F.when(F.col("rating").isNotNull() & (F.col("_cum") * 2 >= F.col("_cnt")), F.col("rating"))
        ).cast("double").alias("median_rating"),
        F.sqrt(variance).alias("rating_stddev"),
        variance.alias("rating_variance"),
        ratio(F.sum("_rec_sum"), F.sum("_rec_n")).alias("recommendation_rate"),
        ratio(F.sum("_fb_sum"), F.sum("_fb_n")).alias("mean_feedback_count"),
    )


def rating_statistics(reviews: DataFrame) -> DataFrame:
    """One row of descriptive rating, recommendation and feedback statistics."""
    stats = rating_profile(rating_measures(reviews, []), [])
    # Over no rows the global aggregate still yields one row; its count is then 0.
    return stats.withColumn("review_count", F.coalesce("review_count", F.lit(0).cast("bigint")))


def rating_noise(reviews: DataFrame, high: int = 4, low: int = 2) -> DataFrame:
    """Star counts and reviews whose recommendation flag contradicts their rating."""
    r, rec = F.col("rating"), F.col("is_recommended")
    return reviews.agg(
        F.count(F.lit(1)).alias("review_count"),
        sum_if(r == 5).alias("five_star_reviews"),
        sum_if(r >= high).alias("four_or_five_star_reviews"),
        sum_if(r <= low).alias("one_or_two_star_reviews"),
        sum_if((rec == 0) & (r >= high)).alias("high_rating_not_recommended_rows"),
        sum_if((rec == 1) & (r <= low)).alias("low_rating_recommended_rows"),
    )


def missingness(reviews: DataFrame) -> DataFrame:
    """Missing-value counts for seven fields, in one scan, as (field_name, missing_count, total_rows)."""

    def missing(name: str):
        c = F.col(name)
        if name in ("helpfulness", "is_recommended"):
            return c.isNull()
        if name == "skin_type":
            return c.isNull() | (c == "") | (c == "unknown")
        return c.isNull() | (c == "")

    wide = reviews.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[sum_if(missing(n)).alias(n) for n in MISSINGNESS_FIELDS],
    )
    return wide.unpivot(
        "total_rows", list(MISSINGNESS_FIELDS), "field_name", "missing_count"
    ).select("field_name", "missing_count", "total_rows")


def skin_type_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per skin type, largest first."""
    return (
        reviews.groupBy("skin_type")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.desc("review_count"), F.asc("skin_type"))
    )


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose product id matches no catalogue row (the quarantine table)."""
    return reviews.join(products.select("product_id"), "product_id", "left_anti")


def orphan_review_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan reviews counted per product id."""
    return orphan_reviews(reviews, products).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count")
    )


def duplicate_catalogue_keys(products: DataFrame) -> DataFrame:
    """Product ids with more than one catalogue row, with their number of distinct rows."""
    distinct_rows = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("product_id")
        .agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
    )


def product_rating_consistency(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each reviewed catalogue product's mean review rating against its catalogue rating."""
    review_side = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("mean_review_rating")
    )
    catalogue_side = products.groupBy("product_id").agg(
        F.avg("product_rating").alias("catalogue_rating")
    )
    return review_side.join(catalogue_side, "product_id").select(
        "product_id", "review_count", "mean_review_rating", "catalogue_rating",
        (F.col("mean_review_rating") - F.col("catalogue_rating")).alias("rating_gap"),
    )


def reliability_score(mean_rating, review_count):
    """Mean rating weighted by the log of review volume."""
    return mean_rating * F.log10(review_count + F.lit(1))


def product_review_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: volume, rating, recommendation, feedback, dates and reliability."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("mean_rating"),
        F.avg("is_recommended").alias("recommendation_rate"),
        ratio(F.sum("total_pos_feedback_count"), F.sum("total_feedback_count")).alias(
            "positive_feedback_ratio"
        ),
        F.min("submission_time").alias("first_review_date"),
        F.max("submission_time").alias("last_review_date"),
    ).withColumn(
        "reliability_score", reliability_score(F.col("mean_rating"), F.col("review_count"))
    )


def approx_reviewed_products(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reviewed products per skin type, plus an overall row.

    The overall row has skin_type NULL (cleaned reviews never have a NULL skin type).
    """
    return (
        reviews.rollup("skin_type")
        .agg(F.approx_count_distinct("product_id", rsd).alias("approx_products"))
        .select("skin_type", "approx_products")
    )


def value_quantiles(
    reviews: DataFrame,
    products: DataFrame,
    group_col: str = "secondary_category",
    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
) -> DataFrame:
    """Quantiles of rating and total_feedback_count per catalogue group of joined reviews.

    Each quantile q is the smallest value v with at least q x n of the group's non-NULL values
    at most v. Reviews are first counted per (product, value), so the join and the windows work
    on histograms rather than on individual reviews.
    """
    measures = {"rating": "rating", "feedback": "total_feedback_count"}
    parts = []
    for kind, column in measures.items():
        parts.append(
            reviews.groupBy("product_id", F.col(column).cast("bigint").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_kind", F.lit(kind))
        )
    hist = parts[0].unionByName(parts[1])
    joined = hist.join(products.select("product_id", group_col), "product_id")
    per_value = joined.groupBy(group_col, "_kind", "_v").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(group_col, "_kind")
    running = whole.orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    staged = (
        per_value.withColumn("_c", counted)
        .withColumn("_cnt", F.sum("_c").over(whole))
        .withColumn("_cum", F.sum("_c").over(running))
    )
    aggs = []
    for kind in measures:
        for i, q in enumerate(quantiles):
            hit = (
                (F.col("_kind") == kind)
                & F.col("_v").isNotNull()
                & (F.col("_cum") >= F.col("_cnt") * F.lit(q))
            )
            aggs.append(F.min(F.when(hit, F.col("_v"))).alias(f"_{kind}_{i}"))
    wide = staged.groupBy(group_col).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(q).alias("q"),
                F.col(f"_rating_{i}").cast("int").alias("rating_q"),
                F.col(f"_feedback_{i}").cast("int").alias("feedback_q"),
            )
            for i, q in enumerate(quantiles)
        ]
    )
    return wide.select(group_col, F.inline(rows))
