"""When a product's ratings changed for good: the day that best parts its reviews in two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.operators.documents import strict_date


def rating_shifts(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """The day of each product's clearest change of ratings, with both periods' counts and means.

    A day parts a product's reviews in those before it and those from it on. The larger the difference
    of the two means, and the more reviews on both sides, the larger is its ``separation``, the part
    of the ratings' squared spread that the two means explain. Of days that are equally good up to
    rounding, the earliest counts. Ratings outside 1 to 5 and reviews without a real date take no part,
    and products without a day that leaves ``min_reviews`` on both sides have no row.

    Reviews are summed per day first, so the windows sort the days of a product, not its reviews.
    """
    day = strict_date(F.col("submission_time"))
    rated = reviews.where(F.col("rating").between(1, 5)).select("product_id", day.alias("shift_date"), "rating")
    days = (
        rated.where("shift_date is not null")
        .groupBy("product_id", "shift_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    product = Window.partitionBy("product_id")
    from_here = product.orderBy(F.desc("shift_date"))
    parted = days.select(
        "product_id",
        "shift_date",
        *[F.sum(c).over(from_here).alias(f"{c}_after") for c in ("n", "total")],
        *[F.sum(c).over(product).alias(f"{c}_all") for c in ("n", "total")],
    ).select(
        "product_id",
        "shift_date",
        (F.col("n_all") - F.col("n_after")).alias("reviews_before"),
        F.col("n_after").alias("reviews_after"),
        F.try_divide(F.col("total_all") - F.col("total_after"), F.col("n_all") - F.col("n_after")).alias("mean_before"),
        (F.col("total_after") / F.col("n_after")).alias("mean_after"),
    )
    before, after = F.col("reviews_before"), F.col("reviews_after")
    step = F.col("mean_after") - F.col("mean_before")
    scored = parted.where((before >= F.greatest(F.lit(1), F.lit(min_reviews))) & (after >= min_reviews)).withColumn(
        "separation", before.cast("double") * after / (before + after) * step * step
    )
    largest = F.max("separation").over(product)
    best = scored.withColumn("largest", largest).where("separation >= largest - 1e-9 * (1 + largest)")
    columns = [c for c in scored.columns if c != "product_id"]
    first = best.groupBy("product_id").agg(F.min_by(F.struct(*columns), "shift_date").alias("first"))
    return first.select("product_id", "first.*")
