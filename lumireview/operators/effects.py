"""What each ingredient by itself does to ratings: penalised least squares over sparse rows.

Ratings are explained by an intercept and one effect for each ingredient of the reviewed product. The
intercept and effects minimise

    mean over reviews of (rating - intercept - sum of the product's effects)^2 + penalty x sum of effects^2

Reviews of a product share its ingredients, so a product with its mean rating, weighted by its number
of reviews, stands for all of them. The solver only exchanges one number for each ingredient per pass.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.session import materialize

EFFECTS = "ingredient string, product_count long, review_count long, effect double"


def ingredient_effects(
    reviews: DataFrame, terms: DataFrame, penalty: float = 0.01, max_steps: int = 5000
) -> DataFrame:
    """Effect of each ingredient on ratings: ingredient, product_count, review_count, effect.

    ``reviews`` has product_id and rating, of which 1 to 5 count; ``terms`` has product_id and
    ingredient, where repeats don't add up. Products without ingredients take no part. An ingredient
    of all products has effect 0. Without any observation the result is empty.
    """
    rated = reviews.where(F.col("rating").between(1, 5))
    ratings = rated.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("rating").alias("mean")
    )
    contents = terms.groupBy("product_id").agg(F.array_sort(F.collect_set("ingredient")).alias("ingredients"))
    products = materialize(contents.join(ratings, "product_id"), "rated-ingredients")
    counts = products.select("n", F.explode("ingredients").alias("ingredient")).groupBy("ingredient")
    counts = counts.agg(F.count(F.lit(1)).alias("product_count"), F.sum("n").cast("long").alias("review_count"))
    size = counts.count()
    if not size:
        return reviews.sparkSession.createDataFrame([], EFFECTS)

    columns = CountVectorizer(inputCol="ingredients", outputCol="features", binary=True, vocabSize=size)
    columns = columns.fit(products)
    rows = columns.transform(products)
    # The solver measures ratings in standard deviations, and its penalty with them.
    spread = rows.select(Summarizer.metrics("std").summary(array_to_vector(F.array("mean")), F.col("n")))
    spread = float(spread.first()[0]["std"][0])
    effects = [0.0] * size
    if spread > 0:
        solver = LinearRegression(
            labelCol="mean", weightCol="n", regParam=penalty * spread, elasticNetParam=0.0,
            standardization=False, solver="l-bfgs", tol=1e-15, maxIter=max_steps,
        )
        effects = solver.fit(rows).coefficients.toArray()
    found = pd.DataFrame({"ingredient": columns.vocabulary, "effect": effects})
    found = reviews.sparkSession.createDataFrame(found, "ingredient string, effect double")
    return counts.join(found, "ingredient").select("ingredient", "product_count", "review_count", "effect")
