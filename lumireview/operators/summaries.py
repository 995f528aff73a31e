"""Small mergeable summaries of review files, for distinct counts over growing collections.

A file's summary is a sketch of its product ids. Sketches of several files merge into the sketch of all
their products, each counted once, so a new file never needs the reviews of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.functions.cells import blank_to_null

#: Sketches have 2 ** ``PRECISION`` registers; counts are off by 1 % or less most of the time.
PRECISION = 14
SUMMARY = "source_file string, products binary"


def product_summaries(raw: DataFrame) -> DataFrame:
    """(source_file, products): a sketch of the product ids in each file; blank ids don't count."""
    ids = raw.select("source_file", blank_to_null("product_id").alias("product_id"))
    named = ids.where(F.col("product_id").isNotNull()).groupBy("source_file")
    return named.agg(F.hll_sketch_agg("product_id", PRECISION).alias("products"))


def products_so_far(summaries: DataFrame) -> DataFrame:
    """(source_file, approx_products, approx_products_so_far), files in the order of their names.

    A file may have several summaries, as when it was delivered again. The running union passes over
    one sketch of a few kilobytes for each file.
    """
    files = summaries.groupBy("source_file").agg(F.hll_union_agg("products").alias("products"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    return files.select(
        "source_file",
        F.hll_sketch_estimate("products").alias("approx_products"),
        F.hll_sketch_estimate(F.hll_union_agg("products").over(before)).alias("approx_products_so_far"),
    )
