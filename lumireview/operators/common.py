"""Small building blocks shared by several operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row global aggregates side by side.

    Each frame is a global aggregate (exactly one row) with its own column names. The frames are
    stacked and folded with ``max``, so no join, let alone a cartesian one, is needed.
    """
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def sum_if(condition: Column) -> Column:
    """Number of rows meeting ``condition``; NULL over no rows, like SUM(CASE ... ) in SQL."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Global top-k with a total order; Spark plans it as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: Column | int,
    rank_col: str = "rank",
    salt_col: Column | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in ``rank_col``.

    ``k`` may differ per row (a column). A group may be very large, so selection runs in two
    rounds: first inside (group, salt) slices, each sorted by its own task, then once more over
    the at most ``salt_buckets`` x k survivors of each group. ``salt_col`` should spread a
    group's rows evenly (by default a hash of all columns).
    """
    k_col = F.lit(k) if isinstance(k, int) else k
    survivors = df
    if salt_buckets > 1:
        salt = salt_col if salt_col is not None else F.xxhash64(*df.columns)
        salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
        first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        survivors = (
            salted.withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") <= k_col)
            .drop("_r", "_salt")
        )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(
        F.col(rank_col) <= k_col
    )


def lower_median(hist: DataFrame, group_cols: list[str], value: str, count: str) -> DataFrame:
    """Per group, the smallest value v with at least half of the counted values at most v.

    ``hist`` holds one row per (group, value) with its count, so the window only sorts the
    distinct values of each group.
    """
    w = Window.partitionBy(*group_cols).orderBy(value)
    whole = Window.partitionBy(*group_cols)
    return (
        hist.withColumn("_cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum(count).over(whole))
        .where(F.col("_cum") * 2 >= F.col("_n"))
        .groupBy(*group_cols)
        .agg(F.min(value).alias("_median"))
    )
