"""Exact top-k search by inner product, column by column with branch and bound.

Vectors are laid out vertically: all first components, then all second ones, and so on. For each
query, products are summed up a few components at a time. What the remaining components can add
or take away is bounded by the lengths of both vectors' rests. Candidates that can't reach the k-th
best any more are dropped, and only the survivors' next components are read.

Queries and candidates are cut into blocks of bounded size, and every pair of blocks is a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted

COMPONENTS = 16
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


class Columns:
    """Integer vectors in vertical layout, with the length of each vector's rest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.starts = list(range(0, vectors.shape[1], COMPONENTS))
        self.rests = [rest_length(vectors[:, start + COMPONENTS :]) for start in self.starts]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, best first."""
        alive = np.flatnonzero(self.ids != query_id)
        score = np.zeros(len(alive), np.int64)
        for start, rest in zip(self.starts, self.rests, strict=True):
            part = self.columns[start : start + COMPONENTS]
            part = part if len(alive) == len(self.ids) else part[:, alive]
            score += query[start : start + COMPONENTS] @ part
            if len(alive) <= k:
                continue
            margin = rest[alive] * rest_length(query[None, start + COMPONENTS :])[0]
            worst = np.partition(score - margin, len(alive) - k)[len(alive) - k]
            able = score + margin >= worst - 1
            alive, score = alive[able], score[able]
        order = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[order]], score[order]


def rest_length(vectors: np.ndarray) -> np.ndarray:
    """Euclidean length of each row, rounded up."""
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)


def search_block(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query among one pair of blocks."""
    asked = group["asks"].to_numpy(bool)
    names = ["query_id", "vec_id", "score"]
    if asked.all() or not asked.any():
        return pd.DataFrame({name: np.empty(0, np.int64) for name in names})
    vectors = np.stack(group["vector"].to_numpy()).astype(np.int64)
    ids = group["vec_id"].to_numpy(np.int64)
    candidates = Columns(ids[~asked], vectors[~asked])
    found = [
        pd.DataFrame(dict(zip(names, (query_id, *candidates.best(query_id, query, k)), strict=True)))
        for query_id, query in zip(ids[asked], vectors[asked], strict=True)
    ]
    return pd.concat(found)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold ids and arrays of integers. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores are ranked by the smaller id. A query doesn't find its own
    id. Rows with a null id, vector or component take no part, repeated rows count once, and
    vectors of different lengths aren't compared.
    """

    def blocked(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        rows = df.select(
            quoted(id_col).cast("long").alias("vec_id"), quoted(vector_col).alias("vector")
        )
        whole = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
        rows = rows.where("vec_id is not null and vector is not null").where(whole).distinct()
        count = max(1, -(-rows.count() // size))
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count))), count

    candidates, candidate_blocks = blocked(vectors, CANDIDATE_BLOCK, "low")
    asked, query_blocks = blocked(queries, QUERY_BLOCK, "high")
    met = candidates.withColumn("asks", F.lit(False)).withColumn(
        "high", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    asking = asked.withColumn("asks", F.lit(True)).withColumn(
        "low", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))
    )
    best = (
        met.unionByName(asking)
        .groupBy(F.size("vector").alias("length"), "low", "high")
        .applyInPandas(
            lambda group: search_block(group, k), "query_id long, vec_id long, score long"
        )
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
