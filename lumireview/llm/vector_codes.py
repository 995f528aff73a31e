"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned with k-means in exact integer arithmetic. The work per round shrinks with an
anchors hierarchy (a metric tree built middle-out): about the square root of n anchors share the n
parts of a block among them, neighbouring anchors are joined into larger balls, and each anchor is
divided again in the same way. Every ball caches the sum and the number of its parts. A round walks
down from the largest balls with a list of candidate entries. A ball inherits its parent's list and
strikes out the entries that can't be nearest to any of its parts. Once a single entry is left, it
owns the whole ball, and the cached sum stands for all parts in it.

Trees are built once, over blocks of bounded size, and written as a table that each round reads.
Equal parts of a block are one point with a weight, so copies cost nothing.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted
from lumireview.session import materialize

#: Vectors that share one tree for each part.
BLOCK_ROWS = 4096
#: Balls of so many points aren't divided.
LEAF_POINTS = 40
#: Larger components would overflow exact 64-bit distances.
LARGEST = 1 << 26


@dataclass
class BallTree:
    """Metric tree over the distinct parts of a block.

    ``points`` lie in tree order, so each ball is a range of them, from ``first`` to ``last``.
    ``place`` has the point of each vector. The first ball holds everything; ``children`` are -1 for
    balls that aren't divided.
    """

    points: np.ndarray
    weights: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Share points among about the square root of their number of anchors.

    Each new anchor is the point farthest from its own anchor, and takes over all points that are
    closer to it. A point can only change if its distance is over half that between the anchors.
    """
    owner = np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    pivots = [points[0]]
    while len(pivots) < np.sqrt(len(points)):
        farthest = distance.argmax()
        if not distance[farthest]:
            break
        pivot = points[farthest]
        between = np.sqrt(((np.array(pivots) - pivot) ** 2).sum(axis=1))
        open_to_change = np.flatnonzero(distance > between[owner] / 2)
        new = np.sqrt(((points[open_to_change] - pivot) ** 2).sum(axis=1))
        closer = new < distance[open_to_change]
        owner[open_to_change[closer]] = len(pivots)
        distance[open_to_change[closer]] = new[closer]
        pivots.append(pivot)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _divide(points: np.ndarray, numbers: np.ndarray) -> tuple | np.ndarray:
    """Nested pairs of balls over some points; a leaf is an array of point numbers."""
    if len(numbers) <= LEAF_POINTS:
        return numbers
    groups = _anchors(points[numbers])
    balls = [_divide(points, numbers[group]) for group in groups]
    centres = np.array([points[numbers[group]].mean(axis=0) for group in groups])
    sizes = np.array([len(group) for group in groups], np.float64)
    spread = lambda a, b: np.sqrt(((a - b) ** 2).sum(axis=-1))
    radii = np.array(
        [spread(points[numbers[g]], c).max() for g, c in zip(groups, centres, strict=True)]
    )
    # From the anchors upwards: the two that fit into the smallest ball are joined.
    joined = spread(centres[:, None], centres) + radii[:, None] + radii
    np.fill_diagonal(joined, np.inf)
    for _ in range(len(balls) - 1):
        left, right = sorted(divmod(int(joined.argmin()), len(balls)))
        radii[left] = joined[left, right] / 2
        total = sizes[left] + sizes[right]
        centres[left] = (centres[left] * sizes[left] + centres[right] * sizes[right]) / total
        sizes[left] = total
        balls[left] = (balls[left], balls[right])
        gone = np.isinf(joined[left])
        joined[left] = spread(centres, centres[left]) + radii + radii[left]
        joined[left, gone] = np.inf
        joined[:, left] = joined[left]
        joined[right] = joined[:, right] = np.inf
        root = balls[left]
    return root if len(balls) > 1 else balls[0]


def build_tree(parts: np.ndarray) -> BallTree:
    """The tree over the rows of an integer matrix."""
    points, place, weights = np.unique(parts, axis=0, return_inverse=True, return_counts=True)
    order: list[np.ndarray] = []
    first, last, children = [], [], []
    waiting = [(_divide(points.astype(np.float64), np.arange(len(points))), -1, 0)]
    done = 0
    while waiting:  # each ball before its children, the left child first
        ball, parent, side = waiting.pop()
        number = len(first)
        if parent >= 0:
            children[parent][side] = number
        first.append(done)
        last.append(done)
        children.append([-1, -1])
        if isinstance(ball, tuple):
            waiting += [(ball[1], number, 1), (ball[0], number, 0)]
        else:
            order.append(ball)
            done += len(ball)
            last[number] = done
    for number in range(len(first) - 1, -1, -1):
        if children[number][1] >= 0:
            last[number] = last[children[number][1]]
    order = np.concatenate(order)
    position = np.empty(len(order), np.int64)
    position[order] = np.arange(len(order))
    points, weights = points[order], weights[order]
    first, last = np.array(first), np.array(last)
    above = np.concatenate([np.zeros((1, points.shape[1]), np.int64), (points * weights[:, None]).cumsum(axis=0)])
    counted = np.concatenate([[0], weights.cumsum()])
    sums, counts = above[last] - above[first], counted[last] - counted[first]
    centres = sums / counts[:, None]
    radii = [
        np.sqrt(((points[a:b] - centre) ** 2).sum(axis=1).max())
        for a, b, centre in zip(first, last, centres, strict=True)
    ]
    return BallTree(
        points.astype(np.int32), weights, position[place.ravel()].astype(np.int32), first, last,
        np.array(children), counts, sums, centres, np.array(radii),
    )


def assign(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point (ties: the lower one), with the sum and number of parts by entry."""
    owner = np.zeros(len(tree.points), np.int64)
    sums = np.zeros(entries.shape, np.int64)
    counts = np.zeros(len(entries), np.int64)
    apart = np.sqrt(((entries[:, None] - entries).astype(np.float64) ** 2).sum(axis=2))
    # An entry that repeats an earlier one is never chosen.
    fresh = ~np.tril(apart == 0, -1).any(axis=1)
    balls, lists = np.array([0]), fresh[None, :]
    while len(balls):
        gaps = ((tree.centres[balls][:, None] - entries) ** 2).sum(axis=2)
        best = np.where(lists, gaps, np.inf).argmin(axis=1)
        nearest = gaps[np.arange(len(balls)), best][:, None]
        # No part of the ball is closer to an entry than to the best one beyond this difference.
        reach = 2 * tree.radii[balls][:, None] * apart[best]
        lists = lists & (gaps - nearest <= reach + 1e-9 * (gaps + nearest + reach) + 1e-6)
        owned = lists.sum(axis=1) == 1
        for ball, entry in zip(balls[owned], best[owned], strict=True):
            owner[tree.first[ball] : tree.last[ball]] = entry
        np.add.at(sums, best[owned], tree.sums[balls[owned]])
        np.add.at(counts, best[owned], tree.counts[balls[owned]])
        leaf = tree.children[balls, 0] < 0
        shared = balls[~owned & leaf]
        if len(shared):
            sizes = tree.last[shared] - tree.first[shared]
            at = np.arange(sizes.sum()) + np.repeat(tree.first[shared] - np.cumsum(sizes) + sizes, sizes)
            exact = ((tree.points[at].astype(np.int64)[:, None] - entries) ** 2).sum(axis=2)
            exact[~np.repeat(lists[~owned & leaf], sizes, axis=0)] = np.iinfo(np.int64).max
            owner[at] = exact.argmin(axis=1)
            np.add.at(sums, owner[at], tree.points[at] * tree.weights[at][:, None])
            np.add.at(counts, owner[at], tree.weights[at])
        inner = ~owned & ~leaf
        balls, lists = tree.children[balls[inner]].ravel(), np.repeat(lists[inner], 2, axis=0)
    return owner, sums, counts


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row for each block of vectors: their numbers and the tree of each part."""

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.iloc[start : start + BLOCK_ROWS]
                if block["vector"].map(len).nunique() > 1 or len(block["vector"].iloc[0]) % parts:
                    raise ValueError(f"vectors need one common length, a multiple of {parts}")
                matrix = np.stack(block["vector"].to_numpy())
                if matrix.size and np.abs(matrix).max() > LARGEST:
                    raise ValueError(f"scaled components beyond {LARGEST} can't be summed exactly")
                trees = [build_tree(part) for part in np.split(matrix, parts, axis=1)]
                yield pd.DataFrame({"trees": [pickle.dumps((block["number"].to_numpy(), trees))]})

    return vectors.select("number", "vector").mapInPandas(built, "trees binary")


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the floored mean of its parts; unused entries stay."""
    shape = codebooks.shape

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for packed in batch["trees"]:
                for part, tree in enumerate(pickle.loads(packed)[1]):
                    _, more, number = assign(tree, codebooks[part])
                    sums[part] += more
                    counts[part] += number
        used = np.broadcast_to(counts[:, :, None], shape).ravel()
        rows = pd.DataFrame({"place": np.arange(sums.size), "total": sums.ravel(), "n": used})
        yield rows[rows["n"] > 0]

    means = (
        trees.mapInPandas(summed, "place long, total long, n long")
        .groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .collect()
    )
    result = codebooks.copy()
    for row in means:  # one row for each component of the codebooks
        result.ravel()[row["place"]] = int(row["total"]) // row["n"]
    return result


def compress(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Add ``code`` (string) and ``error`` (long) to each vector; also return the codebooks.

    A code has two hex digits for each part, the number of its entry. The error is the squared
    distance between the vector, its components scaled and floored, and its entries. Codebooks start
    from the vectors with the smallest ids (null ids last, equal ids by their vectors) and have the
    shape parts x entries x width. With fewer vectors they have fewer entries.

    Rows whose vector is null or has null or non-finite components are left out; repeated rows stay.
    Vectors of different lengths, or too large for exact sums, are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part's code has two hex digits, so there can be 1 to 256 entries")
    vector = quoted(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = materialize(
        df.where(vector.isNotNull() & usable).select(
            F.struct("*").alias("row"),
            quoted(id_col).alias("id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "scaled-vectors",
    )
    seeds = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    starts = np.array([row["vector"] for row in seeds], np.int64)
    codebooks = starts.reshape(len(seeds), parts, -1 if seeds else 0).transpose(1, 0, 2).copy()
    trees = materialize(_trees(vectors, parts), "part-trees")
    for _ in range(rounds if seeds else 0):
        codebooks = _next_codebooks(trees, codebooks)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["trees"]:
                numbers, part_trees = pickle.loads(packed)
                codes, errors = np.empty((len(numbers), parts), np.uint8), np.zeros(len(numbers), np.int64)
                for part, tree in enumerate(part_trees):
                    owner, _, _ = assign(tree, codebooks[part])
                    gaps = ((tree.points - codebooks[part][owner]) ** 2).sum(axis=1)
                    codes[:, part] = owner[tree.place]
                    errors += gaps[tree.place]
                texts = [row.tobytes().hex() for row in codes]
                yield pd.DataFrame({"number": numbers, "code": texts, "error": errors})

    codes = trees.mapInPandas(coded, "number long, code string, error long")
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c.lower() not in ("code", "error")]
    return vectors.join(codes, "number").select(*kept, "code", "error"), codebooks
