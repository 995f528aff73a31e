"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash banding.

Each document is the set of its runs of five words. A MinHash signature is cut into bands; their
number and length are chosen so that a pair at the wanted similarity shares a band with the wanted
probability. Documents that share a band meet in a bucket, where the similarity of each pair is
computed from the full n-gram sets.

Groups of copies may be very large, so pairs are never listed:

* Documents with equal n-gram sets are one node that remembers its number of copies.
* Buckets that hold the same nodes are compared once; a pair in several buckets counts once.
* A large bucket is compared in blocks, each pair of blocks in its own task.
* A task returns the number of links of each node and the local group it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted
from lumireview.llm.words import mix, window_hashes, word_hashes
from lumireview.session import materialize

#: Nodes of a bucket that are compared with each other at once.
BLOCK_NODES = 512
#: N-grams hashed or compared at once; bounds the memory for very long texts.
SLICE = 1 << 14


def choose_bands(similarity: float, recall: float) -> tuple[int, int]:
    """(bands, rows per band) that find a pair of this similarity with probability ``recall``.

    Longer bands let fewer dissimilar pairs through but need more hashes; the longest that needs
    at most 100 hashes is taken.
    """
    best = (1, 1)
    for rows in range(1, 11):
        missed = 1 - similarity**rows
        bands = 1 if missed <= 0 else max(1, math.ceil(math.log(1 - recall) / math.log(missed)))
        if bands * rows <= 100:
            best = (bands, rows)
    return best


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct word n-grams of each text, sorted; a shorter text is a single n-gram."""
    words, ends = word_hashes(texts)
    runs = window_hashes(words, size)
    start = 0
    for end in ends:
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        else:
            yield window_hashes(words[start:end], end - start) if end > start else runs[:0]
        start = end


class MinHash:
    """Signatures of n-gram sets, as one hash for each band."""

    def __init__(self, bands: int, rows: int) -> None:
        random = np.random.default_rng(20)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(0, 1 << 31, (bands * rows, 1), np.uint32) * 2 + 1
        self.shifts = random.integers(0, 1 << 32, (bands * rows, 1), np.uint32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for first in range(0, len(short), SLICE):
            hashed = short[first : first + SLICE] * self.factors + self.shifts
            np.minimum(least, hashed.min(axis=1), out=least)
        parts = least.reshape(self.bands, self.rows).astype(np.uint64)
        total = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            total = mix(total + parts[:, row])
        return total.view(np.int64)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common (the diagonal isn't filled)."""
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    values, column, count = np.unique(
        np.concatenate([*sets, sets[0][:0]]), return_inverse=True, return_counts=True
    )
    shared = np.cumsum(count > 1) - 1  # only elements of two sets or more matter
    keep = count[column] > 1
    owners, column = owners[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, width, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(sets), min(4096, width - first)), np.float32)
        part[owners[low:high], column[low:high] - first] = 1
        total += part @ part.T
    return total


def compare_block(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and local groups among the nodes of one pair of blocks of a bucket."""
    group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array(list(map(len, sets)), np.float32)
    common = common_counts(sets)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    bucket = group["bucket"].iloc[0]
    earlier = [np.array([b for b in own if b < bucket], np.int64) for own in group["buckets"]]
    linked &= common_counts(earlier) == 0  # those pairs count in another bucket
    side = group["side"].to_numpy()
    if group["low"].iloc[0] != group["high"].iloc[0]:
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    links = linked @ group["copies"].to_numpy(np.int64)
    root = np.arange(len(group))
    while True:
        nearest = np.where(linked, root, len(group)).min(axis=1, initial=len(group))
        lower = np.minimum(root, nearest)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    found = links > 0
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"node": nodes[found], "links": links[found], "root": nodes[root][found]})


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (``node``, ``root``): the least node of each, as ``top``.

    Every round hands each node the least label around it and then that label's own label, so
    the number of rounds grows with the logarithm of a component's width.
    """
    one_way = edges.select("node", "root").distinct()
    both = materialize(
        one_way.unionByName(one_way.select(F.col("root").alias("node"), F.col("node").alias("root")))
        .distinct(),
        "near-duplicate-edges",
    )
    labels = both.groupBy("node").agg(F.least("node", F.min("root")).alias("top"))
    labels = materialize(labels, "near-duplicate-labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "root"), "root")
        nearest = around.groupBy("node").agg(F.min("top").alias("near")).join(labels, "node")
        nearest = nearest.select("node", "top", F.least("near", "top").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("top").alias("far"))
        moved = materialize(
            nearest.join(further, "near", "left").select(
                "node", F.least("near", "far").alias("top"), F.col("top").alias("before")
            ),
            "near-duplicate-labels",
        )
        labels = moved.select("node", "top")
        if moved.where("top <> before").isEmpty():
            return labels


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
) -> DataFrame:
    """Class and links of each document row: ``doc_id``, ``class_id``, ``links``.

    ``links`` is the number of other documents with at least this similarity. ``class_id`` is the
    least id among all documents that are connected through links. Documents without any word, and
    rows without an id, are linked to nothing; their class is their own id. Rows that repeat count
    as copies of each other.
    """
    hashing = MinHash(*choose_bands(similarity, recall))
    documents = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text"))
    known = documents.where("doc_id is not null and text is not null")
    known = known.withColumn("text_key", F.xxhash64("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, bands = [], []
            for shingles in shingle_sets(batch["text"].tolist(), ngram):
                sums = (mix(shingles + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2))
                nodes.append("".join(f"{int(s):016x}" for s in sums) if len(shingles) else None)
                bands.append(hashing(shingles) if len(shingles) else None)
            yield batch[["doc_id", "text_key"]].assign(node=nodes, bands=bands)

    signatures = materialize(
        known.mapInPandas(
            signed, f"doc_id {id_type}, text_key long, node string, bands array<long>"
        ).where("node is not null"),
        "near-duplicate-signatures",
    )
    nodes = materialize(
        signatures.groupBy("node").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.first("bands").alias("bands"),
        ),
        "near-duplicate-nodes",
    )
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    met = materialize(
        banded.join(buckets.select("bucket", "size"), "bucket")
        .groupBy("node")
        .agg(F.collect_list(F.struct("bucket", "size")).alias("met"))
        .join(nodes.select("node", "copies", "first.*"), "node"),
        "near-duplicate-candidates",
    )

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"].tolist(), ngram)]
            yield batch[["node", "copies", "met"]].assign(shingles=sets)

    met_type = met.schema["met"].dataType.simpleString()
    compared = (
        known.join(met, ["doc_id", "text_key"])
        .select("node", "copies", "met", "text")
        .mapInPandas(
            shingled, f"node string, copies long, met {met_type}, shingles binary"
        )
        .select("*", F.col("met.bucket").alias("buckets"), F.explode("met").alias("one"))
        .withColumn("blocks", F.ceil(F.col("one.size") / F.lit(BLOCK_NODES)))
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "copies",
            "shingles",
            "buckets",
            "side",
            F.col("one.bucket").alias("bucket"),
            F.least("side", "other").alias("low"),
            F.greatest("side", "other").alias("high"),
        )
        .groupBy("bucket", "low", "high")
        .applyInPandas(
            lambda group: compare_block(group, similarity), "node string, links long, root string"
        )
    )
    linked = materialize(compared, "near-duplicate-links")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    tops = components(linked)
    grouped = links.join(tops, "node")
    firsts = nodes.select("node", "copies", F.col("first.doc_id").alias("first"))
    classes = (
        firsts.join(grouped, "node", "left")
        .withColumn("top", F.coalesce("top", "node"))
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    least = classes.groupBy("top").agg(F.min("first").alias("class_id"))
    found = (
        signatures.select("doc_id", "text_key", "node")
        .distinct()
        .join(classes.join(least, "top").select("node", "class_id", "links"), "node")
        .select("doc_id", "text_key", "class_id", "links")
    )
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(found, ["doc_id", "text_key"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def one_per_class(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float
) -> DataFrame:
    """The documents without near duplicates: the one with the least id of each class stays.

    All columns are kept. Rows that repeat an id and text stay once; rows without an id all stay.
    """
    compared = docs.select(quoted(id_col), quoted(text_col))
    classes = near_duplicate_classes(compared, id_col, text_col, **options)
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.unionByName(docs.where(quoted(id_col).isNull()))
