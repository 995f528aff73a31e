"""Quality scores by nearest-neighbour voting among labelled documents.

A text is described by counts of short runs of characters, of longer runs of character kinds
(letters, digits, each other character), and of how its words repeat the words just before them.
Runs are hashed into a fixed number of features. Weighted by rarity and reduced by a truncated
singular value decomposition, the counts become a short latent-semantic vector. The vectors of a
bounded sample of labelled documents are sent to all tasks; each document is compared with all of
them exactly, and its nearest neighbours vote with weights that grow with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted, with_fields
from lumireview.llm.words import char_kinds, code_blocks, words_of

#: Hashed features of each kind: runs of three characters, runs of six character kinds.
FEATURE_BITS = 11
RUNS = (3, 6)
#: Ways in which two neighbouring words can repeat one of the two words before each of them.
REPEATS = 16
TEXT_BLOCK = 512
NEIGHBOUR_BLOCK = 4096


def run_slots(values: np.ndarray, run: int) -> np.ndarray:
    """The feature of each run of three values, or of six as two runs of three."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    total = (values[:-2] * factor + values[1:-1]) * factor + values[2:]
    if run == 6:
        total = total[:-3] * np.uint64(0xBF58476D1CE4E5B9) + total[3:]
    total *= np.uint64(0x94D049BB133111EB)
    return (total >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def feature_counts(texts: list[str | None]) -> np.ndarray:
    """Damped counts of the features of each text."""
    size = 1 << FEATURE_BITS
    counts = np.zeros((len(texts), len(RUNS) * size + REPEATS), np.float32)
    for codes, owners, ends in code_blocks(texts):
        kinds = char_kinds(codes)
        chars = codes.astype(np.uint64)
        shapes = np.where(kinds > 0, np.uint64(3) - kinds, chars + np.uint64(3))
        padding = np.zeros(max(RUNS), np.uint64)
        lengths = np.diff(ends, prepend=0)
        base = np.repeat(np.arange(len(owners)) * size, lengths)
        for number, (run, values) in enumerate(zip(RUNS, (chars, shapes), strict=True)):
            slots = run_slots(np.concatenate([values, padding]), run)[: len(codes)] + base
            for back in range(1, run):  # runs that reach into the next text don't count
                slots[np.maximum(ends - back, ends - lengths)] = len(owners) * size
            flat = np.bincount(slots, minlength=len(owners) * size + 1)[:-1]
            part = counts[:, number * size : (number + 1) * size]
            np.add.at(part, owners, flat.reshape(-1, size).astype(np.float32))
        words, starts = words_of(codes)
        same = np.zeros(len(words) + 1, np.int64)
        same[1:-1] += words[1:] == words[:-1]
        same[2:-1] += 2 * (words[2:] == words[:-2])
        piece = np.searchsorted(ends, starts, side="right")
        flat = np.bincount(
            piece * REPEATS + same[:-1] * 4 + same[1:], minlength=len(owners) * REPEATS
        )
        np.add.at(counts[:, -REPEATS:], owners, flat.reshape(-1, REPEATS).astype(np.float32))
    return np.log1p(counts)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def principal_axes(rows: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` leading right singular vectors of ``rows``, by randomised subspace iteration."""
    width = min(size + 16, *rows.shape)
    basis = np.random.default_rng(7).standard_normal((rows.shape[1], width), np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return np.ascontiguousarray((basis @ turn.T)[:, :size])


@dataclass
class LabelledVectors:
    """Latent vectors and labels of the sample, and the map from features to vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls, texts: list[str], labels: np.ndarray, votes: np.ndarray, size: int, neighbours: int
    ) -> LabelledVectors:
        parts = [feature_counts(texts[i : i + TEXT_BLOCK]) for i in range(0, len(texts), TEXT_BLOCK)]
        counts = np.concatenate(parts)
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        rows = unit(counts * weights)
        axes = principal_axes(rows, size)
        return cls(weights, axes, unit(rows @ axes), labels, votes, neighbours)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of votes for label 1 among each text's nearest labelled documents."""
        scores = np.empty(len(texts))
        for first in range(0, len(texts), TEXT_BLOCK):
            counts = feature_counts(texts[first : first + TEXT_BLOCK])
            vectors = unit(unit(counts * self.weights) @ self.axes)
            near = np.full((len(vectors), self.neighbours), -2, np.float32)
            place = np.zeros(near.shape, np.int64)
            for start in range(0, len(self.vectors), NEIGHBOUR_BLOCK):
                cosine = vectors @ self.vectors[start : start + NEIGHBOUR_BLOCK].T
                top = np.argpartition(cosine, max(0, cosine.shape[1] - self.neighbours), axis=1)
                top = top[:, -self.neighbours :]
                near = np.hstack([near, np.take_along_axis(cosine, top, axis=1)])
                place = np.hstack([place, top + start])
                best = np.argsort(-near, axis=1, kind="stable")[:, : self.neighbours]
                near = np.take_along_axis(near, best, axis=1)
                place = np.take_along_axis(place, best, axis=1)
            weight = np.where(near > -2, np.exp(8 * (near - 1)), 0) * self.votes[place]
            scores[first : first + TEXT_BLOCK] = (weight * self.labels[place]).sum(
                axis=1
            ) / np.maximum(weight.sum(axis=1), 1e-30)
        return np.clip(scores, 0, 1)


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 4000,
    size: int = 64,
    neighbours: int = 15,
) -> LabelledVectors | None:
    """Learn from at most about ``sample`` distinct labelled texts, half of them of each label.

    The texts are chosen by a hash. A label's votes are weighted so that scores follow its true
    share. Rows without text or label are left out; without any row there is no model.
    """
    rows = labelled.select(
        F.coalesce(quoted(text_col), F.lit("")).alias("text"),
        quoted(label_col).cast("int").alias("label"),
    ).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return None
    wanted = {label: min(1.0, sample / 2 / count) for label, count in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])[F.col("label")]
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    # The first bound needs no label, so Spark applies it to the texts before they meet their labels.
    chosen = rows.where(place < max(wanted.values())).where(place < share).distinct()
    chosen = chosen.orderBy(F.xxhash64("text"), "label").collect()
    labels = np.array([r["label"] for r in chosen])
    votes = np.array([1 / wanted[label] for label in labels])
    return LabelledVectors.fit([r["text"] for r in chosen], labels, votes, size, neighbours)


def score_quality(
    df: DataFrame, model: LabelledVectors | None, text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (double, 0 to 1, higher: label 1 is likelier) and ``predicted`` (int).

    Null texts are scored like empty ones, by whatever neighbours the zero vector has. Without a
    model every score is 0.5. Rows are independent of each other.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, predicted int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            model = shared.value
            scores = model.score(texts.tolist()) if model else np.full(len(texts), 0.5)
            yield pd.DataFrame({"score": scores, "predicted": (scores >= threshold).astype(int)})

    return with_fields(df, scored(quoted(text_col)), ["score", "predicted"])
