"""Toxicity scores from a bidirectional gated recurrent network over overlapping windows.

A text is cut into windows of ``WINDOW`` words, each starting half a window after the last. A word
enters the network as the sum of a vector for the word and vectors for its short runs of
characters, so inflected and misspelt words resemble those seen in training. One gated recurrent
unit reads the window forwards, one backwards; attention weighs their states, and the pooled state
gives the window's score. A document is as toxic as its worst window.

The network is trained in numpy on a bounded sample of labelled documents. As a toxic document
has harmless windows too, only its worst windows so far count as toxic while training goes on, and
those windows of harmless documents that look toxic are shown most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted, with_fields
from lumireview.llm.words import char_kinds, code_blocks, mix, window_hashes, words_of

WINDOW = 48
STEP = WINDOW // 2
WIDTH = 16
STATE = 8
#: Rows of the table of input vectors, which words and character runs share by hash.
BUCKETS = 1 << 15
CHARS = 4
SCORED_WINDOWS = 4096
EPOCH_WINDOWS = 3072
#: Harmless texts are more varied, so the sample has more of them.
SAMPLE_SHARE = {0: 0.75, 1: 0.25}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The distinct words of some texts with their features, and the texts as word numbers."""

    def __init__(self, texts: list[str | None]) -> None:
        counts = np.zeros(len(texts), np.int64)
        hashes, pieces, sizes = [np.empty(0, np.uint64)], [], []
        for codes, owners, ends in code_blocks(texts):
            words, starts = words_of(codes)
            hashes.append(words)
            np.add.at(counts, owners, np.diff(np.searchsorted(starts, ends), prepend=0))
            _, first = np.unique(words, return_index=True)
            features, size = self._features(codes, starts[first], words[first])
            pieces.append((words[first], features, size))
        self.ends = np.cumsum(counts)
        distinct, self.numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        features = [np.empty(0, np.int64)]
        self.sizes = np.zeros(len(distinct), np.int64)
        for words, own, size in pieces:  # each word's features, from the first block that has it
            place = np.searchsorted(distinct, words)
            new = self.sizes[place] == 0
            self.sizes[place[new]] = size[new]
            features.append(own[np.repeat(new, size)])
            sizes.append(place[new])
        order = np.argsort(np.concatenate(sizes), kind="stable") if sizes else np.empty(0, np.int64)
        flat = np.concatenate(features)
        if len(order):
            length = self.sizes[np.concatenate(sizes)]
            start = np.cumsum(length) - length
            length = length[order]
            shift = np.repeat(start[order] - (np.cumsum(length) - length), length)
            flat = flat[shift + np.arange(len(flat))]
        self.features = flat
        self.starts = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def _features(
        codes: np.ndarray, starts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of each word: one for itself, then one for each of its character runs."""
        inside = char_kinds(codes) > 0
        plain = np.where(inside, codes, 0).astype(np.uint64)
        padded = np.concatenate([np.zeros(1, np.uint64), plain, np.zeros(CHARS, np.uint64)])
        runs = window_hashes(padded, CHARS)  # run i starts at the character before codes[i]
        outside = np.append(np.flatnonzero(~inside), len(codes))
        stops = outside[np.searchsorted(outside, starts)]
        size = np.maximum(1, stops - starts + 3 - CHARS) + 1
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        hashes = runs[np.repeat(starts, size) + np.maximum(offset - 1, 0)]
        hashes[offset == 0] = mix(words + np.uint64(1))
        return (hashes % np.uint64(BUCKETS)).astype(np.int64), size

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows (-1 after a text's end), and each window's text."""
        counts = np.diff(self.ends, prepend=0)
        each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
        text = np.repeat(np.arange(len(counts)), each)
        number = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
        place = (self.ends - counts)[text] + number * STEP
        grid = place[:, None] + np.arange(WINDOW)
        numbers = self.numbers[np.minimum(grid, max(0, len(self.numbers) - 1))]
        return np.where(grid < self.ends[text][:, None], numbers, -1), text


class Network:
    """The network's parameters, its forward pass, and one training step."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.inputs = normal(BUCKETS, WIDTH, scale=0.1)
        self.weights = {
            "in": normal(2, WIDTH, 3 * STATE, scale=WIDTH**-0.5),
            "state": normal(2, STATE, 3 * STATE, scale=STATE**-0.5),
            "bias": np.zeros((2, 3 * STATE), np.float32),
            "attend": normal(2 * STATE, scale=0.3),
            "out": normal(2 * STATE, scale=0.3),
            "shift": np.zeros(1, np.float32),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.squares = np.full((BUCKETS, 1), 1e-6, np.float32)
        self.steps = 0

    def __getstate__(self) -> dict:
        return {"inputs": self.inputs, "weights": self.weights}

    def word_vectors(self, words: Words) -> np.ndarray:
        """The mean input vector of each distinct word's features; the last row is the padding."""
        vectors = np.zeros((len(words.sizes) + 1, WIDTH), np.float32)
        step = 1 << 16
        for first in range(0, len(words.sizes), step):
            size = words.sizes[first : first + step]
            start = words.starts[first]
            used = words.features[start : start + size.sum()]
            sums = np.add.reduceat(self.inputs[used], np.cumsum(size) - size, axis=0)
            vectors[first : first + step][: len(size)] = sums / np.sqrt(size)[:, None]
        return vectors

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for both directions."""
        ways = zip(self.weights["in"], self.weights["bias"], strict=True)
        return np.stack([vectors @ weights + bias for weights, bias in ways])

    def forward(self, numbers: np.ndarray, gates: np.ndarray, keep: bool = False) -> tuple:
        """Scores of windows before the sigmoid; with ``keep`` also what training needs."""
        count = len(numbers)
        real = (numbers >= 0).T.astype(np.float32)[:, :, None]
        states = np.zeros((WINDOW, count, 2 * STATE), np.float32)
        trace = []
        for way in (0, 1):
            state = np.zeros((count, STATE), np.float32)
            recurrent = self.weights["state"][way]
            for at in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
                given = gates[way][numbers[:, at]]
                both = sigmoid(given[:, : 2 * STATE] + state @ recurrent[:, : 2 * STATE])
                update, reset = both[:, :STATE] * real[at], both[:, STATE:]
                fresh = np.tanh(given[:, 2 * STATE :] + (reset * state) @ recurrent[:, 2 * STATE :])
                new = state + update * (fresh - state)
                if keep:
                    trace.append((way, at, state, both, update, reset, fresh))
                state = new
                states[at, :, way * STATE : (way + 1) * STATE] = state
        weight = np.exp(np.clip(states @ self.weights["attend"], -20, 20)) * real[:, :, 0]
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tns->ns", weight, states)
        return pooled @ self.weights["out"] + self.weights["shift"], states, weight, pooled, trace

    def learn(self, words: Words, numbers: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the windows' cross-entropy."""
        used, local = np.unique(numbers, return_inverse=True)
        local = local.reshape(numbers.shape)
        padding = int(used[0] == -1)
        used = used[padding:]
        local = local - padding
        size = words.sizes[used]
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        buckets = words.features[np.repeat(words.starts[used], size) + offset]
        scale = 1 / np.sqrt(size)[:, None].astype(np.float32)
        vectors = np.add.reduceat(self.inputs[buckets], np.cumsum(size) - size, axis=0) * scale
        vectors = np.vstack([vectors, np.zeros((1, WIDTH), np.float32)])
        score, states, weight, pooled, trace = self.forward(local, self.gates(vectors), keep=True)

        error = ((sigmoid(score) - labels) / len(labels)).astype(np.float32)
        slope = {k: np.zeros_like(v) for k, v in self.weights.items()}
        slope["out"], slope["shift"] = error @ pooled, error.sum(keepdims=True)
        to_pooled = error[:, None] * self.weights["out"]
        to_weight = np.einsum("ns,tns->tn", to_pooled, states)
        to_logit = weight * (to_weight - (weight * to_weight).sum(axis=0))
        slope["attend"] = np.einsum("tn,tns->s", to_logit, states)
        to_states = weight[:, :, None] * to_pooled + to_logit[:, :, None] * self.weights["attend"]
        to_gates = np.zeros((2, len(vectors), 3 * STATE), np.float32)
        carried = np.zeros((len(labels), STATE), np.float32)
        last_way = 1
        for way, at, state, both, update, reset, fresh in reversed(trace):
            if way != last_way:
                carried, last_way = np.zeros_like(carried), way
            recurrent = self.weights["state"][way]
            total = carried + to_states[at, :, way * STATE : (way + 1) * STATE]
            real = (local[:, at] >= 0)[:, None]
            to_fresh = total * update * (1 - fresh**2)
            through = to_fresh @ recurrent[:, 2 * STATE :].T
            to_both = np.hstack([total * (fresh - state) * real, through * state]) * both * (1 - both)
            slope["state"][way][:, : 2 * STATE] += state.T @ to_both
            slope["state"][way][:, 2 * STATE :] += (reset * state).T @ to_fresh
            carried = total * (1 - update) + through * reset + to_both @ recurrent[:, : 2 * STATE].T
            np.add.at(to_gates[way], local[:, at], np.hstack([to_both, to_fresh]))
        to_gates[:, -1] = 0
        slope["in"] = np.einsum("vi,wvg->wig", vectors, to_gates)
        slope["bias"] = to_gates.sum(axis=1)
        to_vectors = np.einsum("wvg,wig->vi", to_gates, self.weights["in"])[:-1] * scale
        self._descend(slope, buckets, np.repeat(to_vectors, size, axis=0), rate)

    def _descend(self, slope: dict, buckets: np.ndarray, rows: np.ndarray, rate: float) -> None:
        """Adam for the weights, Adagrad for the input vectors that were used."""
        self.steps += 1
        for name, value in self.weights.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope[name] - mean)
            square += 0.01 * (slope[name] ** 2 - square)
            step = mean / (1 - 0.9**self.steps)
            value -= rate * step / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)
        touched, place = np.unique(buckets, return_inverse=True)
        total = np.zeros((len(touched), WIDTH), np.float32)
        np.add.at(total, place, rows)
        self.squares[touched] += (total**2).mean(axis=1, keepdims=True)
        self.inputs[touched] -= 5 * rate * total / np.sqrt(self.squares[touched])

    def window_scores(self, numbers: np.ndarray, gates: np.ndarray) -> np.ndarray:
        parts = range(0, len(numbers), SCORED_WINDOWS)
        scores = [self.forward(numbers[i : i + SCORED_WINDOWS], gates)[0] for i in parts]
        return np.concatenate([np.empty(0, np.float32), *scores])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text; 0 for texts without a word."""
        words = Words(texts)
        numbers, text = words.windows()
        scores = sigmoid(self.window_scores(numbers, self.gates(self.word_vectors(words))))
        worst = np.zeros(len(texts))
        np.maximum.at(worst, text, scores)
        return worst


def border(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The score that parts the two labels with the least weight of errors."""
    order = np.argsort(scores)
    scores, toxic, weights = scores[order], labels[order] > 0, weights[order]
    missed = np.concatenate([[0], np.cumsum(weights * toxic)])
    alarms = (weights * ~toxic).sum() - np.concatenate([[0], np.cumsum(weights * ~toxic)])
    best = int((missed + alarms).argmin())
    return float(scores[max(0, best - 1) : best + 1].mean())


def fit(
    texts: list[str], labels: np.ndarray, weights: np.ndarray, epochs: int, batch: int = 128
) -> Network:
    """Train a network; the sample's order is fixed, so equal samples give equal networks.

    Each epoch learns from ``EPOCH_WINDOWS`` windows, as many toxic as harmless ones. In the end the
    scores are moved so that 0.5 parts the documents best, each counting with its weight.
    """
    network = Network()
    words = Words(texts)
    numbers, text = words.windows()
    toxic = labels[text] > 0
    random = np.random.default_rng(11)
    first = np.searchsorted(text, text, side="left")
    size = np.bincount(text)[text]
    place = np.zeros(len(text), np.int64)
    for epoch in range(epochs):
        if epoch % 2:  # the windows that look most toxic come first in each text
            scores = network.window_scores(numbers, network.gates(network.word_vectors(words)))
            order = np.lexsort((-scores, text))
            place[order] = np.arange(len(text)) - first
        worst = place <= size // 4
        half = EPOCH_WINDOWS // 2
        kinds = (toxic & worst, half), (~toxic & (place <= size // 8), half * 3 // 4), (~toxic, half // 4)
        shown = [  # small samples are shown several times
            np.resize(random.permutation(np.flatnonzero(kind)), count if kind.any() else 0)
            for kind, count in kinds
        ]
        order = random.permutation(np.concatenate(shown))
        for start in range(0, len(order), batch):
            some = order[start : start + batch]
            rate = 0.01 * (1 - 0.9 * epoch / epochs)
            network.learn(words, numbers[some], toxic[some].astype(np.float32), rate)
    worst = np.full(len(texts), -np.inf)
    scores = network.window_scores(numbers, network.gates(network.word_vectors(words)))
    np.maximum.at(worst, text, scores)
    some = np.isfinite(worst)
    if some.any():
        network.weights["shift"] -= border(worst[some], labels[some], weights[some])
    return network


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 1600,
    epochs: int = 8,
) -> Network | None:
    """Learn from at most about ``sample`` distinct labelled texts, a quarter of them toxic.

    The texts are chosen by a hash. Rows without text or label are left out; unless both labels
    occur, there is no model.
    """
    rows = labelled.select(
        quoted(text_col).alias("text"), quoted(label_col).cast("int").alias("label")
    ).where("text is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = {label: min(1.0, sample * SAMPLE_SHARE[label] / n) for label, n in sizes.items()}
    wanted = [F.lit(x) for pair in share.items() for x in pair]
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    # The first bound needs no label, so Spark applies it to the texts before they meet their labels.
    chosen = rows.where(place < max(share.values()))
    chosen = chosen.where(place < F.create_map(*wanted)[F.col("label")]).distinct()
    chosen = chosen.orderBy(F.xxhash64("text"), "label").collect()
    labels = np.array([r["label"] for r in chosen])
    weights = np.array([1 / share[label] for label in labels])
    return fit([r["text"] for r in chosen], labels, weights, epochs)


def score_toxicity(
    df: DataFrame, network: Network | None, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (double, 0 to 1, higher: label 1 is likelier) and ``predicted`` (int).

    Null texts and texts without a word score 0, and so does every text without a model. Rows are
    independent of each other.
    """
    shared = df.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("score double, predicted int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            network = shared.value
            parts = [np.empty(0)]
            for first in range(0, len(texts), 1000):
                part = texts.iloc[first : first + 1000].tolist()
                parts.append(network.score(part) if network else np.zeros(len(part)))
            scores = np.concatenate(parts)
            yield pd.DataFrame({"score": scores, "predicted": (scores >= threshold).astype(int)})

    return with_fields(df, scored(quoted(text_col)), ["score", "predicted"])
