"""Masked pseudo-likelihood scores from a bidirectional window network.

The network predicts each word from the two words before and the two after it, never seeing the
word itself. The sum of these conditional log-probabilities over a text is its pseudo-log-likelihood:
fluent text scores high, noise scores low.

Everything is learned from the whole corpus. The vocabulary holds the commonest words of all
documents and grows with the square root of the corpus. The network predicts all rarer words as one
symbol; which of them it is costs the probability of its spelling, from the letter pairs of all rarer
words. So every word is charged for itself.

The output layer has two levels (a group of words, then a word of that group), so its cost grows
with the square root of the vocabulary. Common words are in small groups and rare ones in large groups,
which makes most words cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted, with_fields
from lumireview.llm.words import char_kinds, code_blocks, word_hashes, words_of

#: The least number of words in the vocabulary.
WORDS = 4096
#: A group that starts at the n-th commonest word has the square root of so many times n words.
GROUP_GROWTH = 30
OFFSETS = (-2, -1, 1, 2)
WIDTH = 24
#: Neighbouring words that are learned from in one step.
BATCH = 8192
SCORED = 1 << 15
RATE = 0.2
#: Training averages its copies of the network so many times.
ROUNDS = 4
#: Characters of text that a copy learns from in a round, for each word of the vocabulary.
PART_CHARS = 1000
#: Letter pairs that are kept; rarer ones are charged by their second letter alone.
PAIRS = 1 << 20
#: A letter's own frequency weighs as much as so many pairs seen.
BACKOFF = 5.0
LETTERS = 0x110000


class Spelling:
    """Probability of a word's letters, each given the one before; 0 stands for both word ends."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        before, letter = np.divmod(pairs, LETTERS)
        seen = np.bincount(letter, counts, LETTERS) + 1
        own = seen / seen.sum()
        after = np.bincount(before, counts, LETTERS) + BACKOFF
        self.letters = np.log(own).astype(np.float32)
        self.unseen = np.log(BACKOFF / after).astype(np.float32)
        order = np.argsort(pairs)
        chance = (counts + BACKOFF * own[letter]) / after[before]
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.chances = np.append(np.log(chance)[order], 0).astype(np.float32)

    def log_probabilities(self, pairs: np.ndarray) -> np.ndarray:
        """Log-probability of the second letter of each pair."""
        before, letter = np.divmod(pairs, LETTERS)
        place = np.searchsorted(self.pairs, pairs)
        backed = self.unseen[before] + self.letters[letter]
        return np.where(self.pairs[place] == pairs, self.chances[place], backed)


def letter_pairs(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter pairs of the words that start at some places, end marks included, and their numbers."""
    letters = np.where(char_kinds(codes) != 0, codes, 0).astype(np.int64)
    gaps = np.flatnonzero(letters == 0)
    sizes = gaps[np.searchsorted(gaps, starts)] - starts + 1
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
    before = np.where(at > 0, letters[at - 1], 0)
    return before * LETTERS + letters[at], ends


def group_starts(words: int) -> np.ndarray:
    """Where each group of words starts, by the words' numbers, and the number of words."""
    starts = [0]
    while starts[-1] < words:
        starts.append(starts[-1] + int(np.sqrt(GROUP_GROWTH * (starts[-1] + GROUP_GROWTH))))
    return np.array([*starts[:-1], words])


@dataclass
class Vocabulary:
    """Hashes of the commonest words, sorted, with their numbers; 0 stands for all other words.

    ``counts`` has the occurrences by number.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    spelling: Spelling | None = None

    @property
    def border(self) -> int:
        return len(self.counts)

    def number(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[place] == words, self.numbers[place], 0)

    def encode(self, texts: list[str | None], spell: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of the texts, framed by two border marks each, and where the words stand.

        If wanted, also the log-probability of the spelling of each other word, in order.
        """
        numbers, spelled = [np.empty(0, np.int64)], [np.empty(0)]
        counts = np.zeros(len(texts), np.int64)
        for codes, owners, ends in code_blocks(texts):
            words, starts = words_of(codes)
            numbers.append(self.number(words))
            np.add.at(counts, owners, np.diff(np.searchsorted(starts, ends), prepend=0))
            other = starts[numbers[-1] == 0]
            if spell and len(other):
                pairs, stops = letter_pairs(codes, other)
                each = self.spelling.log_probabilities(pairs).astype(np.float64)
                spelled.append(np.add.reduceat(each, np.append(0, stops[:-1])))
        at = np.arange(counts.sum()) + np.repeat(2 * np.arange(1, len(texts) + 1), counts)
        framed = np.full(len(at) + 2 * len(texts) + 2, self.border, np.int64)
        framed[at] = np.concatenate(numbers)
        return framed, at, np.concatenate(spelled)

    def other_letters(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Letter pairs of the texts' other words, block by block."""
        for codes, _, _ in code_blocks(texts):
            words, starts = words_of(codes)
            yield letter_pairs(codes, starts[self.number(words) == 0])[0]


class Network:
    """All parameters as one matrix with rows of ``WIDTH`` numbers.

    For each row, ``squares`` sums up the squared slopes and ``seen`` the words it was learned from.

    The rows are the words and the border mark as neighbours, the weights of the ``OFFSETS``, the
    words as predictions, and their groups. The last number of a prediction's row is its bias.
    """

    def __init__(self, size: int, table: np.ndarray, squares: np.ndarray) -> None:
        self.size = size
        self.starts = group_starts(size)
        self.table = table
        self.squares = squares
        self.seen = np.zeros(len(table))
        self.context, self.offsets, self.words, self.groups = self._parts(table)

    @classmethod
    def untrained(cls, vocabulary: Vocabulary) -> Network:
        """A network that predicts each word by its frequency, whatever its neighbours."""
        size = vocabulary.border
        starts = group_starts(size)
        table = np.zeros((2 * size + len(OFFSETS) + len(starts), WIDTH), np.float32)
        network = cls(size, table, np.full(len(table), 0.1, np.float32))
        random = np.random.default_rng(5)
        network.context[:] = random.standard_normal(network.context.shape) * 0.3
        network.offsets[:] = 1 + random.standard_normal(network.offsets.shape) * 0.5
        counts = np.maximum(vocabulary.counts, 0.01)
        of_group = np.add.reduceat(counts, starts[:-1])
        network.words[:, -1] = np.log(counts / np.repeat(of_group, np.diff(starts)))
        network.groups[:, -1] = np.log(of_group / counts.sum())
        return network

    def __reduce__(self) -> tuple:
        return Network, (self.size, self.table, self.squares)

    def _parts(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the four kinds of rows."""
        return tuple(np.split(table, np.cumsum([self.size + 1, len(OFFSETS), self.size])))

    def log_probabilities(self, framed: np.ndarray) -> np.ndarray:
        """Log-probability of each word in a framed text, given its neighbours."""
        parts = range(2, len(framed) - 2, SCORED)
        found = [self._step(framed[i - 2 : i + SCORED + 2], None) for i in parts]
        return np.concatenate([np.empty(0, np.float32), *found])

    def learn(self, framed: np.ndarray, rate: float = RATE) -> None:
        """One pass over all words of a framed text with Adagrad."""
        for first in range(2, len(framed) - 2, BATCH):
            self._step(framed[first - 2 : first + BATCH + 2], rate)

    def _step(self, framed: np.ndarray, rate: float | None) -> np.ndarray:
        """Log-probabilities of all words but the outer two on each side; learns if there is a rate."""
        at = np.flatnonzero(framed[2:-2] != self.size)
        if not len(at):
            return np.empty(0, np.float32)
        order = np.argsort(framed[at + 2], kind="stable")
        target = framed[at + 2][order]
        group = np.searchsorted(self.starts, target, side="right") - 1
        member = target - self.starts[group]
        near = self.context[framed]
        count = len(framed) - 4
        sides = [slice(2 + offset, 2 + offset + count) for offset in OFFSETS]
        total = near[sides[0]] * self.offsets[0]
        for side, weights in zip(sides[1:], self.offsets[1:], strict=True):
            total += near[side] * weights
        hidden = np.tanh(total[at[order]])
        hidden[:, -1] = 1  # for the biases
        shares, found = _softmax(hidden @ self.groups.T, group, bool(rate))
        if rate:
            shares[np.arange(len(at)), group] -= 1
            back = shares @ self.groups
            slope = shares.T @ hidden
            squares, seen = self._parts(self.squares), self._parts(self.seen)
            self._change(self.groups, slope, squares[3], rate)
            seen[1][:] += len(at)
            seen[3][:] += len(at)
        numbers, firsts = np.unique(group, return_index=True)
        for number, first, last in zip(numbers, firsts, [*firsts[1:], len(at)], strict=True):
            part = slice(first, last)
            block = slice(self.starts[number], self.starts[number + 1])
            words = self.words[block]
            shares, within = _softmax(hidden[part] @ words.T, member[part], bool(rate))
            found[part] += within
            if rate:
                shares[np.arange(last - first), member[part]] -= 1
                back[part] += shares @ words
                self._change(words, shares.T @ hidden[part], squares[2][block], rate)
                seen[2][block] += last - first
        result = np.empty(len(at), np.float32)
        result[order] = found
        if rate:
            back *= 1 - hidden**2  # 0 for the biases
            slope = np.zeros((count, WIDTH), np.float32)
            slope[at[order]] = back
            inputs = np.zeros(near.shape, np.float32)
            weights = np.empty_like(self.offsets)
            for number, side in enumerate(sides):
                inputs[side] += slope * self.offsets[number]
                weights[number] = np.einsum("ij,ij->j", slope, near[side])
            self._change(self.offsets, weights, squares[1], rate)
            order = np.argsort(framed, kind="stable")
            rows, firsts, counts = np.unique(framed[order], return_index=True, return_counts=True)
            slope = np.add.reduceat(inputs[order], firsts, axis=0)
            squares[0][rows] += np.einsum("ij,ij->i", slope, slope) / WIDTH
            self.context[rows] -= rate * slope / np.sqrt(squares[0][rows])[:, None]
            seen[0][rows] += counts
        return result

    @staticmethod
    def _change(rows: np.ndarray, slope: np.ndarray, squares: np.ndarray, rate: float) -> None:
        squares += np.einsum("ij,ij->i", slope, slope) / WIDTH
        rows -= rate * slope / np.sqrt(squares)[:, None]


def _softmax(logits: np.ndarray, target: np.ndarray, all_shares: bool) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (if wanted; else out of scale), and the log-probability of each row's target."""
    logits -= logits.max(axis=1, keepdims=True)
    found = logits[np.arange(len(logits)), target]
    np.exp(logits, out=logits)
    total = logits @ np.ones((logits.shape[1], 1), np.float32)
    if all_shares:
        logits /= total
    return logits, found - np.log(total[:, 0])


def common_words(texts: DataFrame, chars: int) -> Vocabulary:
    """The commonest words of all texts, about the square root of their characters in number.

    Ties go to the smaller hash. All other words are learned by their spelling.
    """
    size = max(WORDS, int(np.ceil(chars**0.5)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, count = np.unique(word_hashes(batch["text"].tolist())[0], return_counts=True)
            yield pd.DataFrame({"key": words.view(np.int64), "n": count})

    def most(function: Callable, number: int) -> tuple[np.ndarray, np.ndarray]:
        total = texts.mapInPandas(function, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        top = total.orderBy(F.desc("n"), "key").limit(number).toPandas()
        return top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)

    words, occurrences = most(counted, size - 1)
    hashes = words.view(np.uint64)
    order = np.argsort(hashes)
    counts = np.zeros(size)
    counts[1 : len(words) + 1] = occurrences
    vocabulary = Vocabulary(hashes[order], order + 1, counts)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs in shared.value.other_letters(batch["text"].tolist()):
                keys, count = np.unique(pairs, return_counts=True)
                yield pd.DataFrame({"key": keys, "n": count})

    pairs, seen = most(paired, PAIRS)
    last = pairs % LETTERS == 0  # one for each word
    return replace(
        vocabulary,
        counts=np.append(seen[last].sum(), counts[1:]),
        spelling=Spelling(pairs, seen),
    )


def train(documents: DataFrame, text_col: str = "text") -> tuple[Vocabulary, Network]:
    """Learn vocabulary and network from all texts; without any word the network stays untrained.

    Each of the ``ROUNDS`` takes its share of the texts, dealt into parts whose size depends on the
    vocabulary alone, not on how the table is stored. Every part trains its own copy of the network,
    and the next round starts from their average. There, each row of parameters counts by the words
    it was learned from. Every word is learned from once, however large the corpus.
    """
    texts = documents.select(quoted(text_col).alias("text")).where("text is not null")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    vocabulary = common_words(texts, chars)
    network = Network.untrained(vocabulary)
    parts = int(np.ceil(chars / ROUNDS / (PART_CHARS * vocabulary.border))) or 1
    names = [f"v{i}" for i in range(WIDTH + 1)]
    schema = ", ".join(f"{name} double" for name in [*names, "seen"]) + ", place long"
    mean = [(F.sum(name) / F.sum("seen")).alias(name) for name in names]
    place = F.monotonically_increasing_id() + F.spark_partition_id()
    for number in range(ROUNDS):
        shared = documents.sparkSession.sparkContext.broadcast((vocabulary, network))

        def trained(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            vocabulary, start = shared.value
            own = Network(start.size, start.table.copy(), start.squares.copy())
            for batch in batches:
                framed, _, _ = vocabulary.encode(batch["text"].tolist())
                own.learn(framed)
            rows = np.flatnonzero(own.seen)
            seen = own.seen[rows]
            values = np.column_stack([own.table[rows], own.squares[rows]]) * seen[:, None]
            yield pd.DataFrame(values, columns=names).assign(place=rows, seen=seen)

        share = texts.where(place % ROUNDS == number).repartition(parts)
        rows = share.mapInPandas(trained, schema).groupBy("place").agg(*mean).toPandas()
        network.table[rows["place"]] = rows[names[:-1]]
        network.squares[rows["place"]] = rows[names[-1]]
        shared.unpersist()
    return vocabulary, network


def score_texts(
    df: DataFrame, vocabulary: Vocabulary, network: Network, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` (long), ``log_likelihood`` (double) and ``mean_log_likelihood`` (double).

    The sum and the mean run over all words of a text. Null texts and texts without a word have no
    words, sum 0 and a null mean. Rows are independent of each other.
    """
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, network))
    names = ["n_words", "log_likelihood", "mean_log_likelihood"]

    @F.pandas_udf("n_words long, log_likelihood double, mean_log_likelihood double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, network = shared.value
        for series in batches:
            texts = series.tolist()
            framed, at, spelled = vocabulary.encode(texts, spell=True)
            scores = network.log_probabilities(framed).astype(np.float64)
            scores[framed[at] == 0] += spelled
            text = np.cumsum(framed == vocabulary.border)[at] // 2 - 1
            count = np.bincount(text, minlength=len(texts))
            total = np.bincount(text, weights=scores, minlength=len(texts))
            mean = pd.Series(total / np.maximum(count, 1)).where(count > 0)
            yield pd.DataFrame(dict(zip(names, (count, total, mean), strict=True)))

    return with_fields(df, scored(quoted(text_col)), names)
