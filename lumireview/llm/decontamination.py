"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over neighbouring words: it hashes the words under its ones and
ignores those under its zeros, so a passage still hits after words in the ignored places were
exchanged. The masks are slid over all documents and all benchmark items, and the two sides are
joined on the hashes. At every hit, item and document are laid over each other, and the overlap
counts if enough words agree.

The benchmark is the small side. It is joined in blocks of bounded size, each sent to all tasks,
so documents are never shuffled and a passage found in very many of them causes no skew. A larger
benchmark only means more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted
from lumireview.llm.words import mix, word_hashes

#: The seeds: words under a 1 are hashed, those under a 0 may differ. Whichever fifth of the words is
#: exchanged in an item of 13 to 20 words, one of the seeds still hits.
MASKS = ("11101101", "110010110011", "1011100010101", "111010010111", "111101")
#: An overlap counts from so many agreeing words, or if four fifths of the item's words agree.
OVERLAP_WORDS = 12
#: Within an overlap, a differing word weighs as much as so many agreeing ones.
DIFFERENCE = 2
#: Characters of benchmark text joined in one pass over the documents.
BLOCK_CHARS = 8_000_000


def words_needed(size: int) -> int:
    """Four fifths of an item's words, rounded up."""
    return -(-4 * size // 5)


def short_masks(size: int) -> set[tuple[int, ...]]:
    """Seeds that find an item of few words, whichever fifth of them is exchanged (under 5 words: none).

    The item is cut into two more parts than words may differ, so two parts always agree.
    """
    parts = np.array_split(np.arange(size), size - words_needed(size) + 2)
    pairs = (np.concatenate(pair) for pair in combinations(parts, 2))
    return {tuple((pair - pair[0]).tolist()) for pair in pairs}


def overlap(item: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best overlap when ``item`` is laid over ``words`` from place ``shift`` on.

    Returns the number of agreeing words and the first and last place of the overlap, which is
    the stretch with the highest sum of +1 for agreeing and ``-DIFFERENCE`` for differing words. If
    that is short but enough of the whole item agrees, the overlap is all of that.
    """
    first, last = max(0, -shift), min(len(item), len(words) - shift)
    same = item[first:last] == words[first + shift : last + shift]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -DIFFERENCE))])
    end = int((sums - np.minimum.accumulate(sums)).argmax())
    start = int(sums[: end + 1].argmin())
    begin = first + shift
    if same[start:end].sum() < OVERLAP_WORDS and same.sum() >= words_needed(len(item)):
        start, end = int(same.argmax()), len(same) - int(same[::-1].argmax())
    return int(same[start:end].sum()), begin + start, begin + end - 1


def changes(hashes: np.ndarray, starts: np.ndarray | list[int]) -> np.ndarray:
    """Where a hash differs from the one before; always so at the given places."""
    found = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=found[1:])
    starts = np.asarray(starts)
    found[starts[starts < len(hashes)]] = True
    return found


class Seeds:
    """The hashed seeds of a block of benchmark items, sorted for lookup."""

    def __init__(self, item_ids: list, texts: list[str]) -> None:
        words, ends = word_hashes(texts)
        self.item_ids = item_ids
        self.items = np.split(words, ends[:-1])
        spaced = [np.flatnonzero(np.frombuffer(m.encode(), np.uint8) == ord("1")) for m in MASKS]
        longest = max(map(len, MASKS))
        sizes = {len(w) for w in self.items if 0 < len(w) < longest}
        short = {size: short_masks(size) for size in sizes}
        more = sorted(set().union(*short.values()))
        self.masks = spaced + [np.array(mask) for mask in more]
        hashes, owners, places = [np.empty(0, np.uint64)], [], []
        for number, words in enumerate(self.items):
            own = short.get(len(words), ())
            for kind in range(len(self.masks)):
                if kind < len(MASKS) or more[kind - len(MASKS)] in own:
                    hashes.append(self.hashes(words, kind))
                    owners.append(np.full(len(hashes[-1]), number))
                    places.append(np.arange(len(hashes[-1])))
        found = np.concatenate(hashes)
        # Of equal hashes, those that don't repeat the place before them come first.
        fresh = np.concatenate([changes(part, [0]) for part in hashes])
        order = np.lexsort((~fresh, found))
        self.fresh = np.concatenate([[0], np.cumsum(fresh[order])])
        self.sorted = found[order]
        self.owners = np.concatenate(owners)[order] if owners else np.empty(0, np.int64)
        self.places = np.concatenate(places)[order] if places else np.empty(0, np.int64)
        self.bits = max(16, int(len(found) * 16).bit_length())
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[self._slots(found)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits)

    def hashes(self, words: np.ndarray, kind: int) -> np.ndarray:
        """Hash under one mask at each place of ``words`` where the mask fits."""
        mask = self.masks[kind]
        total = np.full(max(0, len(words) - int(mask[-1])), kind + 1, np.uint64)
        for place in mask:
            total *= np.uint64(0x9E3779B97F4A7C15)
            total += words[place : place + len(total)]
        return mix(total)

    def hits(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` and the matching seeds' numbers, at least one pair for each alignment.

        In a run of one repeated word, a hit inside the run on both sides lies on the same alignment as
        the hit one place before. Only hits where the run begins on either side are returned, so their
        number grows with the length of the runs and not with its square.
        """
        at, seeds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for kind in range(len(self.masks)):
            hashes = self.hashes(words, kind)
            places = np.flatnonzero(self.maybe[self._slots(hashes)])
            first = np.searchsorted(self.sorted, hashes[places], "left")
            last = np.searchsorted(self.sorted, hashes[places], "right")
            begins = changes(hashes, starts)[places]
            count = np.where(begins, last - first, self.fresh[last] - self.fresh[first])
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at.append(np.repeat(places, count))
            seeds.append(np.repeat(first, count) + offset)
        return np.concatenate(at), np.concatenate(seeds)

    def overlaps(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item number, agreeing words, first and last place) of each overlap."""
        words, ends = word_hashes(texts)
        starts = np.concatenate([[0], ends[:-1]])
        at, seeds = self.hits(words, starts)
        shifts = np.unique(
            np.stack(
                [
                    np.searchsorted(ends, at, side="right"),
                    self.owners[seeds],
                    at - self.places[seeds],
                ],
                axis=1,
            ),
            axis=0,
        )
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in shifts.tolist():
            own = words[starts[text] : ends[text]]
            found = overlap(self.items[item], own, shift - int(starts[text]))
            if found[0] >= min(OVERLAP_WORDS, words_needed(len(self.items[item]))):
                best[text, item] = max(best.get((text, item), found), found)
        for (text, item), found in best.items():
            yield text, item, *found


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages found in documents.

    One row for each document row and benchmark item that overlap: ``doc_id``, ``item_id``,
    ``words`` (agreeing words of the longest overlap), ``first_word`` and ``last_word`` (its place
    in the document, counted in words from 0). Texts without a word match nothing. Items of fewer than
    5 words match exactly, so leave out items that say nothing by themselves, such as one-word answers.
    Repeated rows are each reported, rows without an id under a null id.
    """
    documents = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text"))
    texts = items.select(quoted(item_text_col).alias("text")).where("text is not null")
    named = items.select(
        quoted(item_id_col).alias("item_id"), F.sha2(quoted(item_text_col), 256).alias("item")
    )
    found = text_overlaps(documents, texts).join(named, "item")
    return found.select("doc_id", "item_id", "words", "first_word", "last_word")


def text_overlaps(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Overlaps of documents (``doc_id``, ``text``) with benchmark texts (``text``).

    Each distinct benchmark text is searched once and named by its SHA-256 in ``item``.
    """
    spark = documents.sparkSession
    distinct = texts.distinct()
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item string, words int, first_word long, last_word long"
    chars = distinct.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1

    def join_block(block: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("text"), F.lit(blocks)) == block
        rows = distinct.where(mine).select(F.sha2("text", 256).alias("item"), "text").collect()
        shared = spark.sparkContext.broadcast(
            Seeds([r["item"] for r in rows], [r["text"] for r in rows])
        )

        def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seeds = shared.value
            for batch in batches:
                ids = batch["doc_id"].tolist()
                found = [
                    (ids[text], seeds.item_ids[item], *rest)
                    for text, item, *rest in seeds.overlaps(batch["text"].tolist())
                ]
                names = ["doc_id", "item", "words", "first_word", "last_word"]
                yield pd.DataFrame(found, columns=names)

        return documents.where("text is not null").mapInPandas(joined, schema)

    return reduce(DataFrame.unionByName, map(join_block, range(blocks)))


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Documents are told apart by id and text, so missing and repeated ids do no harm.
    """
    key = F.sha2(F.to_json(F.struct(quoted(id_col).alias("id"), F.col("text").alias("text"))), 256)
    documents = docs.select(key.alias("doc_id"), "text")
    texts = items.select("text").where("text is not null")
    leaked = text_overlaps(documents, texts).select(F.col("doc_id").alias("leaked_key")).distinct()
    return docs.join(leaked, key == leaked["leaked_key"], "left_anti")
