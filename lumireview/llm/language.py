"""Language identification with bit-sliced Bloom filters of character n-grams.

One Bloom filter per language holds the language's commonest n-grams. The filters are stored bit
by bit side by side: a slot holds one bit for every language, so the bitwise AND of an n-gram's
slots names all languages that contain it. Per language, the set bits are counted over a whole
text and corrected for the filter's false positives; the highest count decides.

The model learns from at most about ``docs_per_language`` distinct texts of each language, chosen
by a hash of the text, and keeps ``grams_per_language`` n-grams for each. An n-gram that is far
commoner in another language comes from quotations or wrong labels and is not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted, with_fields
from lumireview.llm.words import char_kinds, code_blocks, mix, window_hashes

GRAM = 4
PROBES = 3
UNKNOWN = "und"
SPACE = np.uint32(ord(" "))
#: A language keeps an n-gram whose share of documents is at least this part of the highest share.
FOREIGN = 0.2


def gram_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a block of characters, as hashes with the place where each starts.

    Everything but letters counts as a space; n-grams whose inner characters aren't letters
    say nothing about a language and are left out.
    """
    letters = char_kinds(codes) == 2
    plain = np.where(letters, codes, SPACE).astype(np.uint64)
    hashes = window_hashes(plain, GRAM)
    useful = np.ones(len(hashes), bool)
    for place in range(1, GRAM - 1):
        useful &= letters[place : place + len(hashes)]
    places = np.flatnonzero(useful)
    return hashes[places], places


@dataclass
class LanguageFilters:
    """The languages, commonest first, and their filters: ``slots[slot, byte]`` holds 8 languages."""

    languages: list[str]
    slots: np.ndarray
    false_positive: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters over hashed n-grams, sized so that about half of the fullest one's bits are set."""
        most = max((len(g) for g in grams.values()), default=0)
        size = 1 << max(10, int(np.ceil(np.log2(most * PROBES / np.log(2) + 1))))
        slots = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
        for number, language in enumerate(languages):
            bit = np.uint8(128 >> number % 8)
            for slot in _slots(grams.get(language, np.empty(0, np.uint64)), size):
                slots[slot, number // 8] |= bit
        fill = np.unpackbits(slots, axis=1)[:, : len(languages)].mean(axis=0)
        return cls(languages, slots, fill**PROBES)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram the bits of all languages that contain it."""
        first, *rest = _slots(hashes, len(self.slots))
        found = self.slots[first]
        for slot in rest:
            found &= self.slots[slot]
        return found

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: n-grams of each language, all n-grams, and whether it has any letter."""
        width = 8 * self.slots.shape[1]
        hits = np.zeros((len(texts), width), np.int64)
        total = np.zeros(len(texts), np.int64)
        lettered = np.zeros(len(texts), bool)
        for codes, owners, ends in code_blocks(texts):
            hashes, places = gram_hashes(codes)
            borders = np.searchsorted(places, ends)
            sizes = np.diff(borders, prepend=0)
            np.add.at(total, owners, sizes)
            any_letter = np.flatnonzero(char_kinds(codes) == 2)
            with_letters = np.diff(np.searchsorted(any_letter, ends), prepend=0) > 0
            lettered[owners[with_letters]] = True
            full = sizes > 0
            if full.any():
                bits = np.unpackbits(self.lookup(hashes), axis=1)
                starts = (borders - sizes)[full]
                np.add.at(hits, owners[full], np.add.reduceat(bits, starts, axis=0, dtype=np.int64))
        return hits[:, : len(self.languages)], total, lettered

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the corrected share of its n-grams which that one has."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        hits, total, lettered = self.counts(texts)
        noise = total[:, None] * self.false_positive
        real = np.clip((hits - noise) / (1 - np.minimum(self.false_positive, 0.99)), 0, None)
        best = real.argmax(axis=1)  # the commoner language wins a tie
        score = np.minimum(1, real[np.arange(len(texts)), best] / np.maximum(total, 1))
        named = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
        return named, np.where(lettered, score, 0.0)


def _slots(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each hashed n-gram, one array per probe."""
    step = mix(hashes) | np.uint64(1)
    mask = np.uint64(size - 1)
    return [((hashes + np.uint64(i) * step) & mask).astype(np.int64) for i in range(PROBES)]


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 3000,
    grams_per_language: int = 20_000,
) -> LanguageFilters:
    """Learn the filters from the rows that have both a text and a language.

    Without such rows the model knows no language and answers ``und`` for every text.
    """
    rows = labelled.select(quoted(text_col).alias("text"), quoted(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilters.build([], {})
    share = F.create_map(
        *[F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])]
    )
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(place < share[F.col("lang")]).dropDuplicates(["lang", "text"])

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = [np.empty(0, np.uint64)]
                for text in texts:
                    grams = [gram_hashes(codes)[0] for codes, _, _ in code_blocks([text])]
                    if grams:
                        seen.append(np.unique(np.concatenate(grams)))
                values, docs = np.unique(np.concatenate(seen), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values.view(np.int64), "docs": docs})

    counted = (
        sample.mapInPandas(document_counts, "lang string, gram long, docs long")
        .groupBy("lang", "gram")
        .agg(F.sum("docs").alias("docs"))
    )
    texts = F.create_map(
        *[F.lit(x) for lang in languages for x in (lang, min(docs_per_language, sizes[lang]))]
    )
    own = counted.withColumn("share", F.col("docs") / texts[F.col("lang")]).withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("docs"), "gram")
    kept = (
        own.where(F.col("share") >= FOREIGN * F.col("highest"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= grams_per_language)
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
        .collect()
    )
    grams = {r["lang"]: np.array(r["grams"], np.int64).view(np.uint64) for r in kept}
    return LanguageFilters.build(languages, grams)


def identify(df: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` (string) and ``score`` (double, 0 to 1) to each row.

    The score is the share of the text's n-grams that its language contains. Null texts and texts
    without a letter are ``und`` with score 0. Rows are independent of each other.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return with_fields(df, predicted(quoted(text_col)), ["lang_pred", "score"])
