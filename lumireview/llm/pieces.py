"""SentencePiece BPE: one table of distinct marked words, ids joined back by position.

SentencePiece writes white space as a marker in front of the word that follows. Where no piece of a
vocabulary holds a marker after another character, merges never reach from one marked word into
the next. A text is therefore cut before its markers, and each distinct marked word is merged only
once: a table that lives as long as the task keeps its ids. The ids of a text are those of its words,
in the order of the words.

Null texts encode like empty ones, to the begin and end ids alone. Rows are independent: repeated
rows give repeated results, and an empty table gives an empty table.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import re
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.bpe import RESULT_ROWS, unpack
from lumireview.llm.columns import quoted, with_fields

#: The marker that stands for a space.
MARK = "▁"
#: A word with the spaces before it; spaces at the end of a text stand alone.
SPACED_WORDS = re.compile(" *[^ ]+| +")
WORD_BORDER = re.compile("(?<=[^ ]) ")
#: Characters whose words are listed at once.
CUT_CHARS = 1 << 20
#: Words of up to so many characters are merged together, so many at a time.
SHORT_CHARS = 24
TOGETHER = 4096
#: Longer words are merged anew each time, so that the table stays small.
TABLE_CHARS = 100
TABLE_WORDS = 400_000
#: Words that are looked up at once.
WAITING_WORDS = 200_000
NEVER = np.iinfo(np.int32).max


def marked_words(text: str | None) -> Iterator[list[str]]:
    """Lists of a text's words in order; of the spaces before a word, the first one is left out."""
    text = (text or "").replace(MARK, " ")
    start = 0 if text else 1
    while start <= len(text):
        border = WORD_BORDER.search(text, start + CUT_CHARS)
        stop = border.start() if border else len(text)
        part = text[start:stop]
        words = part.split(" ")
        if "" in words:  # several spaces in a row
            words = [word[1:] for word in SPACED_WORDS.findall(" " + part)]
        yield words
        start = stop + 1


class PieceVocabulary:
    """Pieces of a SentencePiece BPE vocabulary with byte fallback and a leading marker.

    ``order`` says when a pair is merged (smallest first), ``ids`` holds the id of each piece, and
    ``surfaces`` the bytes that each id decodes to.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        self.surfaces: list[bytes] = []
        self.begin, self.end = model.bos_id(), model.eos_id()
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number).replace(MARK, " ")
            surface = piece.encode()
            if model.is_byte(number):
                value = int(piece[1:-1], 16)
                self.bytes[value] = number
                surface = bytes([value])
            elif model.is_control(number):
                surface = b""
            elif model.is_unknown(number):
                surface = model.decode([number]).encode()
            elif WORD_BORDER.search(piece):
                raise ValueError(f"piece {piece!r} crosses a white space marker")
            else:
                scores[piece] = model.get_score(number)
                self.ids[piece] = number
            self.surfaces.append(surface)
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {piece: ranks[score] for piece, score in scores.items()}

    @functools.cached_property
    def offsets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, with each id's start and length."""
        lengths = np.fromiter(map(len, self.surfaces), np.int64, len(self.surfaces))
        table = np.frombuffer(b"".join(self.surfaces), np.uint8)
        return table, np.cumsum(lengths) - lengths, lengths

    @functools.cached_property
    def letters(self) -> np.ndarray:
        """The id of each character; -1 for those that are spelled out in several bytes."""
        table = np.full(0x110000, -1, np.int64)
        table[:128] = self.bytes[:128]
        for piece, number in self.ids.items():
            if len(piece) == 1:
                table[ord(piece)] = number
        return table

    @functools.cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of ids that can be merged (sorted, as one number), with their order and result."""
        found = [
            (self.ids[piece[:cut]] * len(self.surfaces) + self.ids[piece[cut:]], self.order[piece], number)
            for piece, number in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        ]
        table = np.array([*sorted(found), (np.iinfo(np.int64).max, NEVER, -1)])
        return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the best pair is merged, then the leftmost, until none is left."""
        order = self.order
        symbols = list(word)
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = map(str.__add__, symbols, symbols[1:])
        queue = [(order[pair], at, pair) for at, pair in enumerate(pairs) if pair in order]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if not symbols[left] or right == size or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged with another neighbour
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
            for first, second in ((before[left], left), (left, following)):
                if first >= 0 and second < size:
                    pair = symbols[first] + symbols[second]
                    if pair in order:
                        heapq.heappush(queue, (order[pair], first, pair))
        found = []
        for symbol in filter(None, symbols):
            number = self.ids.get(symbol)
            if number is None:  # a character that the vocabulary lacks
                found.extend(self.bytes[value] for value in symbol.encode("utf-8", "replace"))
            else:
                found.append(number)
        return found

    def merge_together(self, letters: np.ndarray) -> np.ndarray:
        """As ``merge``, for one word in each row, given as the ids of its characters; -1 fills up the rows.

        Every step merges one pair in each row.
        """
        keys, order, results = self.pairs

        def rank(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pair = np.where((left < 0) | (right < 0), -1, left * len(self.surfaces) + right)
            place = np.searchsorted(keys, pair)
            known = keys[place] == pair
            return np.where(known, order[place], NEVER), np.where(known, results[place], -1)

        symbols = np.pad(letters, ((0, 0), (1, 2)), constant_values=-1)
        done = symbols.copy()
        ranks, merged = rank(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(symbols))
        while True:
            at = ranks.argmin(axis=1)
            more = ranks[np.arange(len(at)), at] < NEVER
            if not more.all():
                done[rows[~more], : symbols.shape[1]] = symbols[~more]
                done[rows[~more], symbols.shape[1] :] = -1
                symbols, ranks, merged, rows, at = (x[more] for x in (symbols, ranks, merged, rows, at))
            if not len(rows):
                return done
            each = np.arange(len(rows))
            symbols[each, at] = merged[each, at]
            # What follows the pair moves up by one place.
            places = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, places + (places > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, places[:-1] + (places[:-1] > at[:, None]), axis=1)
            merged = np.take_along_axis(merged, places[:-1] + (places[:-1] > at[:, None]), axis=1)
            for left in (at - 1, at):
                ranks[each, left], merged[each, left] = rank(symbols[each, left], symbols[each, left + 1])


class WordTable(dict):
    """Packed ids of each distinct marked word."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.merge(" " + word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= TABLE_CHARS:
            self[word] = packed
        return packed

    def add(self, words: Iterable[str]) -> None:
        """Merge all short words that the table lacks."""
        short = sorted({w for w in words if len(w) < SHORT_CHARS} - self.keys(), key=len)
        for first in range(0, len(short), TOGETHER):
            some = short[first : first + TOGETHER]
            width = len(some[-1]) + 1
            joined = "".join((" " + word).ljust(width, "\0") for word in some)
            codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            letters = self.vocabulary.letters[codes].reshape(len(some), width)
            sizes = np.fromiter(map(len, some), np.int64, len(some)) + 1
            inside = np.arange(width) < sizes[:, None]
            known = ((letters >= 0) | ~inside).all(axis=1)
            ids = self.vocabulary.merge_together(np.where(inside, letters, -1)[known])
            ends = np.cumsum((ids >= 0).sum(axis=1)) * 4
            packed = ids[ids >= 0].astype("<u4").tobytes()
            start = 0
            for word, end in zip(itertools.compress(some, known), ends.tolist(), strict=True):
                self[word] = packed[start:end]
                start = end

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """For each text: begin id, the ids of all words in order, end id."""
        out = [[struct.pack("<I", self.vocabulary.begin)] for _ in texts]
        lists = ((number, words) for number, text in enumerate(texts) for words in marked_words(text))
        waiting, count = [], 0
        for number, words in itertools.chain(lists, [(None, [])]):
            waiting.append((number, words))
            count += len(words)
            if count < WAITING_WORDS and number is not None:
                continue
            if len(self) >= TABLE_WORDS:
                self.clear()
            self.add(itertools.chain.from_iterable(words for _, words in waiting))
            for owner, words in waiting:
                if words:
                    out[owner].append(b"".join(map(self.__getitem__, words)))
            waiting, count = [], 0
        end = struct.pack("<I", self.vocabulary.end)
        return [b"".join([*parts, end]) for parts in out]


def encode(df: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) and ``ids`` (binary, little-endian unsigned 32-bit) to each row."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, ids binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(shared.value)
        for texts in batches:
            for first in range(0, len(texts), RESULT_ROWS):
                packed = table.encode(texts.iloc[first : first + RESULT_ROWS])
                yield pd.DataFrame({"n_tokens": [len(p) // 4 for p in packed], "ids": packed})

    return with_fields(df, encoded(quoted(text_col)), ["n_tokens", "ids"])


def decode(df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "ids") -> DataFrame:
    """Add the text of each row's packed ids as ``decoded``; null ids give an empty text.

    The marker that encoding puts before a text isn't part of it. Bytes that aren't UTF-8 become
    U+FFFD.
    """
    leading = {number for piece, number in vocabulary.ids.items() if piece.startswith(" ")}
    shared = df.sparkSession.sparkContext.broadcast((vocabulary.offsets, leading))

    def text_of(packed: bytes | None) -> str:
        offsets, marked = shared.value
        lengths = offsets[2]
        heads = np.frombuffer(packed or b"", "<u4")
        first = next((number for number in heads.tolist()[:8] if lengths[number]), None)
        return unpack(packed, offsets)[first in marked :]

    @F.pandas_udf("decoded string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for packed in batches:
            for first in range(0, len(packed), RESULT_ROWS):
                part = packed.iloc[first : first + RESULT_ROWS]
                yield pd.DataFrame({"decoded": [text_of(ids) for ids in part]})

    return with_fields(df, decoded(quoted(ids_col)), ["decoded"])
