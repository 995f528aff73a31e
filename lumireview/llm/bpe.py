"""Byte-level BPE: exact encoding by backtracking, decoding through an offset table.

The merge procedure of BPE keeps two neighbouring tokens apart exactly when merging their joined
bytes would give back the same two tokens. An encoding whose neighbours are all compatible in this
sense is the one that merging produces. The encoder therefore takes the longest token at each
place (found for all places in one pass of an Aho-Corasick automaton), checks it against its left
neighbour, and falls back to shorter tokens, or one token back, where the pair is incompatible.
Each place is given up at most once, so the time grows linearly with the length.

Null texts encode like empty ones, to no tokens. Rows are independent: repeated rows give
repeated results, and an empty table gives an empty table.
"""

from __future__ import annotations

import functools
import json
import struct
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted, with_fields

#: How byte-level BPE vocabularies split a text before merging; the commonest kind comes first.
PRETOKENS = regex.compile(
    r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A single space after a character that isn't white space always starts a pre-token.
SAFE_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
CUT_CHARS = 1 << 20
CACHED_PRETOKENS = 250_000
CACHED_PAIRS = 1_000_000
DECODE_TOKENS = 1 << 20
#: Rows whose results a task holds before it hands them back.
RESULT_ROWS = 500


def _byte_letters() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte value."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge rules and special tokens of a byte-level BPE vocabulary."""

    def __init__(
        self, tokens: dict[bytes, int], merges: list[tuple[int, int, int]], special: dict[str, int]
    ) -> None:
        self.tokens = tokens
        self.merges = merges
        self.special = special

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a ``tokenizer.json`` file that holds a byte-level BPE model."""
        content = json.loads(Path(path).read_text(encoding="utf-8"))
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = content["model"]["vocab"]
        merges = []
        for rule in content["model"]["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            merges.append((vocab[left], vocab[right], vocab[left + right]))
        special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        tokens = {as_bytes(t): i for t, i in vocab.items() if t not in special}
        return cls(tokens, merges, special)

    @functools.cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    @functools.cached_property
    def offsets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token bytes in a row, with each token's start and length."""
        by_id = {i: t for t, i in self.tokens.items()}
        by_id |= {i: s.encode() for s, i in self.special.items()}
        ordered = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
        lengths = np.fromiter(map(len, ordered), np.int64, len(ordered))
        return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum(lengths) - lengths, lengths

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("tokens", "merges", "special")}


class Encoder(dict):
    """Maps each pre-token to its token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.length = {i: len(t) for t, i in vocabulary.tokens.items()}
        self.born = {}
        self.halves = {}
        self.merged = {}
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            self.born.setdefault(token, rank)
            self.halves.setdefault(token, (left, right))
            self.merged.setdefault((left, right), rank)
        self.shorter = {}
        self.matcher = ahocorasick.Automaton()
        for token, number in vocabulary.tokens.items():
            self.matcher.add_word(token.decode("latin-1"), (number, len(token)))
            ends = range(len(token) - 1, 0, -1)
            self.shorter[number] = next(
                (vocabulary.tokens[token[:n]] for n in ends if token[:n] in vocabulary.tokens), None
            )
        self.matcher.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.special = {s: np.uint32(i).tobytes() for s, i in vocabulary.special.items()}
        parts = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(parts)})") if parts else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between these two tokens.

        Goes back through the merges that built both tokens, latest first, and looks for a
        moment at which the two pieces at the border would have been merged with each other.
        """
        last = len(self.merged)
        left_used = right_used = last
        while True:
            rank = self.merged.get((left, right), last)
            if rank < left_used and rank <= right_used and rank < last:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born:
                left_used, left = left_born, self.halves[left][1]
            else:
                right_used, right = right_born, self.halves[right][0]

    def ids(self, word: bytes) -> list[int]:
        """Token ids of one pre-token."""
        size = len(word)
        longest = [0] * (size + 1)
        for end, (token, length) in self.matcher.iter(word.decode("latin-1")):
            longest[end - length + 1] = token  # later ends are longer
        lengths, shorter, pairs = self.length, self.shorter, self.pairs
        found: list[int] = []
        dead = set()  # places from which the rest can't be encoded
        at, token, left = 0, longest[0], None
        while at < size:
            end = at + lengths[token]
            fits = end not in dead
            if fits and left is not None:
                fits = pairs.get((left, token))
                if fits is None:
                    fits = pairs[left, token] = self.compatible(left, token)
            if fits:
                found.append(token)
                at, left = end, token
                token = longest[at]
            elif (fallback := shorter[token]) is not None:
                token = fallback
            else:
                dead.add(at)
                token = found.pop()
                at -= lengths[token]
                left = found[-1] if found else None
        return found

    def __missing__(self, pretoken: str) -> bytes:
        packed = self.older.get(pretoken)
        if packed is None:
            ids = self.ids(pretoken.encode("utf-8", "replace"))
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pretoken) <= 100:
            if len(self) >= CACHED_PRETOKENS:  # what is in use moves on, the rest goes
                self.older = dict(self)
                self.clear()
            self[pretoken] = packed
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        return packed

    def pack(self, text: str | None) -> bytes:
        """Token ids of a whole text; special tokens written out in it become their own ids."""
        if not text:
            return b""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            start = 0
            while start < len(part):
                cut = SAFE_CUT.search(part, start + CUT_CHARS) if len(part) > CUT_CHARS else None
                stop = cut.start() if cut else len(part)
                out.extend(map(self.__getitem__, PRETOKENS.findall(part, start, stop)))
                start = stop
        return b"".join(out)


def unpack(packed: bytes | None, offsets: tuple[np.ndarray, np.ndarray, np.ndarray]) -> str:
    """The text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
    table, starts, lengths = offsets
    ids = np.frombuffer(packed or b"", "<u4")
    out = []
    for first in range(0, len(ids), DECODE_TOKENS):
        some = ids[first : first + DECODE_TOKENS]
        sizes = lengths[some]
        shift = starts[some] - (np.cumsum(sizes) - sizes)
        out.append(table[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
    return b"".join(out).decode("utf-8", "replace")


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller batches, so that a task never holds many results at once."""
    for batch in batches:
        for first in range(0, len(batch), RESULT_ROWS):
            yield batch.iloc[first : first + RESULT_ROWS]


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) and ``ids`` (binary, little-endian unsigned 32-bit) to each row."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, ids binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared.value.encoder
        for texts in _parts(batches):
            packed = [encoder.pack(text) for text in texts]
            yield pd.DataFrame({"n_tokens": [len(p) // 4 for p in packed], "ids": packed})

    return with_fields(df, encoded(quoted(text_col)), ["n_tokens", "ids"])


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add the text of each row's packed token ids as ``decoded``; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.offsets)

    @F.pandas_udf("decoded string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for packed in _parts(batches):
            yield pd.DataFrame({"decoded": [unpack(p, shared.value) for p in packed]})

    return with_fields(df, decoded(quoted(ids_col)), ["decoded"])
