"""Words and character n-grams of whole texts as arrays of 64-bit hashes.

A word is a longest run of letters, digits and combining marks, compared in lower case. Texts are
hashed in blocks of at most ``BLOCK_CHARS`` characters, so the memory needed does not depend
on the length of a text.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _MIX2
    return values ^ (values >> np.uint64(31))


@functools.cache
def _letter_table() -> np.ndarray:
    """For each code point: 2 a letter, 1 a digit or combining mark, 0 anything else."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LNM":
            table[code] = 2 if kind == "L" else 1
    return table


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for each place in a block."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(BLOCK_CHARS + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def char_kinds(codes: np.ndarray) -> np.ndarray:
    """2 for letters, 1 for digits and marks, 0 for other characters."""
    return _letter_table()[codes]


def code_blocks(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (code points, text numbers, piece ends) for the lower-cased texts, block by block.

    Every piece ends with a NUL, which belongs to no word. A text longer than a block is cut at a
    space; only a word that fills a whole block is cut itself.
    """
    pieces: list[str] = []
    owners: list[int] = []
    size = 0
    room = BLOCK_CHARS - 1
    for number, text in enumerate(texts):
        if not text:
            continue
        text = text.lower()
        start = 0
        while start < len(text):
            stop = min(len(text), start + room)
            if stop < len(text):
                space = text.rfind(" ", start, stop)
                stop = space + 1 if space > start else stop
            if size + stop - start + 1 > BLOCK_CHARS:
                yield _codes(pieces, owners)
                pieces, owners, size = [], [], 0
            pieces.append(text if stop - start == len(text) else text[start:stop])
            owners.append(number)
            size += stop - start + 1
            start = stop
    if pieces:
        yield _codes(pieces, owners)


def _codes(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    joined = "\0".join(pieces) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
    return codes, np.array(owners, np.int64), ends


def words_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in a block of characters, and where each word starts."""
    power, inverse = _powers()
    inside = np.zeros(len(codes) + 1, bool)
    np.not_equal(char_kinds(codes), 0, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    sums = np.empty(len(codes) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((codes + np.uint64(1)) * power[: len(codes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts]), starts


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words end in that array."""
    hashes: list[np.ndarray] = [np.empty(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for codes, owners, ends in code_blocks(texts):
        found, starts = words_of(codes)
        hashes.append(found)
        np.add.at(counts, owners, np.diff(np.searchsorted(starts, ends), prepend=0))
    return np.concatenate(hashes), np.cumsum(counts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words (also across text ends)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total *= np.uint64(_BASE)
        total += words[place : place + count]
    return mix(total)
