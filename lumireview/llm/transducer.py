"""Minimal acyclic transducer: numbers sorted words in order, and finds them in running text.

Words with a common beginning share their first states, words with the same possible ends share
their last ones. Each edge carries how many words come before those that take it, so the sum along a
word's path is its place in the sorted list.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Separates terms in a text; no term holds it.
SPACE = 32


class Transducer:
    """States and edges; ``edges`` are sorted and hold the state and the next byte as one number."""

    def __init__(self, words: Iterable[bytes]) -> None:
        """Build from distinct words in ascending order, keeping only the last word's path open."""
        known: dict[tuple, int] = {}
        below: list[int] = []  # words from each state on
        final: list[bool] = []
        edges: list[tuple[int, int, int]] = []

        def close(ends: bool, following: list[tuple[int, int]]) -> int:
            """The state with these edges; equal states are one."""
            key = (ends, *following)
            state = known.get(key)
            if state is None:
                state = known[key] = len(below)
                count = int(ends)
                for byte, target in following:
                    edges.append((state << 8 | byte, target, count))
                    count += below[target]
                below.append(count)
                final.append(ends)
            return state

        path: list[list] = [[False, []]]
        last = b""
        for word in words:
            if word <= last:
                raise ValueError("words must be distinct and sorted")
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            for depth in range(len(last), shared, -1):
                path[depth - 1][1].append((last[depth - 1], close(*path.pop())))
            path.extend([False, []] for _ in range(len(word) - shared))
            path[-1][0] = True
            last = word
        for depth in range(len(last), 0, -1):
            path[depth - 1][1].append((last[depth - 1], close(*path.pop())))
        self.start = close(*path.pop())
        self.final = np.array(final)
        table = np.array([*sorted(edges), (np.iinfo(np.int64).max, 0, 0)], np.int64)
        self.edges, self.targets, self.before = (np.ascontiguousarray(column) for column in table.T)

    def follow(self, beginning: bytes) -> tuple[int, int] | None:
        """State and sum after a word's first bytes; None if no word begins like this."""
        state, total = self.start, 0
        for byte in beginning:
            edge = state << 8 | byte
            place = int(np.searchsorted(self.edges, edge))
            if self.edges[place] != edge:
                return None
            state, total = int(self.targets[place]), total + int(self.before[place])
        return state, total

    def find(
        self, text: np.ndarray, at: np.ndarray, states: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stream the terms that start at some places through the transducer, all side by side.

        Each term goes on from its own state and sum, up to the next space; the text ends with one.
        Returns which of the terms are words, and their places in the sorted list.
        """
        which = np.arange(len(at))
        found, places = [which[:0]], [which[:0]]
        while len(at):
            byte = text[at]
            words = (byte == SPACE) & self.final[states]
            found.append(which[words])
            places.append(totals[words])
            edge = states << 8 | byte
            place = np.searchsorted(self.edges, edge)
            more = np.flatnonzero((self.edges[place] == edge) & (byte != SPACE))
            place = place[more]
            which, at = which[more], at[more] + 1
            states, totals = self.targets[place], totals[more] + self.before[place]
        return np.concatenate(found), np.concatenate(places)
