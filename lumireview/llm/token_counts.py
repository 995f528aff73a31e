"""Token counts under a unigram vocabulary, from one trie for all words of a task.

A unigram tokeniser splits each word into the pieces with the highest sum of log-probabilities.
The best split of a word's first characters doesn't depend on what follows. So distinct words are
inserted in a trie whose nodes store the best score and its number of pieces: words with a
common beginning share that part of the work, and the last node of a word holds its token count.

Vocabularies that were learned by merging list their pieces by rank, not by probability. The
log-probability of a piece then follows Zipf's law from its rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted, with_fields

#: SentencePiece writes the white space before a word as this character.
WORD_START = "▁"
#: What a character outside the vocabulary costs more than the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
#: Nodes and words held at once; beyond that, a task starts a new trie.
MAX_NODES = 400_000
MAX_WORDS = 200_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a SentencePiece vocabulary file, by its rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(ordinary) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ordinary, 1)}


class WordTrie(dict):
    """Maps words to their token counts; missing words are inserted and counted."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        # Ends of pieces that aren't pieces themselves show where a longer match may still follow.
        ends = {piece[start:] for piece in scores for start in range(1, len(piece))}
        self.scores = dict.fromkeys(ends, -math.inf) | scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0]
        self.pieces = [0]

    def __missing__(self, word: str) -> int:
        if len(self.best) > MAX_NODES or len(self) > MAX_WORDS:
            self.restart()
        marked = WORD_START + word
        path = [0]
        for end, char in enumerate(marked, 1):
            node = self.children.get((path[-1], char))
            if node is None:
                node = self.children[path[-1], char] = len(self.best)
                self.add_node(marked, end, path)
            path.append(node)
        count = self.pieces[path[-1]]
        if len(word) <= 100:
            self[word] = count
        return count

    def add_node(self, word: str, end: int, path: list[int]) -> None:
        """Store the best split of ``word[:end]``, whose shorter beginnings lie on ``path``."""
        best, pieces = -math.inf, 0
        for start in range(end - 1, -1, -1):
            score = self.scores.get(word[start:end])
            if score is None:
                break
            if (total := self.best[path[start]] + score) > best:
                best, pieces = total, self.pieces[path[start]] + 1
        if self.scores.get(word[end - 1], -math.inf) == -math.inf:  # such a character is spelled out in bytes
            total = self.best[path[end - 1]] + self.unknown
            if total > best:
                size = len(word[end - 1].encode("utf-8", "replace"))
                best, pieces = total, self.pieces[path[end - 1]] + size
        self.best.append(best)
        self.pieces.append(pieces)

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, text.split())) if text else 0


def count_tokens(df: DataFrame, scores: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), the number of tokens of each text.

    White space only separates words. Null texts and texts without a word have 0 tokens. Rows are
    independent of each other.
    """
    shared = df.sparkSession.sparkContext.broadcast(scores)

    @F.pandas_udf("n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = WordTrie(shared.value)
        for texts in batches:
            yield pd.DataFrame({"n_tokens": [trie.count(text) for text in texts]})

    return with_fields(df, counted(quoted(text_col)), ["n_tokens"])
