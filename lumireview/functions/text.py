"""Word segmentation for review text, query text and product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters and digits, optionally joined by an apostrophe, a right
# single quotation mark or a period ("it's", "5.5"); everything else separates tokens.
# Possessive quantifiers keep the matcher from remembering every step of a very long token.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['’.][\p{L}\p{N}]++)*+"

# English stop words removed before stemming (the standard 33-word English list).
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these",
    "they", "this", "to", "was", "will", "with",
)


def word_tokens(c: Column | str) -> Column:
    """Lower-cased word tokens of a text column, in order; NULL text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def _without_stop_words(stop_words: tuple[str, ...]) -> str:
    """TOKEN_PATTERN restricted to tokens that are not stop words.

    A match may not start right after a letter or digit (a token never does), and a negative
    lookahead refuses a start where the whole token would be one of the stop words. The
    remaining matches are exactly the tokens of TOKEN_PATTERN minus the stop words.
    """
    word_char = r"[\p{L}\p{N}]"
    token_end = rf"(?!{word_char}|['’.]{word_char})"
    stops = "|".join(sorted(stop_words, key=lambda w: (-len(w), w)))
    return rf"(?<!{word_char})(?!(?:{stops}){token_end}){TOKEN_PATTERN}"


CONTENT_TOKEN_PATTERN = _without_stop_words(STOP_WORDS)


def content_tokens(c: Column | str, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Word tokens with stop words removed, in order; NULL text gives NULL.

    Stop words are skipped by the regular expression itself, so the whole step is one
    JVM-side expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    pattern = CONTENT_TOKEN_PATTERN if stop_words == STOP_WORDS else _without_stop_words(stop_words)
    return F.regexp_extract_all(F.lower(col), F.lit(pattern), 0)
