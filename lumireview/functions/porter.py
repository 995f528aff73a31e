"""Porter's suffix-stripping stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980).

The algorithm is applied as published. Characters other than a-z are not vowels to it, so they
count as consonants and only suffix rules that match change such tokens. It runs on Spark
through ``stem_terms`` or ``stem_arrays``, once per distinct token rather than once per token occurrence.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """Which letters are consonants; a y is one at the start and after a vowel."""
    flags: list[bool] = []
    for ch in word:
        flags.append(ch not in _VOWELS and (ch != "y" or not flags or not flags[-1]))
    return flags


def _is_consonant(word: str, i: int) -> bool:
    return _consonants(word[: i + 1])[i]


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences."""
    m = 0
    prev_vowel = False
    for cons in _consonants(stem):
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _ends_double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _is_consonant(stem, len(stem) - 1)


def _ends_cvc(stem: str) -> bool:
    """*o: the stem ends consonant-vowel-consonant and the last consonant is not w, x or y."""
    if len(stem) < 3:
        return False
    n = len(stem)
    return (
        _is_consonant(stem, n - 3)
        and not _is_consonant(stem, n - 2)
        and _is_consonant(stem, n - 1)
        and stem[-1] not in "wxy"
    )


def _apply_rules(word: str, rules: tuple[tuple[str, str], ...], min_m: int) -> str:
    """Apply the rule with the longest matching suffix, if its stem has m > min_m."""
    for suffix, replacement in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + replacement if _measure(stem) > min_m else word
    return word


# Step 2 and step 3 rules (suffix, replacement), longest suffixes first within a shared ending.
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
)
# Step 4 suffixes removed when m > 1 (ion additionally needs a preceding s or t).
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest_first(rules):
    return tuple(sorted(rules, key=lambda r: -len(r[0] if isinstance(r, tuple) else r)))


_STEP2_SORTED = _longest_first(_STEP2)
_STEP3_SORTED = _longest_first(_STEP3)
_STEP4_SORTED = _longest_first(_STEP4)


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _step4(w: str) -> str:
    for suffix in _STEP4_SORTED:
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if _measure(stem) <= 1:
                return w
            if suffix == "ion" and not stem.endswith(("s", "t")):
                return w
            return stem
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of one lower-case token."""
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _apply_rules(w, _STEP2_SORTED, 0)
    w = _apply_rules(w, _STEP3_SORTED, 0)
    w = _step4(w)
    return _step5(w)


@F.pandas_udf(T.StringType())
def stem_terms(tokens: pd.Series) -> pd.Series:
    """Arrow-batched stemming of a column of distinct tokens."""
    return tokens.map(lambda t: None if t is None else stem(t))


@F.arrow_udf(T.ArrayType(T.StringType()))
def stem_arrays(tokens: pa.Array) -> pa.Array:
    """The stems of arrays of tokens; each distinct token of a batch is stemmed once."""
    coded = tokens.flatten().dictionary_encode()
    stems = pa.array([stem(token) for token in coded.dictionary.to_pylist()], pa.string())
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), stems.take(coded.indices))
