"""Source wording against a version with plain dictionaries, and the transducer against a sorted list."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lumireview.llm import divergence
from lumireview.llm.divergence import source_divergence
from lumireview.llm.transducer import Transducer
from tests.llm.samples import odd_documents, sentence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, min_documents, top_terms):
    rows = [tuple(value or "" for value in row) for row in rows]
    found = set()
    for lang in {row[1] for row in rows}:
        documents = [(TERM.findall(text.translate(LOWER)), source) for text, at, source in rows if at == lang]
        spread = Counter(term for terms, _ in documents for term in set(terms))
        kept = {term for term, n in spread.items() if n >= min_documents}
        counts = defaultdict(Counter)
        for terms, source in documents:
            counts[source].update(term for term in terms if term in kept)
            counts[None].update(term for term in terms if term in kept)
        share = {
            source: {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}
            for source, n in counts.items()
        }
        for source in counts.keys() - {None}:
            pairs = [
                (-sum(abs(share[source][t] - share[other][t]) for t in kept), other.encode())
                for other in counts.keys() - {None, source}
            ]
            terms = [
                (share[None][t] - share[source][t], t.encode())
                for t in kept if counts[source][t] and share[source][t] > share[None][t]
            ]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, source, part, i.decode(), -v, r) for r, (v, i) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counts(spark, monkeypatch, small):
    if small:  # several transducers, slices and tiles
        monkeypatch.setattr(divergence, "BLOCK_BYTES", 1500)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        monkeypatch.setattr(divergence, "SLICE_BITS", 3)
        monkeypatch.setattr(divergence, "TILE_SOURCES", 2)
        monkeypatch.setattr(divergence, "TEXT_BYTES", 500)
    rows = [(sentence(i, lang), lang, f"s{i % 5}") for i in range(60) for lang in ("xa", "xb")]
    rows += [("The É été 日本-日本 x1y", "xa", "s1")] * 12 + [(None, "xa", "silent"), ("only once", None, "")]
    rows += [("the THE", "x\0a", "s1"), ("", "xc", "a"), (None, "xc", "b"), (sentence(1, words=30_000), "xa", None)]
    documents = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    result = source_divergence(documents, 5, 10).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(result) == len(set(result))
    assert {tuple(row) for row in result} == plain_divergence(rows, 5, 10)


def test_odd_rows_and_empty_tables(spark):
    table = odd_documents(spark).withColumnRenamed("node", "source")
    rows = [(r["text"], r["lang"], r["source"]) for r in table.collect()]
    assert {tuple(r) for r in source_divergence(table, 2).collect()} == plain_divergence(rows, 2, 50)
    assert source_divergence(table.limit(0)).count() == 0


def test_transducer_numbers_words_in_order():
    words = sorted({w.encode() for i in range(100) for w in sentence(i).split()})
    transducer = Transducer(words)
    text = b" ".join([*words, b"nosuchword", words[0][:1] + b"~"]) + b" "
    starts = np.array([0, *(i + 1 for i, b in enumerate(text[:-1]) if b == 32)])
    zero = np.zeros(len(starts), np.int64)
    found, places = transducer.find(np.frombuffer(text, np.uint8), starts, zero + transducer.start, zero)
    assert dict(zip(found.tolist(), places.tolist())) == {i: i for i in range(len(words))}
    assert len(transducer.final) < sum(map(len, words)) / 2
    with pytest.raises(ValueError):
        Transducer([b"b", b"a"])
