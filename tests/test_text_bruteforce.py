"""Text jobs against a plain-Python evaluation of the same definitions on small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from lumireview.functions.porter import stem
from lumireview.functions.text import STOP_WORDS, TOKEN_PATTERN
from lumireview.operators import textindex
from lumireview.plans import inputs, text
from tests.conftest import data_root

TOKEN_RE = regex.compile(TOKEN_PATTERN)


def content(value: str | None) -> list[str]:
    return [t for t in TOKEN_RE.findall((value or "").lower()) if t not in STOP_WORDS]


def analyse(value: str | None) -> list[str]:
    return [stem(t) for t in content(value)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(spark, request):
    tables = str(data_root() / request.param)
    docs = inputs.search_docs(spark, tables).cache()
    rows = docs.select("review_id", "review_text", "rating").collect()
    terms = {r.review_id: analyse(r.review_text) for r in rows}
    ratings = {r.review_id: r.rating for r in rows}
    requests = inputs.read_table(spark, tables, "search_requests").collect()
    return tables, docs, terms, ratings, requests


def bm25(terms: dict[int, list[str]], query: list[str], k1=1.2, b=0.75) -> dict[int, float]:
    nonempty = {d: t for d, t in terms.items() if t}
    n = len(nonempty)
    avgdl = sum(len(t) for t in nonempty.values()) / n
    df = Counter(term for t in nonempty.values() for term in set(t))
    scores: dict[int, float] = defaultdict(float)
    for q in set(query):
        if df[q] == 0:
            continue
        idf = math.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5))
        for d, t in nonempty.items():
            tf = t.count(q)
            if tf:
                scores[d] += idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(t) / avgdl))
    return scores


def test_batch_search_matches_python(spark, corpus):
    tables, _, terms, _, requests = corpus
    got = {
        (r.request_id, r.rank): (r.review_id, round(r.score, 6))
        for r in text.batch_bm25_search(spark, tables).collect()
    }
    expected = {}
    for req in requests:
        if req.kind != "search":
            continue
        scores = bm25(terms, analyse(req.query_text))
        ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
        for rank, (doc, score) in enumerate(ranked[: req.size or 10], start=1):
            expected[(req.request_id, rank)] = (doc, round(score, 6))
    assert got == expected


def test_match_and_cohorts_match_python(spark, corpus):
    tables, _, terms, _, requests = corpus
    got = {(r.request_id, r.review_id) for r in text.match_reviews(spark, tables).collect()}
    expected = set()
    for req in requests:
        wanted = set(analyse(req.query_text))
        expected |= {(req.request_id, d) for d, t in terms.items() if wanted & set(t)}
    assert got == expected
    tags = {(r.cohort, r.review_id) for r in text.tag_text_cohorts(spark, tables).collect()}
    cohort_expected = set()
    for req in requests:
        if req.kind == "cohort":
            wanted = set(analyse(req.query_text))
            cohort_expected |= {(req.name, d) for d, t in terms.items() if wanted & set(t)}
    assert tags == cohort_expected


def significant_python(tokens, buckets, n_docs, size=20, min_docs=3, run=6):
    terms = {d: [stem(t) for t in words] for d, words in tokens.items()}
    bg = Counter(term for t in terms.values() for term in set(t))
    out = {}
    for bucket, members in buckets.items():
        first_seen = {}
        for d in sorted(members):
            for s in range(len(tokens[d]) - run + 1):
                first_seen.setdefault(tuple(tokens[d][s : s + run]), d)
        fg = Counter()
        for d in members:
            t = terms[d]
            covered = set()
            for s in range(len(t) - run + 1):
                if first_seen[tuple(tokens[d][s : s + run])] < d:
                    covered.update(range(s, s + run))
            fg.update({t[i] for i in range(len(t)) if i not in covered})
        scored = []
        for term, count in fg.items():
            f, g = count / len(members), bg[term] / n_docs
            if f > g and count >= min_docs:
                scored.append((term, count, bg[term], (f - g) * f / g))
        scored.sort(key=lambda x: (-round(x[3], 9), x[0]))
        for term, count, bgc, score in scored[:size]:
            out[(bucket, term)] = (count, bgc, round(score, 6))
    return out


def test_significant_terms_match_python(spark, corpus):
    tables, docs, _, ratings, _ = corpus
    rows = docs.select("review_id", "review_text", "brand_name").collect()
    tokens = {r.review_id: content(r.review_text) for r in rows}
    buckets = {
        "low_rating_reviews": {d for d, r in ratings.items() if r is not None and r <= 2},
        "high_rating_reviews": {d for d, r in ratings.items() if r is not None and r >= 5},
    }
    got = {
        (r.bucket, r.term): (r.doc_count, r.bg_count, round(r.score, 6))
        for r in text.significant_terms(spark, tables).collect()
    }
    assert got == significant_python(tokens, buckets, len(tokens))

    brands = defaultdict(set)
    for r in rows:
        if r.brand_name is not None:
            brands[r.brand_name].add(r.review_id)
    got = {
        (r.brand_name, r.term): (r.doc_count, r.bg_count, round(r.score, 6))
        for r in text.brand_significant_terms(spark, tables).collect()
    }
    assert got == significant_python(tokens, brands, len(tokens))


@pytest.mark.parametrize("query", [text.significant_terms, text.brand_significant_terms])
def test_terms_of_buckets_need_no_postings(spark, odd_dir, monkeypatch, query):
    monkeypatch.delattr(textindex.TextIndex, "postings")
    assert "bg_count" in query(spark, odd_dir).columns


def test_cohort_terms_are_counted_where_documents_are_read(spark, corpus, monkeypatch):
    tables, docs, terms, _, requests = corpus
    tokens = {r.review_id: content(r.review_text) for r in docs.select("review_id", "review_text").collect()}
    cohorts = defaultdict(set)
    for req in requests:
        if req.kind == "cohort":
            wanted = set(analyse(req.query_text))
            cohorts[req.name] |= {d for d, t in terms.items() if wanted & set(t)}
    expected = significant_python(tokens, {name: members for name, members in cohorts.items() if members}, len(tokens))
    # Neither the documents' tags nor a row for each tag and term may be made.
    monkeypatch.delattr(text, "_cohort_members")
    got = {
        (r.cohort, r.term): (r.doc_count, r.bg_count, round(r.score, 6))
        for r in text.cohort_significant_terms(spark, tables).collect()
    }
    assert got == expected


def test_stop_words_removed_by_pattern_as_by_list(spark):
    from pyspark.sql import functions as F

    from lumireview.functions.text import content_tokens, word_tokens

    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    for folder in ("odd", "sf0.01"):
        df = spark.read.parquet(str(data_root() / folder / "review_records.parquet"))
        both = df.select(
            content_tokens("review_text").alias("a"),
            F.filter(word_tokens("review_text"), lambda t: ~F.array_contains(stops, t)).alias("b"),
        )
        assert both.where(~F.equal_null(F.col("a"), F.col("b"))).count() == 0


def test_corpus_stats_and_vocabulary(spark, corpus):
    tables, _, terms, _, _ = corpus
    row = text.corpus_text_stats(spark, tables).first()
    assert row.documents == len(terms)
    assert row.documents_with_tokens == sum(1 for t in terms.values() if t)
    assert row.tokens == sum(len(t) for t in terms.values())
    assert row.vocabulary == len({x for t in terms.values() for x in t})
    vocab = {r.token: r.term for r in text.stem_vocabulary(spark, tables).collect()}
    assert all(stem(tok) == term for tok, term in vocab.items())
