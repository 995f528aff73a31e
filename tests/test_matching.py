"""Many queries against many documents: the right pairs, and no shuffle of them."""

from __future__ import annotations

from collections import Counter

import pytest

from lumireview.operators import textindex
from lumireview.plans import text
from tests.fixtures import catalogue_records, review_records

WORDS = ("dry", "oily", "redness", "glow", "serum", "calm")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up reviews with two words each, and made-up requests for one to three words."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [
        dict(source_file="r.csv", source_row_number=i, product_id="P1", rating=str(1 + i % 5),
             review_text=f"{WORDS[i % 6]} {WORDS[i // 6 % 6]}")
        for i in range(72)
    ]
    review_records(spark, rows).write.parquet(f"{folder}/review_records.parquet")
    catalogue = catalogue_records(spark, [dict(product_id="P1", secondary_category="Lip")])
    catalogue.write.parquet(f"{folder}/catalogue_records.parquet")
    texts = ["dry", "dry oily", "glow serum calm", "the", "unheard"]
    requests = [(i, kind, f"{kind}{i}", t, 3) for i, t in enumerate(texts * 2) for kind in [("search", "cohort")[i // 5]]]
    requests = spark.createDataFrame(requests, "request_id long, kind string, name string, query_text string, size int")
    requests.write.parquet(f"{folder}/search_requests.parquet")
    return folder


def shuffles(df) -> int:
    """Exchanges of the planned query, before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def expected_pairs(texts: dict) -> set:
    found = {i + 1: {WORDS[i % 6], WORDS[i // 6 % 6]} for i in range(72)}
    return {(key, i) for key, words in texts.items() for i, own in found.items() if own & set(words.split())}


def test_matched_pairs_are_not_shuffled(spark, tables):
    found = text.match_reviews(spark, tables)
    assert shuffles(found) == 0
    rows = [tuple(r) for r in found.collect()]
    texts = {0: "dry", 1: "dry oily", 2: "glow serum calm"}
    assert sorted(rows) == sorted(expected_pairs(texts | {i + 5: t for i, t in texts.items()}))


def test_cohort_ratings_shuffle_only_counts(spark, tables):
    found = text.cohort_rating_distribution(spark, tables)
    assert shuffles(found) == 1
    pairs = expected_pairs({"cohort5": "dry", "cohort6": "dry oily", "cohort7": "glow serum calm"})
    expected = Counter((cohort, 1 + (i - 1) % 5) for cohort, i in pairs)
    assert {(r.cohort, r.rating): r.doc_count for r in found.collect()} == expected


def test_cohort_tags_are_not_shuffled(spark, tables):
    found = text.tag_text_cohorts(spark, tables)
    assert shuffles(found) == 0
    texts = {"cohort5": "dry", "cohort6": "dry oily", "cohort7": "glow serum calm"}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected_pairs(texts))


def test_cohort_facets_read_only_counts(spark, tables):
    found = text.text_cohort_facets(spark, tables)
    assert "review_id" not in found._jdf.queryExecution().toString()
    for row in found.collect():
        texts = {"cohort5": "dry", "cohort6": "dry oily", "cohort7": "glow serum calm"}
        ratings = [1 + (i - 1) % 5 for _, i in expected_pairs({0: texts[row.cohort]})]
        assert row.category_doc_count == row.doc_count == row.rating_count == len(ratings)
        assert (row.rating_min, row.rating_max, row.rating_sum) == (min(ratings), max(ratings), sum(ratings))
        assert row.rating_avg == sum(ratings) / len(ratings)


def test_tags_and_facets_write_no_words_of_documents(spark, tables, monkeypatch):
    written = []
    keep = text.session.materialize
    monkeypatch.setattr(text.session, "materialize", lambda df, name: written.append(set(df.columns)) or keep(df, name))
    text.tag_text_cohorts(spark, tables)
    text.text_cohort_facets(spark, tables)
    assert written[0] == {"review_id", "query_terms"}
    assert written[1] == {"rating", "secondary_category", "query_terms"}


def test_repeated_passages_are_told_apart_without_shuffling_their_text(spark):
    # Made-up texts: 2 repeats a passage of 1, and 3 has one passage twice.
    texts = ["dry oily redness glow serum calm", "x dry oily redness glow serum calm", "a b1 c d e f a b1 c d e f", None]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "review_id long, review_text string")
    found = textindex.repeated_passages(docs)
    assert "hashpartitioning(passage" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(texts[0], 2, 1)]


def test_all_places_of_shared_passages_meet_in_one_shuffle(spark):
    # Made-up documents: 1, 2 and 4 share a passage.
    words = {1: "a b c d e f g", 2: "x a b c d e f", 3: "a b c", 4: "a b c d e f a b c d e f"}
    docs = spark.createDataFrame([(i, w.split()) for i, w in words.items()], "review_id long, words array<string>")
    found = textindex.shared_passages(docs)
    assert shuffles(found) == 1
    got = sorted((r.review_id, r.start, r.first_review_id) for r in found.collect())
    assert got == [(1, 0, 1), (2, 1, 1), (4, 0, 1), (4, 6, 1)]
