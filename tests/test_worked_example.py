"""Golden values worked by hand on a six-record review file pair and a three-row catalogue."""

from __future__ import annotations

import pytest

from lumireview.operators import (
    cleaning,
    documents,
    profiling,
    textindex,
)
from tests.fixtures import worked_catalogue, worked_reviews


@pytest.fixture(scope="module")
def tables(spark):
    reviews = cleaning.clean_reviews(worked_reviews(spark)).cache()
    products = cleaning.clean_products(worked_catalogue(spark)).cache()
    return reviews, products


def test_review_ids_follow_file_then_record_order(tables):
    reviews, _ = tables
    got = {r.review_id: r.product_id for r in reviews.collect()}
    assert got == {1: "P1", 2: "P1", 3: "P9", 4: "P2", 5: "P1"}


def test_dataset_profile(tables):
    reviews, products = tables
    row = profiling.dataset_profile(reviews, products).first()
    assert tuple(row)[:6] == (5, 3, 3, 2, 2, 2)
    assert (row.first_review_date, row.last_review_date) == ("2022-12-31", "2023-02-01")
    assert (row.skincare_products_missing_ingredients, row.skincare_products) == (1, 2)
    assert profiling.exact_duplicate_review_rows(reviews).first()[0] == 0


def test_rating_statistics(tables):
    reviews, _ = tables
    row = profiling.rating_statistics(reviews).first()
    assert row.review_count == 5
    assert row.mean_rating == pytest.approx(3.4)
    assert row.median_rating == 4.0
    assert row.rating_stddev == pytest.approx(1.624808, abs=1e-6)
    assert row.rating_variance == pytest.approx(2.64)
    assert row.recommendation_rate == pytest.approx(0.5)
    assert row.mean_feedback_count == pytest.approx(1.5)


def test_rating_noise(tables):
    reviews, _ = tables
    assert tuple(profiling.rating_noise(reviews).first()) == (5, 2, 3, 2, 1, 1)


def test_documents_and_bm25(tables):
    reviews, products = tables
    docs = documents.search_documents(reviews, products)
    assert sorted(r.review_id for r in docs.collect()) == [1, 2, 4, 5]
    index = textindex.TextIndex(docs)
    hits = textindex.search(docs, index.postings, index.lengths, "sensitive skin irritation").collect()
    scores = {r.review_id: r.score for r in hits}
    assert [r.review_id for r in hits] == [1, 2, 5]
    assert scores[1] == pytest.approx(2.764621, abs=1e-6)
    assert scores[2] == pytest.approx(0.412992, abs=1e-6)
    assert scores[5] == pytest.approx(0.412992, abs=1e-6)
