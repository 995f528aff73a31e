"""Monthly trends and ingredient effects against hand-worked and dense versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from lumireview.operators.effects import ingredient_effects
from lumireview.plans import inputs, statistics

TREND = "secondary_category string, submission_time string, rating int, is_recommended int"


def dense_effects(reviews, terms, penalty=0.01):
    """The minimum from the normal equations, one row for each review."""
    of_product = {}
    for product, ingredient in terms:
        of_product.setdefault(product, set()).add(ingredient)
    seen = [(p, r) for p, r in reviews if r is not None and 1 <= r <= 5 and p in of_product]
    names = sorted({i for p, _ in seen for i in of_product[p]})
    x = np.array([[name in of_product[p] for name in names] for p, _ in seen], float)
    y = np.array([r for _, r in seen], float)
    x0, y0 = x - x.mean(axis=0), y - y.mean()
    effects = np.linalg.solve(x0.T @ x0 / len(y) + penalty * np.eye(len(names)), x0.T @ y0 / len(y))
    products = [len({p for p, _ in seen if name in of_product[p]}) for name in names]
    return {n: (c, int(k), e) for n, c, k, e in zip(names, products, x.sum(axis=0), effects)}


def check(result, expected):
    got = {r.ingredient: (r.product_count, r.review_count, r.effect) for r in result.collect()}
    assert got.keys() == expected.keys()
    for name, (products, reviews, effect) in expected.items():
        assert got[name][:2] == (products, reviews)
        assert got[name][2] == pytest.approx(effect, abs=1e-7)
    return got


def test_effects_equal_a_dense_solution(spark):
    random = np.random.default_rng(3)
    terms = [(f"p{p}", "water") for p in range(40)]
    terms += [(f"p{p}", f"i{i}") for p in range(40) for i in random.integers(0, 25, 6)]
    terms += [(p, "twin") for p, i in terms if i == "i3"] + [("unseen", "i3"), ("unseen", "rare")]
    reviews = [(f"p{random.integers(0, 44)}", int(random.integers(0, 7))) for _ in range(900)] + [("p1", None)]
    tables = spark.createDataFrame(reviews, "product_id string, rating int"), spark.createDataFrame(
        terms, "product_id string, ingredient string"
    )
    got = check(ingredient_effects(*tables), dense_effects(reviews, terms))
    assert got["twin"][2] == pytest.approx(got["i3"][2], abs=1e-12)
    assert got["water"][2] == 0
    assert ingredient_effects(tables[0].limit(0), tables[1]).count() == 0
    same = tables[0].selectExpr("product_id", "4 as rating")
    assert ingredient_effects(same, tables[1]).where("effect <> 0").count() == 0


def test_effects_of_the_tables(spark, sf001):
    reviews = inputs.review_rows(spark, sf001).select("product_id", "rating").collect()
    terms = inputs.terms(spark, sf001).select("product_id", "ingredient").collect()
    check(statistics.ingredient_rating_effects(spark, sf001), dense_effects(reviews, terms))
