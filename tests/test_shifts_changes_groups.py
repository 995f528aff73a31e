"""Rating shifts, the change log and copied-review groups against plain Python over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lumireview.functions.text import content_tokens
from lumireview.operators.changes import change_log, with_stored
from lumireview.operators.documents import DOCUMENT_COLUMNS, latest_documents, paired_bulk_documents
from lumireview.operators.groups import connected_groups, copied_groups
from lumireview.operators.shifts import rating_shifts
from lumireview.plans import inputs, text


def best_day(rows, least):
    """The earliest best day of one product's (day, rating) rows."""
    found = []
    for day in sorted({d for d, _ in rows}):
        old, new = [r for d, r in rows if d < day], [r for d, r in rows if d >= day]
        if len(old) >= least and len(new) >= least:
            m1, m2 = sum(old) / len(old), sum(new) / len(new)
            found.append((day, len(old), len(new), m1, m2, len(old) * len(new) / len(rows) * (m2 - m1) ** 2))
    top = max((f[-1] for f in found), default=0)
    return next((f for f in found if f[-1] >= top - 1e-9 * (1 + top)), None)


def test_rating_shifts_equal_brute_force(spark):
    pick = random.Random(5)
    rows = defaultdict(list)
    for product in range(12):
        for _ in range(pick.choice([3, 9, 40])):
            day = dt.date(2023, 1, 1) + dt.timedelta(days=pick.randint(0, 25))
            rows[f"P{product}"].append((day, pick.randint(1, 5) if day.day < 12 else pick.randint(3, 5)))
    rows["flat"] = [(dt.date(2023, 5, d), 4) for d in range(1, 20)]
    flat = [(p, str(d), r) for p, own in rows.items() for d, r in own]
    ignored = [("flat", "2023-02-30", 1), ("flat", None, 1), ("flat", "2023-01-01", None), ("flat", "2023-01-01", 6)]
    df = spark.createDataFrame(flat + ignored, "product_id string, submission_time string, rating int")
    got = {r[0]: tuple(r)[1:] for r in rating_shifts(df, min_reviews=4).collect()}
    expected = {p: best_day(own, 4) for p, own in rows.items()}
    assert set(got) == {p for p, best in expected.items() if best}
    for product, values in got.items():
        assert values == pytest.approx(expected[product])
    assert got["flat"][0] == dt.date(2023, 5, 5)
    assert rating_shifts(df.limit(0)).count() == 0


def version(chunk, line, review_id, accepted=True, **fields):
    return (chunk, line, *[review_id if c == "review_id" else fields.get(c) for c in DOCUMENT_COLUMNS], accepted)


def test_change_log_of_a_first_and_a_later_load(spark, odd_dir):
    schema = paired_bulk_documents(inputs.read_table(spark, odd_dir, "bulk_lines")).schema
    first = spark.createDataFrame(
        [
            version("a", 2, 1, rating=5, review_text="Good"),
            version("a", 4, 1, rating=5, review_text="good"),
            version("a", 6, 1, accepted=False, rating=1),
            version("b", 2, 1, rating=None, review_text="good", price_usd=2.0),
            version("b", 4, 2),
            version("b", 6, 2),
            version("c", 2, 1, rating=5, review_text="good"),
            version("c", 4, None, rating=5),
        ],
        schema,
    )
    log = {(r[0], r[1]): tuple(r)[2:] for r in change_log(first).collect()}
    assert log == {
        ("a", 2): (1, "new", []),
        ("a", 4): (1, "changed", ["review_text"]),
        ("b", 2): (1, "changed", ["price_usd", "rating"]),
        ("b", 4): (2, "new", []),
        ("b", 6): (2, "same", []),
        ("c", 2): (1, "changed", ["price_usd", "rating"]),
    }
    later = spark.createDataFrame([version("a", 2, 1, rating=5, review_text="good"), version("a", 4, 3)], schema)
    both = with_stored(later, latest_documents(first))
    log = {(r[0], r[1]): tuple(r)[2:] for r in change_log(both).collect()}
    assert log == {("a", 2): (1, "same", []), ("a", 4): (3, "new", [])}
    assert {r.review_id for r in latest_documents(both).collect()} == {1, 2, 3}


def reachable(links):
    """The least node that can be reached from each linked node."""
    around = defaultdict(set)
    for a, b in links:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    least = {}
    for start in sorted(around):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo.extend(around[node])
    return least


def test_connected_groups_equal_a_search(spark):
    pick = random.Random(2)
    chain = list(range(1000, 1070))
    pick.shuffle(chain)
    links = [(pick.randrange(150), pick.randrange(150)) for _ in range(90)]
    links += list(zip(chain, chain[1:])) + [(2000, 2000 + i) for i in range(40)] + [(5, 5), (3000, 3000)]
    got = connected_groups(spark.createDataFrame(links * 2, "node long, other long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.group_id for r in got} == reachable(links)
    assert connected_groups(spark.createDataFrame([], "node long, other long")).count() == 0


def brute_force_groups(rows):
    """(review_id, group_id, group_size, product_count) from (review_id, product_id, tokens) rows."""
    first, links = {}, []
    for review, _, tokens in rows:
        for at in range(len(tokens or []) - 5):
            links.append((review, first.setdefault(tuple(tokens[at : at + 6]), review)))
    groups, members = reachable(links), defaultdict(set)
    products = {review: product for review, product, _ in rows}
    for review, group in groups.items():
        members[group].add(review)
    return {(r, g, len(members[g]), len({products[m] for m in members[g]})) for r, g in groups.items()}


def test_copied_groups_over_chains_and_odd_texts(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[5 * i : 5 * i + 11]) for i in range(6)]
    texts += [texts[0].upper(), "a few equal words", "a few equal words", None, "", " ".join(["again"] * 30)]
    rows = [(i, f"P{i % 3}", t) for i, t in enumerate(texts, 1)]
    got = copied_groups(spark.createDataFrame(rows, "review_id long, product_id string, review_text string"))
    assert {tuple(r) for r in got.collect()} == {(i, 1, 7, 3) for i in range(1, 8)}


def test_copied_groups_of_a_whole_table(spark, odd_dir):
    docs = inputs.search_docs(spark, odd_dir).select("review_id", "product_id", content_tokens("review_text"))
    got = text.copied_review_groups(spark, odd_dir)
    assert {tuple(r) for r in got.collect()} == brute_force_groups([tuple(r) for r in docs.collect()])
    assert got.where(F.col("review_id") < F.col("group_id")).isEmpty()
