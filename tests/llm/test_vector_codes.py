"""Vector codes against plain integer k-means, with ties, copies and unusable vectors."""

import numpy as np
import pytest

from lumireview.llm import vector_codes
from lumireview.llm.vector_codes import assign, build_tree, compress


def plain_codes(rows, parts, entries, rounds, scale):
    """k-means one vector at a time: {id: (code, error)} and the codebooks."""
    rows = [(i, np.floor(np.array(v) * scale).astype(np.int64)) for i, v in sorted(rows)]
    books = [[v for _, v in rows[:entries]]]
    books = [[np.split(v, parts)[p] for _, v in rows[:entries]] for p in range(parts)]

    def nearest(part, book):
        gaps = [int(((part - entry) ** 2).sum()) for entry in book]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, vector in rows:
                part = np.split(vector, parts)[p]
                members[nearest(part, books[p])[0]].append(part)
            books[p] = [np.sum(m, axis=0) // len(m) if m else old for m, old in zip(members, books[p])]
    found = {}
    for number, vector in rows:
        best = [nearest(np.split(vector, parts)[p], books[p]) for p in range(parts)]
        found[number] = ("".join(f"{entry:02x}" for entry, _ in best), sum(gap for _, gap in best))
    return found, books


@pytest.mark.parametrize("kind", ["spread", "ties", "copies"])
def test_codes_equal_plain_means(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 150)
    random = np.random.default_rng(5)
    values = random.normal(size=(700, 8))
    if kind == "ties":
        values = random.integers(-2, 3, (700, 8)) / 4
    if kind == "copies":
        values[100:500] = values[3]
    rows = [(i, row.tolist()) for i, row in enumerate(values)]
    coded, books = compress(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3),
        parts=4, entries=6, rounds=4, scale=64,
    )
    want, want_books = plain_codes(rows, 4, 6, 4, 64)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == want
    assert books.tolist() == [[entry.tolist() for entry in book] for book in want_books]


def test_balls_hold_their_points_and_find_the_nearest_entry():
    points = np.random.default_rng(1).integers(-500, 500, (3000, 3))
    tree = build_tree(points)
    assert np.array_equal(tree.points[tree.place], points)
    for first, last, centre, radius in zip(tree.first, tree.last, tree.centres, tree.radii):
        assert np.sqrt(((tree.points[first:last] - centre) ** 2).sum(axis=1)).max() <= radius + 1e-9
    entries = points[:20]
    owner, sums, counts = assign(tree, entries)
    want = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert np.array_equal(owner[tree.place], want)
    assert np.array_equal(counts, np.bincount(want, minlength=20))
    assert np.array_equal(sums[4], points[want == 4].sum(axis=0))


def test_unusable_rows_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, 1.0], "old"), (1, [0.5, 1.0], "old"), (2, None, "x"), (3, [nan, 1.0], "x"),
        (4, [1.0, -inf], "x"), (5, [None, 1.0], "x"), (None, [2.0, 2.0], None),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, Code string")
    coded, books = compress(table, parts=2)
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in coded.collect()) == [
        (0, "0202", 0), (1, "0000", 0), (1, "0000", 0),
    ]
    assert books.shape == (2, 3, 1)
    coded, books = compress(table.where("vec_id = 2"))
    assert coded.count() == 0 and books.size == 0
