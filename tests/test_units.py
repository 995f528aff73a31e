"""Unit tests of cell cleaning, stemming, numbering and ranking helpers."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumireview.functions.cells import lenient_double, lenient_int, sanitize
from lumireview.functions.porter import stem
from lumireview.operators import cleaning, common


def test_sanitize_strips_unicode_space_and_line_breaks(spark):
    # Made-up cells with padding, inner tabs, CRLF and separator controls.
    df = spark.createDataFrame(
        [(" a\tb ",), (" x\r\ny　",), ("\x1cz\x1f",), ("",), (None,)], "v string"
    )
    got = [r[0] for r in df.select(sanitize("v")).collect()]
    assert got == ["a b", "x  y", "z", "", None]


@pytest.mark.parametrize(
    "text,as_int,as_double",
    [
        ("4", 4, 4.0), ("4.0", 4, 4.0), ("4.9", 4, 4.9), ("-4.9", -4, -4.9), ("1e2", 100, 100.0),
        ("3e+00", 3, 3.0), ("3e10", None, 3e10), ("NaN", None, None), ("abc", None, None),
        ("inf", None, None), ("1.0d", None, None), ("0x1p3", None, None), (None, None, None),
    ],
)
def test_lenient_numbers(spark, text, as_int, as_double):
    row = spark.createDataFrame([(text,)], "v string").select(
        lenient_int("v").alias("i"), lenient_double("v").alias("d")
    ).first()
    assert (row.i, row.d) == (as_int, as_double)


@pytest.mark.parametrize(
    "word,expected",
    [("acne", "acn"), ("hydrating", "hydrat"), ("irritation", "irrit"), ("redness", "red"),
     ("dryness", "dryness"), ("reaction", "reaction"), ("moisturizer", "moistur"),
     ("sensitive", "sensit"), ("caresses", "caress"), ("ponies", "poni"), ("agreed", "agre"),
     ("hopping", "hop"), ("filing", "file"), ("happy", "happi"), ("relational", "relat"),
     ("generalizations", "gener"), ("controll", "control"), ("spf30", "spf30"),
     ("it's", "it'"), ("café", "café")],
)
def test_porter_examples(word, expected):
    assert stem(word) == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["b.csv", "a.csv", "c.csv"]), st.integers(1, 40)), min_size=1, max_size=60))
def test_block_numbering_equals_global_order(spark, records):
    df = spark.createDataFrame(records, "source_file string, source_row_number bigint")
    numbered = cleaning.assign_review_id(df, block_rows=8).collect()
    ids = sorted(r.review_id for r in numbered)
    assert ids == list(range(1, len(records) + 1))
    by_id = sorted(numbered, key=lambda r: r.review_id)
    keys = [(r.source_file, r.source_row_number) for r in by_id]
    assert keys == sorted(keys)


def test_top_k_per_group_with_salting(spark):
    rows = [("g1", i, float(i % 7)) for i in range(200)] + [("g2", i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id bigint, score double")
    top = common.top_k_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 4, salt_buckets=8)
    got = sorted((r.g, r.rank, r.id) for r in top.collect())
    expected = []
    for g in ("g1", "g2"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)
