"""Unusual input that must neither crash a job nor slip through: long tokens, bad JSON, odd chunks."""

import json

import pytest
from pyspark.sql import functions as F

from lumireview.functions.porter import stem
from lumireview.functions.text import content_tokens, word_tokens
from lumireview.operators import documents, profiling, textindex


def test_very_long_tokens(spark):
    text = ".".join("ab" * 25_000)
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(word_tokens("t").alias("w"), content_tokens("t").alias("c")).first()
    assert row["w"] == row["c"] == [text]
    assert stem("y" * 5000 + "ing").startswith("yyy")


def bulk(spark, chunks: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in chunks.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "chunk_file string, line_number bigint, line string")


def pair(number: int, line: str | None = None) -> list[str]:
    return [json.dumps({"index": {"_id": number}}), line or json.dumps({"rating": 5})]


def test_only_real_json_and_exact_ids(spark):
    good = [pair(9007199254740993), pair(9007199254740992, '{"rating":5,"rating":4}')]
    bad = [pair(i, t) for i, t in enumerate(['{"rating":5} trailing', "{'rating':5}", '{"rating":', "[5]", '{"rating":NaN}',
        '{"rating":5},{"rating":4}', '{"rating":5}],[{"rating":4}', '{"rating":5},"e":{"rating":4}', "null"])]
    lines = [line for one in good + bad for line in one]
    versions = documents.paired_bulk_documents(bulk(spark, {"a": lines}))
    accepted = {r.review_id for r in versions.where("accepted").collect()}
    assert accepted == {9007199254740992, 9007199254740993}


def test_missing_values_by_hand(spark):
    """Two made-up reviews: one complete, one with nothing filled in."""
    fields = ["helpfulness", "review_title", "hair_color", "eye_color", "is_recommended", "skin_tone"]
    schema = "helpfulness double, review_title string, hair_color string, eye_color string, is_recommended int, skin_tone string, skin_type string"
    df = spark.createDataFrame([(1.0, "a", "b", "c", 1, "d", "dry"), (*[None] * 6, "unknown")], schema)
    got = {r.field_name: (r.missing_count, r.total_rows) for r in profiling.missingness(df).collect()}
    assert got == dict.fromkeys([*fields, "skin_type"], (1, 2))


def test_search_drops_other_tokens_before_any_shuffle(spark):
    docs = spark.range(200).select(
        F.col("id").alias("review_id"), F.lit("dry skin feels calmer today").alias("review_text")
    )
    terms = spark.createDataFrame([("dry",)], "query_text string")
    hits = textindex.query_postings(docs, textindex.analyse_queries(terms, []))
    assert {(r.term, r.tf, r.dl) for r in hits.collect()} == {("dry", 1, 5)}
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
