"""Groups of documents that are tied together by shared passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumireview.functions.text import content_tokens
from lumireview.operators.textindex import SHINGLE_SIZE, shared_passages
from lumireview.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) of all linked nodes; the group is the least node that can be reached.

    ``links`` has ``node`` and ``other``, in any direction and with repeats. Alternating star
    contraction: each node first hands its larger neighbours to the least node around it, then its
    smaller ones, until every group is a star around its least node. The number of links never grows
    and the rounds grow with the logarithm of a group's width, so long chains are no problem.
    """
    down = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    stars = materialize(down.distinct(), "group-links")
    state = None
    while True:
        before, state = state, stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node")
        larger = materialize(
            larger.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(), "group-links"
        )
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other <> least")
        stars = materialize(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(least.withColumnRenamed("least", "other"))
            .distinct(),
            "group-links",
        )
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("group_id")).distinct()
    return stars.withColumnRenamed("other", "group_id").unionByName(roots)


def copied_groups(docs: DataFrame, text_col: str = "review_text", size: int = SHINGLE_SIZE) -> DataFrame:
    """Groups of documents that share passages of ``size`` tokens, directly or through other documents.

    One row for each document that shares a passage with another: ``review_id``, ``group_id`` (the
    least review_id of the group), ``group_size`` and ``product_count``. Every document with a passage
    is linked to the first one that has it, so a passage of many documents makes no list of pairs.
    """
    texts = docs.select("review_id", "product_id", content_tokens(text_col).alias("words"))
    texts = materialize(texts, "document-words")
    links = shared_passages(texts, size).where("review_id <> first_review_id")
    members = connected_groups(links.select(F.col("review_id").alias("node"), F.col("first_review_id").alias("other")))
    members = materialize(
        members.withColumnRenamed("node", "review_id").join(texts.select("review_id", "product_id"), "review_id"),
        "group-members",
    )
    sizes = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_distinct("product_id").alias("product_count")
    )
    return members.join(sizes, "group_id").select("review_id", "group_id", "group_size", "product_count")
