"""Removal of repeated line runs with a suffix array over line numbers.

Every document is a sequence of lines. A suffix array over these sequences is built by prefix
doubling: each round sorts the suffixes by their first 1, 2, 4, ... lines, by pairing the rank of a
suffix with the rank of the suffix half a window further on. Suffixes of equal rank form an interval
of the array with a common prefix of at least that many lines. A run of any length is covered by
two overlapping windows of a power of two lines, so two ranks tell whether two runs are equal.

A run counts once it has ``min_words`` words. Each longer repeated run is a union of such shortest
runs, so it is enough to look these up from each line forwards and backwards. The first copy of a
run (by document id, then line) stays whole, and all other lines of later copies are deleted.

Only DataFrame functions are used. Lines that occur once can't be part of a repeated run and leave
before the first round, and so does every window that occurs once in later rounds. As every
line in a sequence has a word, windows never grow beyond ``min_words`` lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted
from lumireview.session import materialize

SEPARATOR = "\n"


def _ranked(windows: DataFrame, key: list[str], purpose: str) -> DataFrame:
    """Sorted ranks of all keys that occur more than once.

    The keys are dealt to partitions by range, so the increasing ids follow the sort order; they
    are written down at once, as they'd differ if the rows were dealt out again.
    """
    repeated = windows.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1")
    ordered = repeated.repartitionByRange(*key).sortWithinPartitions(*key)
    return materialize(
        ordered.select(*key, F.monotonically_increasing_id().alias("rank")), purpose
    )


def repeated_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """The (``doc_id``, ``text_key``, ``place``) of lines that later copies of a run cover.

    ``lines`` holds the numbered lines of all documents that have a word: ``doc_id``, ``text_key``,
    ``place`` (0, 1, ... in the document), ``line`` and ``check`` (hashes of the line) and ``words``.
    """
    doc = ["doc_id", "text_key"]
    line = ["line", "check"]
    first = _ranked(lines, line, "line-ranks")
    suffixes = materialize(
        lines.join(first, line).select(*doc, "place", "words", "rank"), "line-suffixes"
    )
    levels = [suffixes.select(*doc, "place", "rank", F.lit(0).alias("level"))]
    while 2 ** len(levels) <= min_words:
        half = 2 ** (len(levels) - 1)
        ahead = Window.partitionBy(*doc).orderBy("place").rangeBetween(half, half)
        pairs = (
            levels[-1]
            .select(*doc, "place", F.col("rank").alias("head"), F.max("rank").over(ahead).alias("tail"))
            .where("tail is not null")
        )
        ranks = _ranked(pairs, ["head", "tail"], "line-ranks")
        longer = materialize(
            pairs.join(ranks, ["head", "tail"]).select(
                *doc, "place", "rank", F.lit(len(levels)).alias("level")
            ),
            "line-suffixes",
        )
        if longer.isEmpty():
            break
        levels.append(longer)

    # The shortest runs with enough words from each line on and up to each line. A stretch is a
    # sequence of neighbouring lines that all occur elsewhere too.
    in_doc = Window.partitionBy(*doc).orderBy("place")
    stretch = Window.partitionBy(*doc, "stretch")
    so_far = stretch.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    onwards = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    backwards = stretch.orderBy("after").rangeBetween(-(min_words - 1), 0)
    counted = (
        suffixes.withColumn("stretch", F.col("place") - F.row_number().over(in_doc))
        .withColumn("after", F.sum("words").over(so_far))
        .withColumn("before", F.col("after") - F.col("words"))
    )
    ends = counted.select(
        *doc,
        F.array(
            F.struct(
                F.col("place").alias("start"),
                F.max("place").over(onwards).alias("end"),
                (F.max("after").over(onwards) - F.col("before")).alias("words"),
            ),
            F.struct(
                F.min("place").over(backwards).alias("start"),
                F.col("place").alias("end"),
                (F.col("after") - F.min("before").over(backwards)).alias("words"),
            ),
        ).alias("runs"),
    )
    length = F.col("end") - F.col("start") + 1
    level = reduce(
        lambda below, k: F.when(length >= 2**k, k).otherwise(below), range(1, len(levels)), F.lit(0)
    )
    runs = (
        ends.select(*doc, F.inline("runs"))
        .where(F.col("words") >= min_words)
        .where(length < 2 ** len(levels))
        .select(*doc, "start", "end", level.alias("level"))
        .distinct()
    )
    ranks = reduce(DataFrame.unionByName, levels)
    heads = ranks.select(*doc, "level", F.col("place").alias("start"), F.col("rank").alias("head"))
    tails = ranks.select(*doc, "level", F.col("place").alias("tail_start"), F.col("rank").alias("tail"))
    windows = (2 ** F.col("level")).cast("int")
    named = materialize(
        runs.join(heads, [*doc, "level", "start"])
        .withColumn("tail_start", F.col("end") - windows + 1)
        .join(tails, [*doc, "level", "tail_start"])
        .select(*doc, "start", "end", "head", "tail", length.alias("length")),
        "line-runs",
    )
    run = ["length", "head", "tail"]
    here = F.struct(*doc, "start")
    copies = named.groupBy(*run).agg(F.min(here).alias("first"), F.max(here).alias("last"))
    later = named.join(copies.where("first <> last").drop("last"), run).where(here > F.col("first"))
    # A copy may begin inside the first one, as in a line repeated many times; that one stays whole.
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    free = F.when(same, F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
    return later.select(*doc, F.explode(F.sequence(free, "end")).alias("place")).distinct()


def remove_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Delete later copies of line runs with at least ``min_words`` words from the texts.

    Returns all rows and columns; the text column holds what is left, and ``removed_lines`` (int)
    counts deleted lines. Lines without a word don't interrupt a run; they are only deleted
    between two deleted lines. A text that isn't changed stays exactly as it was. Null texts stay
    null, and rows without an id aren't compared. Repeated rows count as one document and all get
    its result; of different texts with the same id, each is a document.
    """
    row = docs.select(
        F.struct("*").alias("row"),
        quoted(id_col).alias("doc_id"),
        quoted(text_col).alias("text"),
        F.xxhash64(quoted(text_col)).alias("text_key"),
    )
    solid = F.filter(F.split("text", SEPARATOR), lambda line: line.rlike(r"\S"))
    spaced = F.trim(F.regexp_replace("line", r"\s+", " "))
    lines = materialize(
        row.where("doc_id is not null and text is not null")
        .select("doc_id", "text_key", F.posexplode(solid).alias("place", "line"))
        .select(
            "doc_id",
            "text_key",
            "place",
            F.xxhash64("line").alias("line"),
            F.xxhash64(F.lit(1), "line").alias("check"),
            (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).alias("words"),
        )
        .distinct(),
        "line-hashes",
    )
    doc = ["doc_id", "text_key"]
    step = F.col("place") - F.row_number().over(Window.partitionBy(*doc).orderBy("place"))
    gaps = (
        repeated_lines(lines, min_words)
        .withColumn("gap", step)
        .groupBy(*doc, "gap")
        .agg(F.struct(F.min("place").alias("first"), F.max("place").alias("last")).alias("gap_range"))
        .groupBy(*doc)
        .agg(F.sort_array(F.collect_list("gap_range")).alias("gaps"))
    )
    changed = row.join(gaps, doc, "left").withColumn(
        "rest", F.when(F.col("gaps").isNotNull(), _without(F.split("text", SEPARATOR), F.col("gaps")))
    )
    removed = F.aggregate(
        "gaps", F.lit(0), lambda total, gap: total + gap["last"] - gap["first"] + 1
    )
    result = F.struct(
        F.coalesce("rest", "text").alias(text_col),
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )
    kept = [c for c in docs.columns if c.lower() not in (text_col.lower(), "removed_lines")]
    wide = changed.select("row", result.alias("result"))
    return wide.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        *[F.col("result").getField(c).alias(c) for c in (text_col, "removed_lines")],
    )


def _without(lines: Column, gaps: Column) -> Column:
    """The text of ``lines`` without the given ranges, which count only lines that have a word."""
    places = F.filter(
        F.transform(lines, lambda line, number: F.when(line.rlike(r"\S"), number)),
        lambda number: number.isNotNull(),
    )

    def piece(number: Column) -> Column:
        after = F.get(gaps, number - 1)["last"]
        before = F.get(gaps, number)["first"]
        start = F.coalesce(F.get(places, after) + 1, F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(places, before), F.size(lines)) - start)

    pieces = F.transform(F.sequence(F.lit(0), F.size(gaps)), piece)
    return F.array_join(F.flatten(pieces), SEPARATOR)
