"""How the wording of each source of documents differs from others in the same language.

Only terms in enough documents of a language count. These kept terms, sorted, become a minimal
acyclic transducer. All texts stream through it a second time to count the kept terms of each source;
its ordinals stand for the terms from then on, and also break ties, as they follow the terms' order.

A term is a run of ASCII letters and non-ASCII characters; only A to Z are lower-cased. Null texts,
languages and sources read as ``''``. Repeated rows count each time. An empty table gives an empty
result.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumireview.llm.columns import quoted
from lumireview.llm.transducer import SPACE, Transducer
from lumireview.session import materialize

#: Each byte in a term maps to itself or its lower case, all others to a space.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else SPACE for b in range(256))
#: Bytes of text that stream through the transducer side by side.
TEXT_BYTES = 1 << 20
#: A transducer holds about so many bytes of terms; larger vocabularies are cut into several, each with
#: its own pass over the texts.
BLOCK_BYTES = 8_000_000
#: Up to 2 ** ``SLICE_BITS`` terms and so many sources on each side are compared in one group.
SLICE_BITS = 12
TILE_SOURCES = 128
#: Shares are whole numbers of billionths, smoothed as if each term had been seen so often more.
SHARE_SCALE = 1_000_000_000
SMOOTHING = 5
COUNTS = "lang string, source string, ordinal long, n long"


def _clean(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(TERM_BYTES)


def kept_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Terms in at least ``min_documents`` documents of a language: lang, term, ordinal, block.

    Ordinals number the (lang, term) pairs in their order, from 0. Blocks are stretches of about
    ``BLOCK_BYTES`` or less, however many partitions the terms were sorted in.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                seen[lang].update(set(_clean(text).split()))
            for lang, terms in seen.items():
                if not terms:
                    continue  # nothing but empty texts
                words = [term.decode() for term in terms]
                yield pd.DataFrame({"lang": lang, "term": words, "n": list(terms.values())})

    common = (
        documents.select("lang", "text")
        .mapInPandas(counted, "lang string, term string, n long")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_documents)
    )
    in_order = common.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    place = F.monotonically_increasing_id()  # the partition, then the place in it
    in_order = materialize(in_order.select("lang", "term", place.alias("place")), "sorted-terms")

    in_order = in_order.withColumns(
        {
            "partition": F.shiftright("place", 33),
            "length": F.octet_length("lang") + F.octet_length("term"),
        }
    )
    before = (Window.unboundedPreceding, -1)
    earlier = Window.orderBy("partition").rowsBetween(*before)
    sizes = in_order.groupBy("partition").agg(F.count("*").alias("n"), F.sum("length").alias("length"))
    starts = sizes.select(  # one row for each partition
        "partition",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start_length"),
    )
    within = Window.partitionBy("partition").orderBy("place").rowsBetween(*before)
    length = F.col("start_length") + F.coalesce(F.sum("length").over(within), F.lit(0))
    numbered = in_order.join(starts, "partition").select(
        "lang",
        "term",
        (F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("ordinal"),
        F.floor(length / BLOCK_BYTES).alias("block"),
    )
    return materialize(numbered, "kept-terms")


def _beginning(lang: str) -> bytes:
    """What stands before a language's terms; sorts like the languages, and no other begins with it."""
    return lang.encode().replace(b"\0", b"\0\xff") + b"\0\0"


def _transducers(terms: DataFrame) -> Iterator[tuple[int, Transducer]]:
    """The transducer of each block, one at a time; their size is bounded by ``BLOCK_BYTES``."""
    def built(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("ordinal")
        words = (_beginning(lang) + term.encode() for lang, term in zip(block["lang"], block["term"], strict=True))
        return pd.DataFrame({"first": [block["ordinal"].iloc[0]], "packed": [pickle.dumps(Transducer(words))]})

    packed = materialize(
        terms.groupBy("block").applyInPandas(built, "first long, packed binary"),
        "term-transducers",
    )
    for row in packed.select("first").orderBy("first").collect():  # one number for each block
        block = packed.where(F.col("first") == row["first"]).first()
        yield block["first"], pickle.loads(block["packed"])


def _pieces(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bytes, text numbers, piece ends), about ``TEXT_BYTES`` at a time, never inside a term."""
    pieces, owners, size = [], [], 0
    for number, text in enumerate(texts):
        clean = _clean(text) + b" "
        start = 0
        while start < len(clean):
            stop = clean.find(b" ", start + TEXT_BYTES) + 1 or len(clean)
            pieces.append(clean[start:stop])
            owners.append(number)
            size += stop - start
            start = stop
            if size >= TEXT_BYTES:
                yield np.frombuffer(b"".join(pieces), np.uint8), np.array(owners), np.cumsum([*map(len, pieces)])
                pieces, owners, size = [], [], 0
    if pieces:
        yield np.frombuffer(b"".join(pieces), np.uint8), np.array(owners), np.cumsum([*map(len, pieces)])


def count_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences of the kept terms in each source: lang, source, ordinal, n."""
    found = None
    for first, transducer in _transducers(terms):
        shared = documents.sparkSession.sparkContext.broadcast(transducer)

        def counted(batches: Iterator[pd.DataFrame], shared=shared, first=first) -> Iterator[pd.DataFrame]:
            transducer = shared.value
            for batch in filter(len, batches):
                groups, names = pd.MultiIndex.from_frame(batch[["lang", "source"]]).factorize()
                starts = [transducer.follow(_beginning(lang)) for lang, _ in names]
                known = np.array([start is not None for start in starts])
                states, totals = np.array([start or (0, 0) for start in starts], np.int64).T
                keys, counts = [], []
                for text, owners, ends in _pieces(batch["text"].tolist()):
                    inside = np.concatenate([[False], text != SPACE])
                    at = np.flatnonzero(inside[1:] & ~inside[:-1])
                    group = groups[owners[np.searchsorted(ends, at, side="right")]]
                    at, group = at[known[group]], group[known[group]]
                    which, places = transducer.find(text, at, states[group], totals[group])
                    key, count = np.unique(group[which] << 40 | places, return_counts=True)
                    keys.append(key)
                    counts.append(count)
                rows = pd.DataFrame({"key": np.concatenate(keys), "n": np.concatenate(counts)})
                rows = rows.groupby("key", as_index=False)["n"].sum()
                group = names.take(rows["key"].to_numpy() >> 40)
                yield pd.DataFrame(
                    {
                        "lang": group.get_level_values(0).to_numpy(),
                        "source": group.get_level_values(1).to_numpy(),
                        "ordinal": first + (rows["key"] & ((1 << 40) - 1)),
                        "n": rows["n"],
                    }
                )

        part = documents.select("lang", "source", "text").mapInPandas(counted, COUNTS)
        part = part.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
        found = part if found is None else found.unionAll(part)
    if found is None:
        return documents.sparkSession.createDataFrame([], COUNTS)
    return materialize(found, "source-terms")


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term, in whole billionths plus one."""
    above = f"{SHARE_SCALE} * (cast({count} as decimal(20, 0)) + {SMOOTHING})"
    below = f"(cast({total} as decimal(20, 0)) + {SMOOTHING} * {terms})"
    return F.expr(f"if({terms} = 0, 0, 1 + ({above}) div {below})")


def _pair_sums(groups: DataFrame, counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Summed differences of every two sources of a language: lang, low, high, value.

    Terms are compared slice by slice, sources tile by tile. Each slice has a row without a term for
    every source, with its share for terms that it lacks.
    """
    piece = F.shiftright("ordinal", SLICE_BITS).alias("slice")
    slices = terms.groupBy("lang", piece).agg(F.count("*").alias("size"))
    bare = groups.join(slices, "lang", "left").select(
        "lang", "source", F.coalesce("slice", F.lit(-1)).alias("slice"), "tile", "tiles",
        F.coalesce("size", F.lit(0)).alias("size"), F.lit(None).cast("long").alias("ordinal"),
        share("0", "total", "terms").alias("share"),
    )
    present = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", piece, "tile", "tiles", F.lit(0).alias("size"), "ordinal",
        share("n", "total", "terms").alias("share"),
    )
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    tiled = bare.unionByName(present).select("*", other).withColumns(
        {"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}
    )

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        alone = rows[rows["ordinal"].isna()].sort_values("source")
        seen = rows[rows["ordinal"].notna()]
        column, ordinals = pd.factorize(seen["ordinal"])
        row = pd.Series(range(len(alone)), alone["source"].to_numpy())[seen["source"]].to_numpy(np.int64)
        default = alone["share"].to_numpy(np.int64)
        shares = np.repeat(default[:, None], len(ordinals), axis=1)
        shares[row, column] = seen["share"]
        unseen = int(alone["size"].max()) - len(ordinals)
        tile, names = alone["tile"].to_numpy(), alone["source"].to_numpy(object)
        low, high, values = [], [], []
        for number in range(len(alone)):
            # Within a tile each pair is met once; between tiles only pairs across them count.
            later = np.arange(number + 1, len(alone))
            if rows["a"].iloc[0] != rows["b"].iloc[0]:
                later = later[tile[later] != tile[number]]
            value = np.abs(shares[later] - shares[number]).sum(axis=1)
            values.append(value + unseen * np.abs(default[later] - default[number]))
            low.append(np.full(len(later), number))
            high.append(later)
        sides = {"low": names[np.concatenate(low)], "high": names[np.concatenate(high)]}
        return pd.DataFrame({"lang": rows["lang"].iloc[0], **sides, "value": np.concatenate(values)})

    sums = tiled.groupBy("lang", "slice", "a", "b").applyInPandas(
        compared, "lang string, low string, high string, value long"
    )
    return sums.groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """Compare each (lang, source) group with the language's other sources and its usual wording.

    Columns: lang, source, part, item, value (long), rank (int). Rows of part ``pair`` have another
    source as item, with the summed differences of all terms' shares. Rows of part ``term`` have the
    ``top_terms`` terms whose share in the source exceeds that in the whole language the most. Ranks
    run from the largest value, ties by item. Languages without kept terms have pairs of value 0.
    """
    texts = documents.select(
        *(F.coalesce(quoted(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    )
    terms = kept_terms(texts, min_documents)
    counts = count_terms(texts, terms)
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = materialize(
        texts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(vocabulary, "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumn("tile", F.floor((F.row_number().over(by_source) - 1) / TILE_SOURCES).cast("int"))
        .withColumn("tiles", F.max("tile").over(Window.partitionBy("lang")) + 1),
        "source-groups",
    )

    pairs = _pair_sums(groups, counts, terms)
    sides = F.explode(
        F.array(
            F.struct(F.col("low").alias("source"), F.col("high").alias("item")),
            F.struct(F.col("high").alias("source"), F.col("low").alias("item")),
        )
    )
    of_source = Window.partitionBy("lang", "source")
    pairs = pairs.select("lang", sides.alias("side"), "value").select(
        "lang", "side.source", F.lit("pair").alias("part"), "side.item", "value"
    )
    pairs = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "item")))

    usual = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("all_n"))
    all_total = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))
    above = (
        counts.join(groups, ["lang", "source"])
        .join(usual, ["lang", "ordinal"])
        .join(all_total, "lang")
        .withColumn("value", share("n", "total", "terms") - share("all_n", "all_total", "terms"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "ordinal")))
        .where(F.col("rank") <= top_terms)
        .join(terms.select("ordinal", F.col("term").alias("item")), "ordinal")
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    )
    return pairs.unionByName(above)
