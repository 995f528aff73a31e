"""Operators that compare rows with each other, against brute force on small tables."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumireview.llm.decontamination import Seeds, find_overlaps, overlap, remove_contaminated, words_needed
from lumireview.llm.line_runs import remove_repeated_runs
from lumireview.llm.near_duplicates import choose_bands, near_duplicate_classes, one_per_class
from lumireview.llm.vector_search import top_k
from lumireview.llm.words import word_hashes
from tests.llm.samples import SCHEMA, odd_documents, sentence


def changed(text: str, every: int, word: str = "zzz") -> str:
    """The text with every n-th word exchanged."""
    return " ".join(word if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates_equal_brute_force(spark):
    texts = [sentence(i, words=60) for i in range(12)]
    pick = random.Random(4)
    for base in range(6):  # near copies with one or two exchanged words, and exact ones
        for _ in range(8):
            words = texts[base].split()
            for _ in range(pick.randint(0, 2)):
                words[pick.randrange(60)] = f"q{pick.randrange(3)}"
            texts.append(" ".join(words))
    texts += ["a b", "a b", "a c", "", "..."]
    sets = []
    for text in texts:
        words = text.split() if text != "..." else []
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets.append(runs or ({tuple(words)} if words else set()))
    linked = [
        [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
        for i, a in enumerate(sets)
    ]
    least = list(range(len(sets)))
    for _ in sets:
        least = [min([least[i], *(least[j] for j in linked[i])]) for i in range(len(sets))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicate_classes(df).collect()}
    assert found == {i: (least[i], len(linked[i])) for i in range(len(sets))}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999
    assert bands * rows <= 100


def test_near_duplicates_of_odd_rows(spark):
    documents = odd_documents(spark)
    rows = near_duplicate_classes(documents).collect()
    assert len(rows) == 10
    assert sorted(r["links"] for r in rows if r["doc_id"] == 1) == [1, 1]
    kept = one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == list("1234568") + ["None", "None"]
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def lines_left(documents: dict[int, str], min_words: int) -> dict[int, str]:
    """Brute force: every run of lines with enough words that stood somewhere before goes.

    Lines that also belong to the first copy of that run stay.
    """
    seen, result = {}, {}
    for number, text in sorted(documents.items()):
        lines = text.split("\n")
        solid = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for start in range(len(solid)):
            for end in range(start, len(solid)):
                run = tuple(lines[i] for i in solid[start : end + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    first, last = seen.setdefault(run, (number, end))
                    if (first, last) != (number, end):
                        gone.update(range(max(start, last + 1) if first == number else start, end + 1))
        cut = {solid[i] for i in gone}
        cut |= {k for i in gone if i + 1 in gone for k in range(solid[i], solid[i + 1])}
        result[number] = "\n".join(line for i, line in enumerate(lines) if i not in cut)
    return result


@pytest.mark.parametrize("min_words", [6, 20])
def test_line_runs_equal_brute_force(spark, min_words):
    pick = random.Random(min_words)
    pool = [sentence(i, words=pick.randint(1, 9)) for i in range(25)] + ["", "  "]
    documents = {i: "\n".join(pick.choices(pool, k=pick.randint(0, 12))) for i in range(60)}
    documents |= {100 + i: documents[i] for i in range(0, 60, 7)}
    documents |= {200: "\n".join(["three equal words"] * 5), 201: "\n".join(["one more", "line pair"] * 9)}
    df = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    result = {r["doc_id"]: r["text"] for r in remove_repeated_runs(df, min_words=min_words).collect()}
    assert result == lines_left(documents, min_words)


def test_line_runs_of_odd_rows(spark):
    documents = odd_documents(spark)
    result = remove_repeated_runs(documents)
    assert set(result.columns) == {*documents.columns, "removed_lines"}
    assert sorted(map(str, (r["text"] for r in result.collect()))) == sorted(
        map(str, (r["text"] for r in documents.collect()))
    )
    assert remove_repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_passages(spark):
    items = {i: sentence(1000 + i, words=30) for i in range(5)} | {8: "one two three four five six"}
    before, after = sentence(1, words=50), sentence(2, words=50)
    documents = {
        1: f"{before} {items[0]} {after}",
        2: f"{before} {changed(items[1], 8)} {after}",
        3: before,
        4: f"{before}, One: two three\nfour five six! {after}",
        5: " ".join(items[2].split()[:20]),
        6: " ".join(items[3].split()[:6]),
    }
    docs = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [*items.items(), (9, None), (10, "too short")], "item_id long, text string"
    )
    found = {(r["doc_id"], r["item_id"]): r for r in find_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (4, 8), (5, 2)}
    assert (found[1, 0]["first_word"], found[1, 0]["last_word"]) == (50, 79)
    odd = odd_documents(spark)
    kept = remove_contaminated(odd, benchmark)
    assert (kept.count(), set(kept.columns)) == (10, set(odd.columns))
    nothing = benchmark.limit(0)
    assert find_overlaps(docs, nothing).count() == 0
    assert find_overlaps(docs.limit(0), benchmark).count() == 0


def test_repeated_benchmark_texts_are_searched_once(spark, monkeypatch):
    sizes = []
    build = Seeds.__init__

    def counted(self, item_ids: list, texts: list[str]) -> None:
        sizes.append(len(texts))
        build(self, item_ids, texts)

    text = sentence(1, words=30)
    monkeypatch.setattr(Seeds, "__init__", counted)
    items = spark.createDataFrame([(i, text) for i in range(50)], "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (2, sentence(2))], "doc_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_overlaps(docs, items).collect()]
    assert sorted(found) == [(1, i) for i in range(50)]
    assert sizes == [1]


def test_contaminated_documents_go_whatever_their_ids(spark):
    leak, clean = sentence(1, words=30), sentence(2, words=30)
    rows = [(None, leak), (None, clean), (1, leak), (1, clean), (1, None), (2, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    kept = {tuple(r) for r in remove_contaminated(docs, items).collect()}
    assert kept == {(None, clean), (1, clean), (1, None)}


@pytest.mark.parametrize("size", range(5, 21))
def test_short_items_are_found_with_a_fifth_exchanged(size):
    item = [f"w{i}" for i in range(size)]
    seeds = Seeds([0], [" ".join(item)])

    def found(count: int) -> list[bool]:
        places = list(itertools.combinations(range(size), count))
        places = random.Random(size).sample(places, min(len(places), 300))
        texts = [" ".join(["x", *("y" if i in p else w for i, w in enumerate(item)), "z"]) for p in places]
        hits = {text for text, *_ in seeds.overlaps(texts)}
        return [i in hits for i in range(len(texts))]

    assert all(found(size // 5))
    if size < 15:
        assert not any(found(size // 5 + 1))


def test_top_k_equals_brute_force(spark):
    values = np.random.default_rng(2).integers(-6, 7, (300, 40))
    values[50:60] = values[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [1, None]), (1002, []), (None, [1] * 40), (1003, [5, 5]), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = top_k(df, df.where(F.col("vec_id") % 10 == 0), 5).collect()
    want = []
    for query in range(0, 300, 10):
        scores = values @ values[query]
        others = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(others, 1)]
    assert sorted(map(tuple, found)) == want
    assert top_k(df.limit(0), df, 5).count() == 0


def test_benchmark_search_equals_sliding_every_item_over_every_text():
    random = np.random.default_rng(6)
    pick = lambda size, kinds: " ".join(random.choice(list("abcdefghijklmnopqrstuvwxyz")[:kinds], size))
    items = [pick(size, kinds) for size in (1, 2, 3, 4, 6, 14, 40) for kinds in (1, 2, 26)] + ["", "?"]
    texts = [pick(60, kinds) for kinds in (1, 2, 3, 26) for _ in range(4)] + [None, "", *items]
    texts += [f"{pick(9, 26)} {item} {pick(9, 26)}" for item in items]
    expected = set()
    for number, text in enumerate(texts):
        words = word_hashes([text])[0]
        for other, item in enumerate(items):
            own = word_hashes([item])[0]
            shifts = range(1 - len(own), len(words)) if len(own) else []
            best = max((overlap(own, words, shift)[0] for shift in shifts), default=0)
            # Enough neighbouring words agree for a seed to hit, whatever its mask.
            if len(own) < 5 and best == len(own) > 0 or text and item and item in text and len(own) >= 5:
                expected.add((number, other))
    found = {(text, item) for text, item, *_ in Seeds(list(range(len(items))), items).overlaps(texts)}
    assert expected <= found
    for text, item in found - expected:  # substitutions: enough words agree at some alignment
        own, words = word_hashes([items[item]])[0], word_hashes([texts[text]])[0]
        best = max(overlap(own, words, shift)[0] for shift in range(1 - len(own), len(words)))
        assert best >= min(12, words_needed(len(own)))


def test_benchmark_search_survives_one_repeated_word():
    started = time.monotonic()
    seeds = Seeds(["zeros"], ["0 " * 200])
    at, _ = seeds.hits(word_hashes(["0 " * 200_000])[0], np.array([0]))
    assert len(at) < 2_000_000
    found = list(seeds.overlaps(["0 " * 20_000]))
    assert [f[:3] for f in found] == [(0, 0, 200)]
    assert time.monotonic() - started < 60
