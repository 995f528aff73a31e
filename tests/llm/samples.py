"""Small invented texts and tables shared by the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "xa": "the ing tion and er on that".split(),
    "xb": "ung der ich sch und ein ver".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string, ids string, row int, node string"


def sentence(seed: int, lang: str = "xa", words: int = 40) -> str:
    """Invented words of one language; equal seeds give equal texts."""
    pick = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)
    )


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in all columns, empty and very long texts, repeated rows and clashing column names."""
    rows = [
        (1, sentence(1), "xa"),
        (1, sentence(1), "xa"),
        (2, None, "xa"),
        (3, "", None),
        (4, " \n\t\n ", "xb"),
        (5, "12 34 !", "xb"),
        (6, sentence(6, words=60_000), "xa"),
        (None, sentence(7, "xb"), "xb"),
        (None, None, None),
        (8, "é́\U0001f600日本 x y", "xb"),
    ]
    return spark.createDataFrame([(*r, "old", "old", 7, None) for r in rows], SCHEMA)
