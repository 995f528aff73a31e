"""From raw documents to training tokens, in five stages.

1. ``language``: documents in no known language go.
2. ``repeated_lines``: later copies of line runs of 50 words or more are cut out of the texts.
3. ``near_duplicates``: of documents alike in 80 % of their word 5-grams, the first one stays.
4. ``benchmarks``: documents that hold a benchmark passage go.
5. ``tokens``: what remains is encoded with a byte-level BPE vocabulary.

Each stage reads what the one before has written, so a lost executor or a restart never reaches
back further than one stage. ``TOKENIZER_DIR`` names the folder with the vocabulary file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.llm import bpe, decontamination, language
from lumireview.llm.line_runs import remove_repeated_runs
from lumireview.llm.near_duplicates import one_per_class
from lumireview.llm.queries import read, vocabulary_path
from lumireview.session import new_work_dir

#: The least share of a text's character n-grams that its language must know.
KNOWN_SHARE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach.

    Null texts, texts without letters and texts that no learned language explains go. If no
    document is labelled, there is nothing to compare with, and only texts without letters go.
    """
    filters = language.train(docs)
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), filters)
    if filters.languages:
        known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= KNOWN_SHARE)
    else:
        known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.where(known).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier document has; those left without text go."""
    cut = remove_repeated_runs(docs)
    changed = F.col("removed_lines") > 0
    chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    columns = [chars if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns]
    return cut.where(~changed | F.col("text").rlike(r"\S")).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``n_tokens`` and their packed token ``ids``."""
    return bpe.encode(docs, bpe.Vocabulary.from_file(vocabulary_path()))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
