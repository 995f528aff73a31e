"""Jobs of (spark, tables_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.llm import (
    bpe,
    decontamination,
    language,
    pieces,
    pseudo_likelihood,
    quality,
    toxicity,
)
from lumireview.llm.divergence import source_divergence
from lumireview.llm.line_runs import remove_repeated_runs
from lumireview.llm.near_duplicates import near_duplicate_classes
from lumireview.llm.token_counts import count_tokens, piece_scores
from lumireview.llm.vector_codes import compress
from lumireview.llm.vector_search import top_k
from lumireview.session import materialize


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    filters = language.train(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.Vocabulary.from_file(vocabulary_path())
    decoded = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose text, or a large part of it, stands in a document."""
    return decontamination.find_overlaps(
        read(spark, tables_dir, "documents").select("doc_id", "text"),
        read(spark, tables_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document already has."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(documents).select("doc_id", "removed_lines", "text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(documents, scores).select("doc_id", "n_tokens")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding.

    Components are scaled by 256 and rounded down, so scores are exact integers.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    embeddings = (
        read(spark, tables_dir, "embeddings")
        .where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
        .select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        )
    )
    return top_k(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def labelled_documents(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Text and one label of the labelled documents outside the held-out fifth."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", label)
    return documents.where(fold(5) != 0).join(labels, "doc_id").select("text", label)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside one fifth."""
    model = quality.train(labelled_documents(spark, tables_dir, "quality"))
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside one fifth."""
    network = toxicity.train(labelled_documents(spark, tables_dir, "toxic"))
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, network)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole corpus."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = pseudo_likelihood.score_texts(documents, *pseudo_likelihood.train(documents))
    return scored.select("doc_id", "n_words", "log_likelihood", "mean_log_likelihood")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece token count of every document, with digests of its ids and of the decoded text."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.PieceVocabulary(path)
    decoded = pieces.decode(pieces.encode(documents, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short code of every embedding, with its error, that of all with its label, and the codebooks' digest."""
    embeddings = read(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = compress(embeddings)
    coded = materialize(coded.select("vec_id", "label", "code", "error"), "embedding-codes")
    of_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = coded["label"].eqNullSafe(of_label["label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, same).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's wording departs from other sources and from the whole of its language."""
    return source_divergence(read(spark, tables_dir, "documents"))
