"""Text analysis, the inverted index and search over review documents.

The analysis chain is: lower-case, split into word tokens, drop stop words, stem. Its tables
are ordinary DataFrames:

* tokens     (review_id, position, token)        kept tokens with 0-based positions
* vocabulary (token, term)                       one Porter stem per distinct token
* terms      (review_id, position, term)         the stemmed token stream
* postings   (review_id, term, tf, dl)           term frequency and document length
* lengths    (review_id, dl)                     every document, 0 tokens included

Stemming is the only Python step and runs once per distinct token, never per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumireview.functions.porter import stem_terms
from lumireview.functions.text import content_tokens, word_tokens
from lumireview.operators import matching
from lumireview.operators.common import top_k

SHINGLE_SIZE = 6


def tokenize(docs: DataFrame, text_col: str = "review_text", id_col: str = "review_id") -> DataFrame:
    """(review_id, position, token): kept tokens of each document with 0-based positions.

    The outer explode keeps Spark from inferring a "has tokens" filter, which would run the
    token expression a second time per document; the empty rows it adds are dropped instead.
    """
    return (
        docs.select(
            F.col(id_col).alias("review_id"),
            F.posexplode_outer(content_tokens(text_col)).alias("position", "token"),
        )
        .where(F.col("token").isNotNull())
        .withColumn("position", F.col("position").cast("int"))
    )


def tokens_with_length(docs: DataFrame, text_col: str = "review_text", id_col: str = "review_id") -> DataFrame:
    """(review_id, dl, position, token): kept tokens carrying their document's token count.

    The count is read off the same token array the rows are exploded from, so later groupings
    by (review_id, term, dl) need no separate pass over the document.
    """
    arrays = docs.select(F.col(id_col).alias("review_id"), content_tokens(text_col).alias("_toks"))
    return (
        arrays.select(
            "review_id",
            F.size("_toks").cast("int").alias("dl"),
            F.posexplode_outer("_toks").alias("position", "token"),
        )
        .where(F.col("token").isNotNull())
        .withColumn("position", F.col("position").cast("int"))
    )


def vocabulary(tokens: DataFrame, write: bool = True) -> DataFrame:
    """(token, term): each distinct token with its stem, computed once.

    A join on ``term`` makes Spark infer "term is not null" and push that filter through the
    distinct, which would run the stemmer on every token occurrence. Writing the small
    vocabulary once (when a shared folder is configured) keeps stemming at one call per
    distinct token.
    """
    from lumireview.session import materialize

    vocab = tokens.select("token").distinct().withColumn("term", stem_terms("token"))
    return materialize(vocab, "vocabulary") if write else vocab


def stemmed_terms(tokens: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """(review_id, position, term[, dl]): the token stream mapped through the vocabulary."""
    vocab = vocab if vocab is not None else vocabulary(tokens)
    keep = ["review_id", "position", "term"] + (["dl"] if "dl" in tokens.columns else [])
    return tokens.join(vocab, "token").select(*keep)


def postings(terms: DataFrame) -> DataFrame:
    """(review_id, term, tf, dl): term frequencies with the document's token count."""
    if "dl" in terms.columns:
        return terms.groupBy("review_id", "term", "dl").agg(
            F.count(F.lit(1)).cast("int").alias("tf")
        ).select("review_id", "term", "tf", "dl")
    per_term = terms.groupBy("review_id", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    return per_term.withColumn(
        "dl", F.sum("tf").over(Window.partitionBy("review_id")).cast("int")
    )


def document_lengths(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """(review_id, dl) for every document, 0 for text without kept tokens."""
    counts = tokens.groupBy("review_id").agg(F.count(F.lit(1)).cast("int").alias("dl"))
    return docs.select("review_id").join(counts, "review_id", "left").select(
        "review_id", F.coalesce("dl", F.lit(0)).alias("dl")
    )


def document_frequencies(index: DataFrame) -> DataFrame:
    """(term, df): number of documents containing each term."""
    return index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_stats(docs: DataFrame, tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Documents, documents with tokens, tokens, vocabulary size (stems) and mean length."""
    token_side = tokens.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("review_id").alias("documents_with_tokens"),
    )
    vocab_size = vocab.select("term").distinct().agg(F.count(F.lit(1)).alias("vocabulary"))
    documents = docs.agg(F.count(F.lit(1)).alias("documents"))
    return token_side.select(
        documents.scalar().alias("documents"),
        "documents_with_tokens",
        "tokens",
        vocab_size.scalar().alias("vocabulary"),
        F.try_divide(F.col("tokens").cast("double"), F.col("documents_with_tokens")).alias(
            "mean_length"
        ),
    )


def analyse_queries(queries: DataFrame, key_cols: list[str], text_col: str = "query_text") -> DataFrame:
    """(key..., term): the distinct analysed terms of each query, as for document text."""
    tokens = queries.select(*key_cols, F.explode(content_tokens(text_col)).alias("token"))
    # Query texts are few words: stemming them directly is cheaper than writing them out.
    return tokens.join(vocabulary(tokens, write=False), "token").select(*key_cols, "term").distinct()


def query_postings(
    docs: DataFrame, query_terms: DataFrame, text_col: str = "review_text"
) -> DataFrame:
    """(review_id, term, tf, dl) for the terms of some queries, without indexing anything else.

    The tokens that stem to a wanted term are looked up in the vocabulary and written down. Being
    few, they usually reach all tasks as a broadcast, and every other token is dropped right where
    its document is read, before any shuffle.
    """
    from lumireview.session import materialize

    tokens = tokens_with_length(docs, text_col)
    terms = query_terms.select("term").distinct()
    wanted = materialize(vocabulary(tokens).join(terms, "term", "left_semi"), "query-vocabulary")
    return postings(tokens.join(wanted, "token").select("review_id", "position", "term", "dl"))


def word_vocabulary(docs: DataFrame) -> DataFrame:
    """(token, term) of the words in ``docs``, as from ``matching.document_words``."""
    return vocabulary(docs.select(F.explode("words").alias("token")))


def length_stats(lengths: DataFrame) -> tuple[Column, Column]:
    """N and mean document length over documents with at least one token, as scalar subqueries."""
    nonempty = lengths.where(F.col("dl") > 0)
    return nonempty.agg(F.count(F.lit(1))).scalar(), nonempty.agg(F.avg("dl")).scalar()


def inverse_frequency(n_docs: Column) -> Column:
    """Weight of a term that ``df`` of so many documents have."""
    return F.log(F.lit(1.0) + (n_docs - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))


def bm25_scores(
    index: DataFrame,
    lengths: DataFrame,
    query_terms: DataFrame,
    key_cols: list[str],
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """(key..., review_id, score): BM25 summed over each query's distinct terms, in term order.

    The fixed order gives documents with equal parts equal scores, to the last digit.

    N and the mean document length cover documents with at least one token; both are scalar
    subqueries, evaluated once. Document frequencies are computed for the query terms only.
    """
    n_docs, avgdl = length_stats(lengths)
    wanted = query_terms.select("term").distinct()
    hits = index.join(wanted, "term", "left_semi")
    dfs = document_frequencies(hits)
    idf = inverse_frequency(n_docs)
    tf = F.col("tf").cast("double")
    norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / avgdl)
    contrib = idf * tf * F.lit(k1 + 1.0) / norm
    return (
        query_terms.join(hits, "term")
        .join(dfs, "term")
        .groupBy(*key_cols, "review_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", contrib.alias("part")))).alias("_parts"))
        .select(
            *key_cols,
            "review_id",
            F.aggregate("_parts", F.lit(0.0), lambda total, one: total + one["part"]).alias("score"),
        )
    )


DISPLAY_FIELDS = ("product_name", "brand_name", "rating", "skin_type", "review_title", "review_text")


def search(
    docs: DataFrame, index: DataFrame, lengths: DataFrame, query: str, k: int = 10
) -> DataFrame:
    """The k best BM25 matches of one query text, ties by review_id, with display fields."""
    spark = docs.sparkSession
    q = spark.createDataFrame([(query,)], "query_text string")
    terms = analyse_queries(q, [])
    scores = bm25_scores(index, lengths, terms, [])
    best = top_k(scores, k, [F.desc("score"), F.asc("review_id")])
    return (
        best.join(docs.select("review_id", *DISPLAY_FIELDS), "review_id")
        .select("review_id", "score", *DISPLAY_FIELDS)
        .orderBy(F.desc("score"), F.asc("review_id"))
    )


def batch_search(
    docs: DataFrame,
    requests: DataFrame,
    vocab: DataFrame | None = None,
    lengths: DataFrame | None = None,
    default_size: int = 10,
) -> DataFrame:
    """(request_id, rank, review_id, score): each request's best matches.

    ``docs`` has (review_id, dl, words), read several times; ``vocab`` maps its words to terms, if they
    aren't terms yet. ``lengths`` has the lengths of all documents, if ``docs`` lacks some. Requests with
    the same text are scored once; each takes as many hits as its own size.
    """
    sized = requests.select(
        "request_id", "query_text", F.coalesce("size", F.lit(default_size)).alias("_k")
    )
    texts = sized.groupBy("query_text").agg(F.max("_k").alias("_k"))
    terms = analyse_queries(texts, ["query_text", "_k"])
    nonempty = (docs if lengths is None else lengths).where(F.col("dl") > 0)
    n_docs, mean_length = nonempty.agg(F.count(F.lit(1)), F.avg("dl")).first()
    idf = inverse_frequency(F.lit(n_docs))
    ranked = matching.best_matches(docs, terms, ["query_text"], "_k", idf, mean_length or 1.0, vocab)
    return (
        sized.join(ranked.drop("_k"), "query_text")
        .where(F.col("rank") <= F.col("_k"))
        .select("request_id", F.col("rank").cast("int").alias("rank"), "review_id", "score")
    )


def passages(tokens: Column, size: int = SHINGLE_SIZE) -> Column:
    """Every run of ``size`` consecutive tokens of an array, joined by spaces; NULL if it has fewer."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (size - 1))
    runs = F.transform(starts, lambda at: F.array_join(F.slice(tokens, at, size), " "))
    return F.when(F.size(tokens) >= size, runs)


def shared_passages(docs: DataFrame, size: int = SHINGLE_SIZE) -> DataFrame:
    """(review_id, start, key, check, first_review_id) of all passages found in two or more documents.

    ``docs`` has (review_id, words), written down: the words are read several times. A passage is known by two hashes, 96 bits together. So its text
    needn't be shuffled, and all its places meet in one shuffle.
    """
    keys = F.transform(
        passages(F.col("words"), size), lambda p: F.struct(F.xxhash64(p).alias("key"), F.hash(p).alias("check"))
    )
    found = docs.select("review_id", keys.alias("_keys")).where(F.col("_keys").isNotNull())
    found = found.select("review_id", F.posexplode("_keys").alias("start", "_key")).select("review_id", "start", "_key.*")
    alike = Window.partitionBy("key", "check")
    return (
        found.withColumn("first_review_id", F.min("review_id").over(alike))
        .withColumn("_last", F.max("review_id").over(alike))
        .where(F.col("first_review_id") < F.col("_last"))
        .drop("_last")
    )


def repeated_passages(docs: DataFrame, text_col: str = "review_text", size: int = SHINGLE_SIZE) -> DataFrame:
    """Passages of ``size`` consecutive tokens found in at least two documents.

    The text of a passage is read from the first document that has it.
    """
    from lumireview.session import materialize

    words = materialize(docs.select("review_id", content_tokens(text_col).alias("words")), "document-words")
    counts = (
        shared_passages(words, size)
        .groupBy("key", "check")
        .agg(
            F.count_distinct("review_id").alias("doc_count"),
            F.min(F.struct("review_id", "start")).alias("_first"),
        )
        .select("doc_count", F.col("_first.review_id").alias("first_review_id"), F.col("_first.start").alias("start"))
    )
    text = F.array_join(F.slice("words", F.col("start") + 1, size), " ")
    return counts.join(words.withColumnRenamed("review_id", "first_review_id"), "first_review_id").select(
        text.alias("passage"), "doc_count", "first_review_id"
    )


def covered_positions(
    docs: DataFrame, buckets: DataFrame, text_col: str = "review_text", size: int = SHINGLE_SIZE
) -> DataFrame:
    """(bucket, review_id, position) of tokens inside a repeated passage of their bucket.

    A run of ``size`` consecutive tokens, not stemmed, is repeated in a document when it also occurs
    in a document of the same bucket with a smaller review_id. Only runs shared by two or more
    documents anywhere can qualify, so those are found first and everything else is dropped
    before runs meet bucket membership.
    """
    from lumireview.session import materialize

    words = materialize(docs.select("review_id", content_tokens(text_col).alias("words")), "document-words")
    bucket_runs = shared_passages(words, size).drop("first_review_id").join(buckets, "review_id")
    earlier = Window.partitionBy("bucket", "key", "check")
    return (
        bucket_runs.withColumn("_first", F.min("review_id").over(earlier))
        .where(F.col("review_id") > F.col("_first"))
        .select(
            "bucket", "review_id",
            F.explode(F.sequence("start", F.col("start") + size - 1)).alias("position"),
        )
        .distinct()
    )


def covered_bucket_terms(
    docs: DataFrame, terms: DataFrame, index: DataFrame, buckets: DataFrame, text_col: str = "review_text"
) -> DataFrame:
    """(bucket, review_id, term) where every occurrence of the term lies in a repeated passage.

    Such a term no longer counts for that bucket document. The table is small: it only holds
    documents that share a passage with an earlier document of the bucket.
    """
    covered = covered_positions(docs, buckets, text_col)
    counted = (
        covered.join(terms, ["review_id", "position"])
        .groupBy("bucket", "review_id", "term")
        .agg(F.count(F.lit(1)).alias("_covered"))
    )
    return (
        counted.join(index.select("review_id", "term", "tf"), ["review_id", "term"])
        .where(F.col("_covered") >= F.col("tf"))
        .select("bucket", "review_id", "term")
    )


def kept_bucket_terms(
    docs: DataFrame, terms: DataFrame, index: DataFrame, buckets: DataFrame, text_col: str = "review_text"
) -> DataFrame:
    """(bucket, review_id, term) for terms with at least one occurrence outside repeated passages."""
    doc_terms = index.select("review_id", "term").join(buckets, "review_id")
    gone = covered_bucket_terms(docs, terms, index, buckets, text_col)
    return doc_terms.join(gone, ["bucket", "review_id", "term"], "left_anti").select(
        "bucket", "review_id", "term"
    )


def name_fields(docs: DataFrame, ignore_above: int = 256) -> DataFrame:
    """Product-name index fields: raw word tokens and the exact value unless too long."""
    tokens = F.coalesce(word_tokens("product_name"), F.array().cast("array<string>"))
    keyword = F.when(F.length("product_name") <= ignore_above, F.col("product_name"))
    return docs.select("review_id", tokens.alias("name_tokens"), keyword.alias("name_keyword"))



class TextIndex:
    """The analysed form of a document collection's text field.

    Tables are built on first use. With ``materialize`` the stemmed term stream and the
    postings, which several searches and reports read, are computed once into the shared
    checkpoint folder instead of once per reader.
    """

    def __init__(self, docs: DataFrame, text_col: str = "review_text", materialize: bool = False):
        self.docs = docs
        self.text_col = text_col
        self._materialize = materialize
        self._cache: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            df = build()
            if self._materialize:
                from lumireview.session import materialize

                df = materialize(df, f"text-{name}")
            self._cache[name] = df
        return self._cache[name]

    @property
    def tokens(self) -> DataFrame:
        return tokenize(self.docs, self.text_col)

    @property
    def vocabulary(self) -> DataFrame:
        if "vocabulary" not in self._cache:
            self._cache["vocabulary"] = vocabulary(self.tokens)
        return self._cache["vocabulary"]

    def _term_stream(self) -> DataFrame:
        if "terms" in self._cache:
            return self._cache["terms"]
        return stemmed_terms(tokens_with_length(self.docs, self.text_col), self.vocabulary)

    @property
    def terms(self) -> DataFrame:
        return self._keep("terms", self._term_stream)

    @property
    def postings(self) -> DataFrame:
        return self._keep("postings", lambda: postings(self._term_stream()))

    @property
    def lengths(self) -> DataFrame:
        """(review_id, dl) for every document, read off its token array without a shuffle."""
        dl = F.size(F.coalesce(content_tokens(self.text_col), F.array().cast("array<string>")))
        return self.docs.select("review_id", dl.cast("int").alias("dl"))

    def frequencies(self) -> DataFrame:
        """(term, df) over all documents."""
        return document_frequencies(self.postings)
