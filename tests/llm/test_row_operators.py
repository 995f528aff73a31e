"""Operators that add columns to each row: odd rows, empty tables, and accuracy on unseen texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumireview.llm import bpe, language, pseudo_likelihood, quality, toxicity
from lumireview.llm.token_counts import WordTrie, count_tokens, piece_scores
from tests.llm.samples import odd_documents, sentence


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def labelled(spark, rows, label):
    return spark.createDataFrame(rows, f"text string, {label} int")


@pytest.fixture(scope="module")
def steps(spark, vocabulary, pieces):
    """Each operator with a model trained on a few invented rows."""
    langs = spark.createDataFrame(
        [(sentence(i, lang), lang) for i in range(30) for lang in ("xa", "xb")],
        "text string, lang string",
    )
    filters = language.train(langs)
    good = [(sentence(i), 1) for i in range(30)]
    noisy = [(sentence(i + 100).replace(" ", " | ### "), 0) for i in range(30)]  # made-up noise
    votes = quality.train(labelled(spark, good + noisy, "quality"))
    # "grobble" is an invented insult
    rude = [(sentence(i + 50).replace(" the ", " grobble "), 1) for i in range(30)]
    calm = [(sentence(i + 200), 0) for i in range(60)]
    network = toxicity.train(labelled(spark, rude + calm, "toxic"), epochs=6)
    model = pseudo_likelihood.train(langs)
    return {
        "language": lambda df: language.identify(df, filters),
        "quality": lambda df: quality.score_quality(df, votes),
        "toxicity": lambda df: toxicity.score_toxicity(df, network),
        "likelihood": lambda df: pseudo_likelihood.score_texts(df, *model),
        "tokens": lambda df: bpe.decode(bpe.encode(df, vocabulary), vocabulary),
        "counts": lambda df: count_tokens(df, pieces),
    }


def test_models_judge_unseen_texts(spark, steps):
    unseen = spark.createDataFrame(
        [(f"{lang}{i}", sentence(i, lang)) for i in range(900, 920) for lang in ("xa", "xb")],
        "want string, text string",
    )
    found = steps["language"](unseen)
    assert found.where("substr(want, 1, 2) <> lang_pred").count() == 0

    pairs = [(1, sentence(i)) for i in range(900, 920)]
    noisy = [(0, t.replace(" ", " | ### ")) for _, t in pairs]
    scored = steps["quality"](spark.createDataFrame(pairs + noisy, "want int, text string"))
    assert scored.where("want <> predicted").count() <= 1

    rude = [(1, t.replace(" the ", " grobbled ", 2)) for _, t in pairs if t.count(" the ")]
    calm = [(0, t) for _, t in pairs]
    scored = steps["toxicity"](spark.createDataFrame(rude + calm, "want int, text string"))
    means = {r["want"]: r["s"] for r in scored.groupBy("want").agg(F.avg("score").alias("s")).collect()}
    assert means[1] > means[0] + 0.3


def test_likelihood_prefers_the_order_of_the_corpus(spark):
    cycle = ["one", "two", "three", "four", "five", "six"] * 15
    corpus = spark.range(3000).select(F.lit(" ".join(cycle)).alias("text"))
    mixed = " ".join(np.random.default_rng(1).permutation(cycle))
    texts = spark.createDataFrame([(1, " ".join(cycle)), (0, mixed)], "want int, text string")
    scored = pseudo_likelihood.score_texts(texts, *pseudo_likelihood.train(corpus))
    means = {r["want"]: r["mean_log_likelihood"] for r in scored.collect()}
    assert means[1] > means[0] + 0.2


def test_likelihood_learns_from_many_small_partitions(spark):
    cycle = ["one", "two", "three", "four", "five", "six"] * 15
    corpus = spark.range(0, 600, 1, 60).select(F.lit(" ".join(cycle)).alias("text"))
    mixed = " ".join(np.random.default_rng(1).permutation(cycle))
    texts = spark.createDataFrame([(1, " ".join(cycle)), (0, mixed)], "want int, text string")
    scored = pseudo_likelihood.score_texts(texts, *pseudo_likelihood.train(corpus))
    means = {r["want"]: r["mean_log_likelihood"] for r in scored.collect()}
    assert means[1] > means[0] + 1


def test_likelihood_charges_rare_words_for_themselves(spark):
    random = np.random.default_rng(2)

    def made_up(letters: str, count: int) -> str:  # invented words, most of them unique
        return " ".join("".join(random.choice(list(letters), 7)) for _ in range(count))

    texts = [f"{sentence(i)} {made_up('aeionrst', 40)}" for i in range(400)]
    model = pseudo_likelihood.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    unseen = [("known", sentence(900)), ("rare", made_up("aeionrst", 40)), ("noise", made_up("qxzjkvw", 40))]
    scored = pseudo_likelihood.score_texts(spark.createDataFrame(unseen, "want string, text string"), *model)
    means = {r["want"]: r["mean_log_likelihood"] for r in scored.collect()}
    assert means["known"] > means["rare"] + 1 > means["noise"] + 2


def test_models_without_labelled_rows(spark):
    none = spark.createDataFrame([("a b", None)], "text string, label int")
    documents = odd_documents(spark)
    filters = language.train(none, lang_col="label")
    assert language.identify(documents, filters).where("lang_pred <> 'und'").count() == 0
    assert quality.train(none, label_col="label") is None
    assert quality.score_quality(documents, None).where("score <> 0.5").count() == 0
    assert toxicity.train(none, label_col="label") is None
    assert toxicity.score_toxicity(documents, None).where("score <> 0").count() == 0


def test_bpe_equals_tokenizers(vocabulary):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random = np.random.default_rng(0)
    parts = "the ing tion 's 'll  \n\n \t 123 ### <|endoftext|> été 日本 \x1c ½ 😀 aaaaaaaa \r\n".split(" ")
    texts = ["".join(p + " " * random.integers(3) for p in random.choice(parts, 12)) for _ in range(2000)]
    texts += ["".join(random.choice(list("abcdethinglos r'"), 30)) for _ in range(2000)]
    for text in [*texts, "a" * 50_000, "ab cd " * 250_000]:
        packed = vocabulary.encoder.pack(text)
        ids = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert bpe.unpack(packed, vocabulary.offsets) == other.decode(ids, skip_special_tokens=False)


def test_trie_counts_equal_a_unigram_tokeniser(pieces):
    from tokenizers import Tokenizer, models

    spelled = [(f"<0x{b:02X}>", -99.0) for b in range(256)]
    other = Tokenizer(models.Unigram([("<unk>", -99.0), *pieces.items(), *spelled], 0, True))
    trie = WordTrie(pieces)
    words = {w for i in range(200) for w in sentence(i).split()} | {"日本語", "😀😀x", "a" * 300}
    assert {w: trie[w] for w in words} == {w: len(other.encode("▁" + w).ids) for w in words}


def test_likelihood_network_learns_each_text_once(spark):
    # Made-up corpus of equal texts, so it doesn't matter which of them a round takes.
    texts = ["calm cream keeps dry skin calm"] * 40
    corpus = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    vocabulary, network = pseudo_likelihood.train(corpus)
    expected = pseudo_likelihood.Network.untrained(vocabulary)
    for _ in range(pseudo_likelihood.ROUNDS):
        expected.learn(vocabulary.encode(texts[: len(texts) // pseudo_likelihood.ROUNDS])[0])
    np.testing.assert_allclose(network.table, expected.table, atol=1e-4)
