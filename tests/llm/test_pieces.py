"""SentencePiece tokens: same ids and texts as the sentencepiece library, for odd and ordinary texts."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from lumireview.llm import pieces
from tests.llm.samples import SCHEMA, odd_documents, sentence


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(path):
    return pieces.PieceVocabulary(path)


def test_ids_and_texts_equal_the_library(spark, path, vocabulary):
    other = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(3)
    bits = ["the", "ing", " ", "  ", "▁", "é", "日本", "\n", "\t", "😀", "<s>", "</s>", "<0x41>", "1", "²", "\0", "a" * 30]
    texts = ["", " ", "   ", "▁", " a", "a ", "  a  b  ", "\n", "<unk>", "aaaa" * 500, "ab " * 50_000]
    texts += ["".join(pick.choices(bits, k=pick.randint(1, 25))) for _ in range(1500)]
    texts += ["".join(chr(pick.choice([pick.randint(1, 0xD7FF), pick.randint(0xE000, 0x10FFFF)])) for _ in range(30)) for _ in range(300)]
    texts += [sentence(i) for i in range(50)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    rows = pieces.decode(pieces.encode(documents, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = other.encode(texts[row["n"]], add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == other.decode(ids)


def test_odd_rows_and_empty_tables(spark, vocabulary):
    def both(df):
        return pieces.decode(pieces.encode(df, vocabulary), vocabulary)

    result = both(odd_documents(spark))
    rows = result.collect()
    assert len(rows) == 10 and len(set(result.columns)) == len(result.columns)
    for row in rows:
        if not row["text"]:
            assert (row["n_tokens"], row["decoded"]) == (2, "")
        assert row["row"] == 7
    assert both(spark.createDataFrame([], SCHEMA)).count() == 0
