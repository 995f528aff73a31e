"""The jobs over whole tables: what they read, hold out and return, on small tables made up here."""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lumireview.llm import queries
from tests.llm.samples import sentence
from tests.llm.test_vector_codes import plain_codes


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Embeddings with unusable rows, copies and ties: the folder, and the usable rows."""
    folder = str(tmp_path_factory.mktemp("vectors"))
    random = np.random.default_rng(8)
    rows = [(i, i % 3 or None, [float(x) for x in random.integers(-40, 40, 16) / 64]) for i in range(260)]
    rows[70:90] = [(i, 1, rows[7][2]) for i in range(70, 90)]
    broken = [None, [math.nan] + [0.5] * 15, [math.inf] * 16, [None] + [0.5] * 15]
    table = rows + [(1000 + 50 * i, 2, vector) for i, vector in enumerate(broken)]
    schema = "vec_id long, label int, embedding array<double>"
    spark.createDataFrame(table, schema).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


def test_nearest_embeddings(spark, vectors):
    folder, rows = vectors
    scaled = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v in rows}
    expected = set()
    for query in range(0, 260, 50):
        scores = sorted((-int(scaled[query] @ v), i) for i, v in scaled.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score")
    assert {tuple(r) for r in got.collect()} == expected


def test_embedding_codes(spark, vectors):
    folder, rows = vectors
    codes, books = plain_codes([(i, v) for i, _, v in rows], 8, 16, 6, 4096)
    of_label = {}
    for i, label, _ in rows:
        of_label[label] = of_label.get(label, 0) + codes[i][1]
    whole = digest(",".join(str(x) for book in books for entry in book for x in entry).encode())
    got = queries.embedding_codes(spark, folder).collect()
    columns = ("vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert {tuple(r[c] for c in columns) for r in got} == {
        (i, *codes[i], of_label[label], whole) for i, label, _ in rows
    }


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    """Documents in two invented languages, some without text or language."""
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, sentence(i, lang), lang, "web") for i, lang in enumerate(["xa", "xb"] * 60)]
    rows += [(200, None, "xa", "web"), (201, "", None, None), (202, "12 34", "xb", "web"), (203, "  a\n b ", None, "x")]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_languages_hold_out_a_quarter(spark, texts):
    folder, rows = texts
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert got.keys() == {row[0] for row in rows}
    for number, text, lang, _ in rows:
        assert got[number].held_out == (zlib.crc32(str(number).encode()) % 4 == 2)
        assert got[number].lang_pred == (lang if number < 200 else "und") or number == 203
        assert 0 <= got[number].score <= 1


def test_token_digests_equal_the_libraries(spark, texts):
    folder, rows = texts
    names = os.environ["TOKENIZER_DIR"]
    bytes_model = Tokenizer.from_file(f"{names}/byte_bpe_50k.json")
    pieces_model = sentencepiece.SentencePieceProcessor(model_file=f"{names}/piece_bpe_32k.model")
    encoders = {
        queries.document_tokens: (
            lambda text: bytes_model.encode(text, add_special_tokens=False).ids,
            lambda ids: bytes_model.decode(ids, skip_special_tokens=False),
        ),
        queries.document_pieces: (
            lambda text: pieces_model.encode(text, add_bos=True, add_eos=True),
            pieces_model.decode,
        ),
    }
    for job, (encode, decode) in encoders.items():
        expected = set()
        for number, text, _, _ in rows:
            ids = encode(text or "")
            packed = np.array(ids, "<u4").tobytes()
            expected.add((number, len(ids), digest(packed), digest(decode(ids).encode())))
        got = job(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        assert {tuple(r) for r in got.collect()} == expected
