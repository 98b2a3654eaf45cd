"""SentencePiece ids against the library's own encoder."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm import jobs
from skyledger.llm.piece_tokens import PieceTable, encode_pieces
from tests.llm.builders import corpus, varied

ODD = [None, "", " ", "  a  b ", "a\n\tb\r\n", "▁x▁▁", "ﬁ Ａ ²³.", "\0a", "<s> <0x0A> <unk>", "你好，世界　b", "x" * 70_000, "ab" * 3000, " " * 5000, "é👩‍👧 ", "=" * 300]
ALPHABET = [*"aeinrst  ▁.,'\nβéx1230=-_", "ing", "the", "▁▁", "你", "🙂"]


@pytest.fixture(scope="module")
def path():
    return jobs.tokenizer_path(jobs.PIECES)


def test_random_texts(path):
    rng, table, library = random.Random(4), PieceTable(path), SentencePieceProcessor(model_file=path)
    for _ in range(5000):
        text = "".join(rng.choices(ALPHABET, k=rng.randrange(40)))
        assert np.frombuffer(table.encode(text), "<i4").tolist() == library.encode(text), text


def test_documents(spark, path):
    texts = ODD + varied() + ODD
    library = SentencePieceProcessor(model_file=path)
    docs = corpus(spark, texts).withColumnRenamed("key", "ids").union(corpus(spark, ["no id"]).selectExpr("null", "* except (doc_id)"))
    found = {r.doc_id: (r.ids, r.decoded) for r in encode_pieces(docs, path).collect()}
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = library.encode(text or "")
        assert found[i] == (ids, library.decode(ids) if ids else "")
    assert len(found) == len(texts) + 1
    assert encode_pieces(docs.where("false"), path).count() == 0

