"""The word-table encoder against the public library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from frayscope.llm import sentence_pieces as sp

ODD = ["", " ", "   ", "a" + " " * 40 + "b", "\n\n\tx", "▁a▁", "\x00", "<s></s><0x0A>", "é🙂" * 30, "日本語のテキスト" * 20, "x" * 5000, "ab\r\n  cd"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


def test_ids_and_texts_equal_the_library(model, library):
    table = sp.PieceTable(sp.read_vocabulary(model))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab e\n▁  tho日é🙂") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(table.encode(text), sp.ID).tolist() == ids, text
        assert table.decode(ids) == library.decode(ids), text


def test_any_ids_decode_as_in_the_library(model, library):
    table, rng = sp.PieceTable(sp.read_vocabulary(model)), random.Random(2)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(260), rng.randrange(3), 0xE2 + 3, 0x96 + 3, 0x81 + 3]) for _ in range(rng.randrange(9))]
        assert table.decode(ids) == library.decode(ids), ids


def test_documents_round_trip(spark, model, library):
    vocabulary = sp.read_vocabulary(model)
    rows = [(k, text, "en") for k, text in enumerate([*ODD, None, ODD[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    assert sp.encode_documents(docs, vocabulary).columns == ["doc_id", "token_ids"]
    found = {r["doc_id"]: r for r in sp.digest_documents(docs, vocabulary).collect()}
    for k, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[k]["n_tokens"] == len(ids)
        assert found[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[k]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert sp.digest_documents(docs.limit(0), vocabulary).collect() == []
