import os
import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lendscope.llm import sentence_pieces
from lendscope.llm.sentence_pieces import PieceCoder, decode_ids, document_pieces, encode_texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no model")


def test_coder_equals_the_library(monkeypatch):
    library = SentencePieceProcessor(model_file=FILE)
    with open(FILE, "rb") as file:
        coder = PieceCoder(file.read())
    draw = random.Random(5)
    parts = [*"  \n\t\r'.é中ß½\U0001f600\x00﻿▁", "   ", "<s>", "</s>", "<0x41>", " the", "hello", "begin", "end"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["", None, " " * 500, "a" * 5000, "x " * 4000]
    monkeypatch.setattr(sentence_pieces, "MAX_TABLE_CHARS", 5000)  # tables start afresh between calls
    for a in range(0, len(texts), 500):
        some = texts[a:a + 500]
        ids, counts = coder.encode(some)
        rows = np.split(ids, np.cumsum(counts)[:-1])
        want = [library.encode(t or "", add_bos=True, add_eos=True) for t in some]
        assert [r.tolist() for r in rows] == want
        assert coder.decode(rows) == [library.decode(w) for w in want]


def test_decoding_any_ids_equals_the_library():
    library = SentencePieceProcessor(model_file=FILE)
    with open(FILE, "rb") as file:
        coder = PieceCoder(file.read())
    draw = np.random.default_rng(3)
    rows = [draw.integers(0, 1000, draw.integers(0, 12)).astype(np.int32) for _ in range(2000)]
    rows = [r[r > 2] for r in rows]
    assert coder.decode(rows) == [library.decode(r.tolist()) for r in rows]


def test_texts_come_back(spark):
    rows = [(1, "Grüße  an alle ", 0), (None, None, 1), (2, "", 2), (2, "", 2), (3, "▁x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = decode_ids(encode_texts(docs, FILE), FILE).collect()
    assert [(r.doc_id, r.text) for r in back] == [(1, "Grüße  an alle "), (None, ""), (2, ""), (2, ""), (3, " x")]
    assert encode_texts(docs.limit(0), FILE).count() == 0
    unknown = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert decode_ids(unknown, FILE).first().text is None


def test_report_of_all_documents(spark, sf001):
    library = SentencePieceProcessor(model_file=FILE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_pieces(spark, sf001).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
