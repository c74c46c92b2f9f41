import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no vocabulary")


def test_counts_equal_the_library(spark):
    draw = random.Random(2)
    parts = [*"  \n\t\r'''srtvelmd12é中!?. ßΩ²½\U0001f600\x85\xa0\x00", "<|endoftext|>", "'re", "'ll", " the", "hello"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["", "a" * 5000, " " * 3000, "<|endoftext|>"]
    library = Tokenizer.from_file(FILE)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    np.testing.assert_array_equal(counter.count(texts), want)

    docs = spark.createDataFrame([(1, "café au lait", 0), (None, None, 0), (2, "", 0), (2, "", 0)],
                                 "doc_id long, text string, n_tokens int")
    got = [(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, FILE).collect()]
    assert got == [(1, 13, len(library.encode("café au lait").ids)), (None, 0, 0), (2, 0, 0), (2, 0, 0)]
