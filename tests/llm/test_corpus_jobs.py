"""Every value that the corpus jobs return, against plain Python over whole tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lendscope.llm import jaccard_join, licenses, mixing, quality, token_counts, url_rules, vector_search
from tests.llm.test_jaccard_join import _plain_join
from tests.llm.test_mixing import _plain_targets

SIZES = pytest.mark.parametrize("size", ["sf0.001", "odd"])


def _documents(folder):
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text", "source"])
    return [(int(r.doc_id), r.text, r.source) for r in docs.astype(object).where(docs.notna(), None).itertuples()]


def _rows(table):
    return Counter(tuple(r) for r in table.collect())


def test_document_quality(spark, sf01):
    rows = quality.document_quality(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, *_ in _documents(sf01))
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    known = pd.read_parquet(os.path.join(sf01, "labels.parquet")).dropna(subset="quality").set_index("doc_id").quality
    held = [r.predicted == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known.index]
    assert len(held) > 20 and np.mean(held) >= 0.95


@SIZES
def test_page_verdicts(spark, data_root, size):
    folder = os.path.join(data_root, size)
    pages = pd.read_parquet(os.path.join(folder, "pages.parquet"), columns=["page_id", "url"])
    want = Counter()
    for page, url in pages.itertuples(index=False):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[(page, host, path, *(max(fits)[1:] if fits else (None, "allow")))] += 1
    got = url_rules.page_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict")
    assert _rows(got) == want


@SIZES
@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")
def test_document_tokens(spark, data_root, size):
    from tokenizers import Tokenizer

    folder = os.path.join(data_root, size)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, text, _ in _documents(folder):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[i, len((text or "").encode()), n, n > 1024] += 1
    assert _rows(token_counts.document_tokens(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit")) == want


@SIZES
def test_nearest_embeddings(spark, data_root, size):
    folder = os.path.join(data_root, size)
    table = pd.read_parquet(os.path.join(folder, "embeddings.parquet"), columns=["vec_id", "embedding"])
    kept = [(i, np.asarray(v, float)) for i, v in table.itertuples(index=False)
            if v is not None and np.isfinite(np.asarray(v, float)).all()]
    ids, whole = np.array([i for i, _ in kept]), np.floor(256 * np.array([v for _, v in kept])).astype(int)
    want = Counter()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        want.update((ids[at], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1))
    assert _rows(vector_search.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score")) == want


@SIZES
def test_source_mix(spark, data_root, size):
    folder = os.path.join(data_root, size)
    sizes = {i: (len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source) for i, text, source in _documents(folder)}
    totals = Counter()
    for n, source in sizes.values():
        totals[source] += n
    targets, taken = _plain_targets(totals), Counter()
    rows = mixing.source_mix(spark, folder).collect()
    assert len(rows) == len(sizes)
    for r in rows:
        n, source = sizes[r.doc_id]
        assert (r["size"], r.source_size) == (n, totals[source]) and r.target == pytest.approx(targets[source])
        assert r.taken in (0, n, 2 * n, 3 * n)
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target + 3


@SIZES
def test_similar_documents(spark, data_root, size):
    folder = os.path.join(data_root, size)
    want = _plain_join([(i, text) for i, text, _ in _documents(folder)])
    rows = jaccard_join.similar_documents(spark, folder).select("doc_id", "class_id", "n_links")
    assert _rows(rows) == Counter(want)


def _plain_notices(finder, text):
    """Licences with a passage close enough to a template, from every passage of every length."""
    words = licenses._words(licenses._lower(text or ""))
    found = set()
    for name, pairs in finder.pairs.items():
        for first in range(len(words) - 1):
            here = set()
            for last in range(first + 1, len(words)):
                here.add((words[last - 1], words[last]))
                if 2 * len(here & pairs) < finder.threshold * (len(here) + len(pairs)):
                    continue
                if all(any(words[k:k + len(mark)] == mark for k in range(first, last + 2)) for mark in finder.marks[name]):
                    found.add(name.partition("/")[0])
    return found


def test_notices_without_bounds():
    templates = {"A-1.0": "licensed under [the alpha license], [version 1]", "A": "licensed under [the alpha license]",
                 "B": "you may copy [this work] freely and share it with others", "C": "[all rights] reserved"}
    finder = licenses.NoticeFinder(templates, 0.8)
    draw = np.random.default_rng(5)
    vocabulary = sorted(set(re.findall(r"\w+", " ".join(templates.values())))) + ["other"]
    texts = ["", None, "the alpha license"]
    for _ in range(300):
        words = re.findall(r"\w+", " ".join(draw.choice(list(templates.values()), 2)))
        for _ in range(draw.integers(0, 4)):
            words[draw.integers(len(words))] = str(draw.choice(vocabulary))
        texts.append(" ".join(words))
    some = 0
    for text in texts:
        got, every = {n[0] for n in finder.find(text)}, _plain_notices(finder, text)
        assert got <= every and bool(got) == bool(every), text
        assert got == every or every & {"A", "A-1.0"}  # the exact version hides the vague one
        some += bool(got)
    assert 50 < some < len(texts)


@SIZES
def test_document_licenses(spark, data_root, size):
    folder = os.path.join(data_root, size)
    finder, want = licenses.NoticeFinder(licenses.TEMPLATES, 0.8), Counter()
    for i, text, _ in _documents(folder):
        found = finder.find(text)
        want[i, len(found), tuple(sorted({n[0] for n in found})), max((n[1] for n in found), default=None)] += 1
    rows = licenses.document_licenses(spark, folder).select("doc_id", "n_notices", "licenses", "dice").collect()
    assert Counter((r.doc_id, r.n_notices, tuple(r.licenses), r.dice) for r in rows) == want
