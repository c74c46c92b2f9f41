import random
import re

from lendscope.llm import jaccard_join
from lendscope.llm.shingles import plan_bands


def _plain_join(rows, threshold=0.8):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for _, t in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links, label = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            same = (rows[i][1] or "") == (rows[j][1] or "")
            union = len(sets[i] | sets[j])
            if same or union and len(sets[i] & sets[j]) / union >= threshold:
                links[i] += 1
                links[j] += 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    least = {c: min(rows[i][0] for i in range(len(rows)) if label[i] == c) for c in set(label)}
    return {(rows[i][0], least[label[i]], links[i]) for i in range(len(rows))}


def test_join_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)  # several blocks in the largest group
    draw = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    origin = draw.choices(vocabulary, k=120)
    rows = [(100, None), (101, ""), (102, "Three short words"), (103, "three, short WORDS"), (104, "?")]
    for i in range(30):
        copy = list(origin)
        for _ in range(i % 4):
            copy[draw.randrange(120)] = draw.choice(vocabulary)
        rows.append((i, " ".join(copy)))
    rows += [(200 + i, " ".join(draw.choices(vocabulary, k=50))) for i in range(10)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")
    got = {(r.doc_id, r.class_id, r.n_links) for r in jaccard_join.join_similar(docs).collect()}
    want = _plain_join(rows)
    assert got == want
    kept = jaccard_join.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in want})


def test_empty_table_and_plan(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.join_similar(docs).count() == 0
    bands, rows = plan_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 128
