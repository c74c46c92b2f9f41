import numpy as np

from lendscope.llm.quality import (
    LineField, fit_quality, is_held_out, line_features, score_quality,
)


def test_marginals_match_enumeration():
    draw = np.random.default_rng(1)
    field = LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
    counts = np.array([1, 4, 2])
    x = draw.normal(size=(7, 3))
    got, _ = field.marginals(x, counts)
    first = 0
    for n in counts:
        unary = x[first:first + n] @ field.weights
        total, good = 0.0, np.zeros(n)
        for path in np.ndindex(*[2] * n):
            weight = np.exp(sum(u for u, y in zip(unary, path) if y)
                            + sum(field.moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            good += weight * np.array(path)
        np.testing.assert_allclose(got[first:first + n, 1], good / total)
        first += n


def test_features_of_odd_texts():
    own, length, counts = line_features([None, "", "a\n\nB" + "!" * 50_000])
    assert counts.tolist() == [1, 1, 3] and len(own) == 5 and np.isfinite(own).all()
    assert length.tolist() == [0, 0, 1, 0, 50_001]


def test_held_out_accuracy(spark):
    draw = np.random.default_rng(7)
    words = ["river", "stone", "quiet", "evening", "walked", "under", "bridge", "light", "slowly"]
    rows = []
    for i in range(400):
        line = lambda: " ".join(draw.choice(words, 8)).capitalize() + "."
        lines = [line() for _ in range(4)]
        if i % 4 == 0:
            lines[1:] = [x.upper().replace(" ", "## ") for x in lines[1:]]
        rows.append((i, "\n".join(lines), int(i % 4 != 0), "x"))
    docs = spark.createDataFrame([(i, t, x) for i, t, _, x in rows] + [(900, None, "x"), (901, "", "x")],
                                 "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows] + [(7, None), (5000, 1)],
                                   "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).withColumn("held", is_held_out()).collect()
    assert len(scored) == 402 and all(0 <= r.quality_score <= 1 for r in scored)
    held = [r for r in scored if r.held and r.doc_id < 400]
    right = sum((r.quality_score >= 0.3) == (r.doc_id % 4 != 0) for r in held)
    assert len(held) > 40 and right >= 0.95 * len(held)
    none = fit_quality(docs, labels.limit(0))
    assert len({r.quality_score for r in score_quality(docs, none).collect()}) == 1


def test_fit_reads_whole_texts(spark):
    good, bad = "The quiet river ran slowly under the bridge.", "BUY ## NOW ## BUY ## NOW ## BUY ##"
    rows = [(i, "\n".join([good] * 110 + [bad if i % 2 else good] * 90), 1 - i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = fit_quality(table.drop("quality"), table.drop("text"))
    fine, spoilt = field.scores([rows[0][1], rows[1][1]])
    assert fine > 0.7 and spoilt < 0.3
