import numpy as np
import pytest

from lendscope.llm import mixing


def _plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / share for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_flight_keeps_both_totals():
    draw = np.random.default_rng(3)
    p, size = draw.random(500), draw.integers(0, 50, 500).astype(float)
    after = mixing.flight(p, size, draw)
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert after.sum() == pytest.approx(p.sum()) and after @ size == pytest.approx(p @ size)


@pytest.mark.parametrize("group", [20_000, 100])
def test_mix_reaches_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    sources = ["a"] * 500 + ["b"] * 20 + ["c"] * 5 + ["é"] * 60 + [None] * 40
    rows = [(i, "w " * (1 + i * 7 % 40), s, 9) for i, s in enumerate(sources)]
    rows += [(9000, None, "a", 9), (9001, "", None, 9), (9002, "x y", "b", 9), (9002, "x y", "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in {r[2] for r in rows}}
    for source, target in _plain_targets(sizes).items():
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(target)
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= max(3, 0.02 * target)
        assert all(0 <= r.copies <= 3 for r in own)
    again = mixing.mix_sources(docs.orderBy("text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_take_mix_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5), (2, "c", "t", 5)],
                                 "doc_id long, text string, source string, copies int")
    taken = mixing.take_mix(docs)
    assert set(taken.columns) == set(docs.columns) and all(r.copies > 0 for r in taken.collect())
    assert mixing.take_mix(docs.limit(0)).count() == 0
