import numpy as np

from lendscope.operators.ordered import running_totals


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        xs = rng.choice(np.arange(500), size=200 if g else 1, replace=False)
        for x in xs:
            rows.append((g, float(x), int(rng.integers(0, 5)), int(rng.integers(0, 3))))
    df = spark.createDataFrame(rows, "g int, x double, a long, b long").repartition(5)
    rt = running_totals(df, ["g"], "x", ["a", "b"], buckets=8, neighbours=True).collect()
    for g in range(3):
        mine = sorted([r for r in rt if r.g == g], key=lambda r: r.x)
        ref = sorted([r for r in rows if r[0] == g], key=lambda r: r[1])
        ca = np.cumsum([r[2] for r in ref])
        assert [r.cum_a for r in mine] == list(ca)
        assert all(r.total_a == ca[-1] for r in mine)
        xs = [r[1] for r in ref]
        assert [r.prev_x for r in mine] == [None] + xs[:-1]
        assert [r.next_x for r in mine] == xs[1:] + [None]
        bs = [r[3] for r in ref]
        assert [r.next_b for r in mine] == bs[1:] + [None]
        assert [r.prev_b for r in mine] == [None] + bs[:-1]
