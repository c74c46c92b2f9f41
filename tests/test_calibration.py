"""Calibration curves against the max-min formula of isotonic regression."""

import os

import numpy as np
import pandas as pd
import pytest

from lendscope.operators.calibration import apply_curves, fit_curves
from lendscope.plans import live_scores

NAMES = {"logistic": "logistic_regression", "boosted": "boosted_trees"}


def _isotonic(p, y):
    """Distinct scores and f at each: the largest over starts of the least mean over ends."""
    x, at = np.unique(p, return_inverse=True)
    n, total = np.cumsum([0, *np.bincount(at)]), np.cumsum([0, *np.bincount(at, weights=y)])
    k = len(x)
    means = np.full((k, k), np.inf)
    for i in range(k):
        means[i, i:] = (total[i + 1:] - total[i]) / (n[i + 1:] - n[i])
    least = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return x, np.array([least[:j + 1, j].max() for j in range(k)])


def _fit(spark, rows):
    return fit_curves(spark.createDataFrame(rows, "model string, p double, y int"), "model", "p", "y")


def test_small_curves(spark):
    curves = _fit(spark, [("a", 0.1, 0), ("a", 0.2, 1), ("a", 0.3, 0), ("a", 0.4, 1), ("b", 0.5, 1)]).cache()
    asked = [("a", 0.0, 0.0), ("a", 0.15, 0.25), ("a", 0.2, 0.5), ("a", 0.25, 0.5), ("a", 0.35, 0.75), ("a", 0.4, 1.0),
             ("a", 1.0, 1.0), ("b", 0.1, 1.0), ("c", 0.5, None), ("a", None, None), ("a", float("nan"), None), (None, 0.5, None)]
    rows = spark.createDataFrame(asked, "model string, p double, want double")
    got = apply_curves(rows, curves, "model", "p").collect()
    assert len(got) == len(asked)
    for r in got:
        assert r.calibrated == (None if r.want is None else pytest.approx(r.want))
    empty = apply_curves(rows, _fit(spark, []), "model", "p").collect()
    assert len(empty) == len(asked) and all(r.calibrated is None for r in empty)


def test_random_curves(spark):
    rng = np.random.default_rng(3)
    p = {m: np.round(rng.random(n) ** 2, d) for m, n, d in (("many", 3000, 3), ("few", 40, 1), ("distinct", 500, 9))}
    y = {m: (rng.random(len(v)) < v).astype(int) for m, v in p.items()}
    rows = pd.concat([pd.DataFrame({"model": m, "p": p[m], "y": y[m]}) for m in p])
    curves = fit_curves(spark.createDataFrame(rows), "model", "p", "y")
    got = apply_curves(spark.createDataFrame(rows), curves, "model", "p").toPandas()
    for m, mine in got.groupby("model"):
        x, f = _isotonic(p[m], y[m])
        assert np.allclose(mine.calibrated, f[np.searchsorted(x, mine.p)])
        assert mine.calibrated.mean() == pytest.approx(mine.y.mean())


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_calibrate_live_scores(spark, data_root, size):
    folder = os.path.join(data_root, size)
    live, models, held = (pd.read_parquet(os.path.join(folder, f"{n}.parquet"))
                          for n in ("live_scores", "model_registry", "holdout_predictions"))
    got = live_scores.calibrate_live_scores(spark, folder).toPandas().set_index("score_id")
    assert got.index.is_unique and set(got.index) == set(live.score_id)
    want = pd.Series(np.nan, live.score_id)
    for m in models.itertuples():
        base = held[(held.run_id == m.run_id) & (held.model_name == NAMES[m.kind]) & (held.split == "test")].dropna(
            subset="probability")
        mine = live[(live.model_id == m.model_id) & live.probability.notna()]
        if len(base):
            want[mine.score_id] = np.interp(mine.probability, *_isotonic(base.probability, base.target))
    assert np.allclose(got.calibrated, want[got.index], equal_nan=True)
