"""Live-score reports checked against pandas on the same rows."""

import os

import numpy as np
import pandas as pd
import pytest

from lendscope.plans import live_scores

NAMES = {"logistic": "logistic_regression", "boosted": "boosted_trees"}


def _tables(folder):
    names = ("live_scores", "model_registry", "holdout_predictions", "loan_applications")
    live, models, held, apps = (pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in names)
    live["month"] = live.scored_at.dt.strftime("%Y-%m-01")
    return live, models.set_index("model_id"), held, apps


def _auc(y, p):
    wins = np.sign(p[y == 1][:, None] - p[y == 0][None, :])
    return (wins.mean() + 1) / 2 if wins.size else None


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_monitor_live_scores(spark, data_root, size):
    folder = os.path.join(data_root, size)
    live, models, held, _ = _tables(folder)
    got = {(r.model_id, str(r.month)): r for r in live_scores.monitor_live_scores(spark, folder).collect()}
    assert set(got) == set(zip(live.model_id, live.month))
    for key, rows in live.groupby(["model_id", "month"]):
        r, p, model = got[key], np.sort(rows.probability.dropna()), models.loc[key[0]]
        test = held[(held.run_id == model.run_id) & (held.model_name == NAMES[model.kind]) & (held.split == "test")]
        b = np.sort(test.probability)
        assert (r.n_scored, r.n_failed, r.baseline_n) == (len(p), len(rows) - len(p), len(b))
        assert r.bad_share == pytest.approx((p >= model.threshold).mean())
        x = np.union1d(b, p)
        gap = np.abs(np.searchsorted(b, x, "right") / len(b) - np.searchsorted(p, x, "right") / len(p))
        if len(b) <= 1000:
            assert r.method == "ks" and r.statistic == pytest.approx(gap.max())
            assert r.drifted == (r.p_value <= 0.05)
        else:
            assert r.method == "wasserstein" and r.p_value is None
            assert r.statistic == pytest.approx((gap[:-1] * np.diff(x)).sum() / max(b.std(), 0.001))
            assert r.drifted == (r.statistic >= 0.1)


def test_backtest_live_scores(spark, sf01):
    live, models, _, apps = _tables(sf01)
    outcome = apps.sort_values("loaded_at").drop_duplicates("application_id", keep="last").set_index(
        "application_id").target
    last = live.dropna(subset="probability").sort_values(["scored_at", "score_id"]).drop_duplicates(
        ["application_id", "model_id"], keep="last")
    last = last.assign(y=last.application_id.map(outcome))
    got = {(r.model_id, str(r.month)): r for r in live_scores.backtest_live_scores(spark, sf01).collect()}
    assert set(got) == set(zip(last.model_id, last.month))
    for key, rows in last.groupby(["model_id", "month"]):
        r, known = got[key], rows.dropna(subset="y")
        assert (r.n_scored, r.n_known) == (len(rows), len(known))
        if not len(known):
            assert r.roc_auc is None and r.f1 is None and r.log_loss is None and r.bad_rate is None
            continue
        y, p = known.y.to_numpy(), known.probability.to_numpy()
        bad = p >= models.loc[key[0]].threshold
        assert r.roc_auc == pytest.approx(_auc(y, p))
        assert r.precision == pytest.approx(y[bad].mean() if bad.any() else 0)
        assert r.recall == pytest.approx(bad[y == 1].mean() if y.any() else 0)
        q = np.clip(p, 2.220446049250313e-16, 1 - 2.220446049250313e-16)
        assert r.log_loss == pytest.approx(-np.log(np.where(y == 1, q, 1 - q)).mean())
