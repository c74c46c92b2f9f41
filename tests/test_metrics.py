import numpy as np
import pytest

from lendscope.operators import metrics

# (target, probability, auc, precision, recall, f1, log loss) worked out by hand.
CASES = [
    ([0, 1, 0, 1, 1], [.1, .9, .2, .4, .8], 1.0, 1.0, 2 / 3, 0.8, 0.314660),
    ([0, 1, 0, 1], [.1, .9, .2, .8], 1.0, 1.0, 1.0, 1.0, 0.164252),
    ([0, 0, 1, 1], [.05, .1, .9, .95], 1.0, 1.0, 1.0, 1.0, 0.078327),
    ([0, 1, 0, 1], [.2, .8, .6, .4], 0.75, 0.5, 0.5, 0.5, 0.569717),
    ([0, 1, 0, 1, 0, 1], [.1, .9, .2, .8, .3, .7], 1.0, 1.0, 1.0, 1.0, 0.228393),
]


def _preds(spark, rows):
    return spark.createDataFrame(rows, "g int, target int, probability double")


def test_fixture_metrics(spark):
    rows = [(i, y, p) for i, (ys, ps, *_) in enumerate(CASES) for y, p in zip(ys, ps)]
    got = {r.g: r for r in metrics.model_metrics(_preds(spark, rows), ["g"]).collect()}
    for i, (_, _, auc, prec, rec, f1, ll) in enumerate(CASES):
        assert got[i].roc_auc == pytest.approx(auc)
        assert got[i].log_loss == pytest.approx(ll, abs=1e-6)
    assert got[0].precision == pytest.approx(1.0) and got[0].recall == pytest.approx(2 / 3)


def test_auc_edge_cases(spark):
    rows = [(0, 0, 0.4), (0, 1, 0.4), (0, 0, 0.4), (1, 1, 0.3), (1, 1, 0.6)]
    got = {r.g: r for r in metrics.roc_auc(_preds(spark, rows), ["g"]).collect()}
    assert got[0].roc_auc == pytest.approx(0.5)
    assert got[1].roc_auc is None
    prf = metrics.precision_recall_f1(_preds(spark, [(0, 1, 0.1), (0, 0, 0.2)]), ["g"]).collect()[0]
    assert prf.precision == 0.0 and prf.recall == 0.0 and prf.f1 == 0.0


def _brute_auc(y, p):
    pos = [s for t, s in zip(y, p) if t == 1]
    neg = [s for t, s in zip(y, p) if t == 0]
    won = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return won / (len(pos) * len(neg))


def test_auc_matches_pair_counting(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(4):
        y = rng.integers(0, 2, 300)
        p = np.round(rng.random(300) * 0.5 + y * 0.2, 2)
        rows += [(g, int(a), float(b)) for a, b in zip(y, p)]
    df = _preds(spark, rows).repartition(3)
    exact = {r.g: r.roc_auc for r in metrics.roc_auc(df, ["g"], buckets=4).collect()}
    approx = {r.g: r.roc_auc for r in metrics.approx_roc_auc(df, ["g"]).collect()}
    for g in range(4):
        ys = [r[1] for r in rows if r[0] == g]
        ps = [r[2] for r in rows if r[0] == g]
        assert exact[g] == pytest.approx(_brute_auc(ys, ps), abs=1e-12)
        assert abs(approx[g] - exact[g]) <= 0.002


def _ref_roc(y, p):
    """Distinct thresholds descending; interior points with zero second difference dropped."""
    y, p = np.asarray(y), np.asarray(p)
    thr = np.unique(p)[::-1]
    fps = np.array([((p >= t) & (y == 0)).sum() for t in thr])
    tps = np.array([((p >= t) & (y == 1)).sum() for t in thr])
    keep = np.r_[True, np.logical_or(np.diff(fps, 2) != 0, np.diff(tps, 2) != 0), True]
    return ([np.inf] + list(thr[keep]), [0] + list(fps[keep] / (y == 0).sum()),
            [0] + list(tps[keep] / (y == 1).sum()))


def test_roc_curve_matches_numpy_version(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 400)
    p = np.round(rng.random(400) * 0.6 + y * 0.3, 2)
    rows = [(0, int(a), float(b)) for a, b in zip(y, p)]
    got = sorted(metrics.roc_curve(_preds(spark, rows).repartition(4), ["g"]).collect(),
                 key=lambda r: r.point_no)
    thr, fpr, tpr = _ref_roc(y, p)
    assert [r.point_no for r in got] == list(range(len(thr)))
    assert [r.threshold for r in got] == pytest.approx(thr)
    assert [r.fpr for r in got] == pytest.approx(fpr)
    assert [r.tpr for r in got] == pytest.approx(tpr)


def test_pr_curve_recall_never_increases(spark):
    rows = [(0, int(i % 3 == 0), round(i / 97, 3)) for i in range(97)]
    pts = metrics.pr_curve(_preds(spark, rows), ["g"]).collect()
    closing = [r for r in pts if r.threshold is None]
    assert len(closing) == 1 and closing[0].precision == 1.0 and closing[0].recall == 0.0
    ordered = sorted([r for r in pts if r.threshold is not None], key=lambda r: r.threshold)
    assert all(a.recall >= b.recall for a, b in zip(ordered, ordered[1:]))


def test_champion_tie_goes_to_logistic(spark):
    aucs = spark.createDataFrame([("r", "boosted_trees", 0.8), ("r", "logistic_regression", 0.8),
                                  ("s", "a_model", None), ("s", "b_model", None)],
                                 "run_id string, model_name string, roc_auc double")
    got = {(r.run_id, r.model_name): r.is_champion for r in metrics.select_champion(aucs).collect()}
    assert got[("r", "logistic_regression")] and not got[("r", "boosted_trees")]
    assert got[("s", "a_model")] and not got[("s", "b_model")]


def test_classification_report_rows(spark):
    rows = [(0, y, p) for y, p in zip([0, 1, 0, 1], [.2, .8, .6, .4])]
    rep = {r.label: r for r in metrics.classification_report(_preds(spark, rows), ["g"]).collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.5) and rep["accuracy"].precision is None
    assert rep["macro avg"].support == 4 and rep["Bad Credit"].support == 2
