"""Column profiles, encoded features and grouped metrics checked against pandas on the same rows."""

import os

import numpy as np
import pandas as pd
import pytest

from lendscope.plans import applicants, scoring

MOMENTS = ["mean", "std", "min", "p25", "p50", "p75", "max"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def delivered(folder):
    rows = pd.read_parquet(os.path.join(folder, "loan_applications.parquet"))
    cutoff = pd.Timestamp("2024-01-01", tz=rows.applied_at.dt.tz)
    return rows.assign(side=np.where(rows.applied_at < cutoff, "baseline", "current"))


@pytest.fixture(scope="module")
def current(delivered):
    return delivered.sort_values("loaded_at").drop_duplicates("application_id", keep="last")


def _finite(column):
    x = column.astype(float)
    return x[np.isfinite(x)]


def _auc(y, p):
    wins = np.sign(p[y == 1][:, None] - p[y == 0][None, :])
    return (wins.mean() + 1) / 2 if wins.size else None


def _same(value, want):
    return value is None if want is None or want != want else value == pytest.approx(want)


def test_class_histogram(spark, folder, current):
    got = {}
    for r in applicants.class_histogram(spark, folder).collect():
        got.setdefault((r.feature, r.target), {})[r.bin] = r
    for (feature, target), bins in got.items():
        x = _finite(current[current.target == target][feature])
        edges = [bins[i].bin_low for i in range(1, 31)] + [bins[30].bin_high]
        assert (edges[0], edges[-1]) == (x.min(), x.max())
        assert [bins[i]["count"] for i in range(1, 31)] == np.histogram(x, edges)[0].tolist()
    assert len(got) == 4


def test_encoded_features(spark, folder, current):
    terms = pd.read_parquet(os.path.join(folder, "model_terms.parquet")).drop_duplicates(["model_id", "term_no"])
    models = pd.read_parquet(os.path.join(folder, "model_registry.parquet"))
    model = models[(models.kind == "logistic") & (models.stage == "Production")].iloc[0].model_id
    terms = terms[(terms.model_id == model) & (terms.feature != "intercept")].sort_values("term_no")
    rows = current.set_index("application_id")
    age = pd.cut(rows.age, [0, 25, 35, 50, 100], labels=["young", "adult", "middle", "senior"])
    rows = rows.assign(credit_per_month=rows.credit_amount / rows.duration.clip(lower=1), age_group=age.astype(object))
    order = terms.term_no.tolist()
    # Terms that lack their source or level are left to the tests of the scorecard.
    terms = terms[terms.source_column.notna() & (terms.level.notna() | terms.center.notna() & terms.scale.notna())]
    want = {t.term_no: (rows[t.source_column] - t.center) / t.scale if t.level is None or t.level != t.level
            else (rows[t.source_column] == t.level).astype(float) for t in terms.itertuples()}
    long = [*scoring.scaler_apply(spark, folder).collect(), *scoring.one_hot_encode(spark, folder).collect()]
    assert len(long) == len(rows) * len(order)
    assert all(_same(r.value, want[r.term_no][r.application_id]) for r in long if r.term_no in want)
    vectors = scoring.feature_matrix(spark, folder).collect()
    assert len(vectors) > 500
    for r in vectors[:300]:
        known = [(x, want[n][r.application_id]) for n, x in zip(order, r.features, strict=True) if n in want]
        np.testing.assert_allclose(*zip(*known))


def test_tree_importance(spark, folder):
    nodes = pd.read_parquet(os.path.join(folder, "tree_nodes.parquet")).drop_duplicates(["model_id", "tree_id", "node_id"])
    models = pd.read_parquet(os.path.join(folder, "model_registry.parquet"))
    model = models[(models.kind == "boosted") & (models.stage == "Production")].iloc[0].model_id
    gains = nodes[(nodes.model_id == model) & nodes.feature.notna()].groupby("feature").gain
    share = gains.mean() / gains.mean().sum()
    order = sorted(share.index, key=lambda f: (-share[f], f))[:15]
    got = sorted(scoring.tree_importance(spark, folder).collect(), key=lambda r: r["rank"])
    assert [(r.feature, r.splits) for r in got] == [(f, gains.size()[f]) for f in order]
    assert [r.importance for r in got] == pytest.approx([share[f] for f in order])
