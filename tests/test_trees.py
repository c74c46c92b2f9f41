import itertools
import math

import numpy as np
import pytest
from lendscope.sources.models import TreeNode


def _random_tree(rng, tree_id, features, depth):
    nodes = {}
    counter = itertools.count()

    def grow(d, cover):
        nid = next(counter)
        if d == depth or rng.random() < 0.2:
            nodes[nid] = TreeNode(tree_id, nid, None, None, -1, -1, False, float(rng.normal()), cover, None)
            return nid
        f = features[int(rng.integers(0, len(features)))]
        share = float(rng.uniform(0.2, 0.8))
        nodes[nid] = None
        left = grow(d + 1, cover * share)
        right = grow(d + 1, cover * (1 - share))
        nodes[nid] = TreeNode(tree_id, nid, f, float(rng.normal()), left, right, bool(rng.random() < 0.5),
                              None, cover, 1.0)
        return nid

    grow(0, 100.0)
    return nodes


def _f_s(nodes, x, S, index, nid=0):
    """Cover-weighted conditional expectation of one tree with the features in S known."""
    n = nodes[nid]
    if n.feature is None:
        return n.leaf_value
    lc, rc = nodes[n.left_child], nodes[n.right_child]
    j = index[n.feature]
    if j in S:
        v = x[j]
        go_left = n.default_left if math.isnan(v) else v < n.threshold
        return _f_s(nodes, x, S, index, n.left_child if go_left else n.right_child)
    total = lc.cover + rc.cover
    return (lc.cover * _f_s(nodes, x, S, index, n.left_child)
            + rc.cover * _f_s(nodes, x, S, index, n.right_child)) / total


def _brute_shapley(trees, ens, x):
    index = {f: i for i, f in enumerate(ens.features)}
    m = len(ens.features)
    phi = np.zeros(m)
    for j in range(m):
        others = [k for k in range(m) if k != j]
        for size in range(m):
            for S in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                with_j = sum(_f_s(t, x, set(S) | {j}, index) for t in trees.values())
                without = sum(_f_s(t, x, set(S), index) for t in trees.values())
                phi[j] += w * (with_j - without)
    return phi


def _age_band(age):
    if age is None:
        return None
    for label, lo, hi in (("young", 0, 25), ("adult", 25, 35), ("middle", 35, 50), ("senior", 50, 100)):
        if lo < age <= hi:
            return label
    return None


def _value(app, feature, codes):
    numeric = ("duration", "credit_amount", "installment_rate", "residence_since", "age",
               "existing_credits", "num_dependents")
    if feature in numeric:
        v = app[feature]
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
    if feature == "credit_per_month":
        a, d = app["credit_amount"], app["duration"]
        if a is None or d is None or math.isnan(a):
            return None
        return a / max(d, 1)
    for src in sorted(codes, key=len, reverse=True):
        if feature.startswith(src + "_"):
            level = feature[len(src) + 1:]
            actual = _age_band(app["age"]) if src == "age_group" else app[src]
            return 1.0 if actual == level else 0.0
    raise ValueError(feature)


def test_deployed_ensemble_matches_plain_tree_walk(spark, sf001):
    from lendscope.plans import scoring
    from lendscope.schema import CODE_FIELDS
    from lendscope.sources.applications import current_applications
    from lendscope.sources.models import load_trees, resolve_model

    model = resolve_model(spark, sf001, "boosted")
    trees = load_trees(spark, sf001, model.model_id)
    apps = {r.application_id: r.asDict() for r in current_applications(spark, sf001).limit(60).collect()}
    got = {r.application_id: r.margin for r in scoring.predict_with_trees(spark, sf001).collect()
           if r.application_id in apps}
    codes = CODE_FIELDS + ["age_group"]
    for aid, app in apps.items():
        total = model.base_margin
        for nodes in trees.values():
            n = nodes[0]
            while n.feature is not None and n.left_child >= 0:
                v = _value(app, n.feature, codes)
                left = n.default_left if v is None else v < n.threshold
                n = nodes[n.left_child if left else n.right_child]
            total += n.leaf_value
        assert got[aid] == pytest.approx(total, abs=1e-9)
