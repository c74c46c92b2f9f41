"""The largest smaller loan that a boosted-tree ensemble would accept.

With an applicant's other fields fixed, each leaf of a tree is reached by one range of whole
amounts: splits on the amount, or on the monthly burden that follows from it, only narrow it.
Adding every leaf's value at the start of its range and taking it back at the end gives the margin
of all amounts at once, so none is tried one by one and none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.trees import CompiledEnsemble, _batch_matrix

#: A probability this close to the threshold counts as at it.
TOLERANCE = 1e-9
#: Applicants whose ranges are held in memory at a time.
_ROWS_AT_ONCE = 1000
_OFFERS = ("application_id bigint, credit_amount double, probability double, offer_amount bigint, "
           "offer_probability double")


def _first_reaching(threshold: float, divisor: np.ndarray) -> np.ndarray:
    """Smallest whole amounts that, divided, reach the threshold; exact where the product was rounded."""
    amount = np.ceil(threshold * divisor)
    amount = np.where((amount - 1) / divisor >= threshold, amount - 1, amount)
    return np.where(amount / divisor < threshold, amount + 1, amount)


def _leaf_ranges(tree: tuple, X: np.ndarray, divisors: dict[int, np.ndarray], end: np.ndarray) -> Iterator[tuple]:
    """(rows, first amounts, amounts after the last, leaf value) of the leaves that amounts from 1 to ``end`` reach.

    ``divisors`` holds, for each feature that follows the amount, what the amount is divided by.
    """
    _, feat, thr, left, right, dleft, leaf, _ = tree
    todo = [(0, np.arange(len(X)), np.ones(len(X)), end)]
    while todo:
        node, rows, first, end = todo.pop()
        if not len(rows):
            continue
        feature = feat[node]
        if feature < 0:
            yield rows, first, end, leaf[node]
        elif feature in divisors:
            cut = _first_reaching(thr[node], divisors[feature][rows])
            for child, a, b in ((left[node], first, np.minimum(end, cut)), (right[node], np.maximum(first, cut), end)):
                some = a < b
                todo.append((child, rows[some], a[some], b[some]))
        else:
            x = X[rows, feature]
            goes_left = np.where(np.isnan(x), dleft[node], x < thr[node])
            for child, mine in ((left[node], goes_left), (right[node], ~goes_left)):
                todo.append((child, rows[mine], first[mine], end[mine]))


def largest_accepted(ens: CompiledEnsemble, X: np.ndarray, amounts: np.ndarray, months: np.ndarray,
                     threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's largest whole amount below its own that is labelled good, and its probability; NaN if none is."""
    divisors = {i: d for name, d in (("credit_amount", np.ones(len(X))), ("credit_per_month", months))
                for i, feature in enumerate(ens.features) if feature == name}
    rows, at, change = [], [], []
    for tree in ens.trees:
        for r, first, end, value in _leaf_ranges(tree, X, divisors, np.ceil(amounts)):
            rows += [r, r]
            at += [first, end]
            change += [np.full(len(r), value), np.full(len(r), -value)]
    offers = np.full(len(X), np.nan)
    if rows:
        rows, at, change = np.concatenate(rows), np.concatenate(at), np.concatenate(change)
        order = np.lexsort((at, rows))
        at, change = at[order], change[order]
        ends = np.cumsum(np.bincount(rows, minlength=len(X)))
        for i, (start, stop) in enumerate(zip([0, *ends[:-1]], ends)):
            steps = at[start:stop]
            p = _probability(ens.base_margin + np.cumsum(change[start:stop][:-1]))
            good = np.flatnonzero((steps[:-1] < steps[1:]) & (p < threshold - TOLERANCE) & np.isfinite(steps[1:]))
            if len(good):
                offers[i] = steps[good[-1] + 1] - 1
    changed = X.copy()
    for feature, divisor in divisors.items():
        changed[:, feature] = offers / divisor
    return offers, np.where(np.isnan(offers), np.nan, _probability(ens.margin(changed)))


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def smaller_offers(apps: DataFrame, ens: CompiledEnsemble, threshold: float) -> DataFrame:
    """One row for each applicant labelled bad, with the largest smaller loan labelled good; null if there is none.

    ``apps`` must have an amount and a duration in every row. One Arrow pass scores, filters and searches.
    """
    months = F.greatest(F.col("duration"), F.lit(1)).cast("double")
    inputs = apps.select("application_id", F.col("credit_amount").alias("_amount"), months.alias("_months"),
                         *ens.feature_columns())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            X, known = _batch_matrix(batch, ens.features), _batch_matrix(batch, ["_amount", "_months"])
            p = _probability(ens.margin(X))
            bad = np.flatnonzero(p >= threshold - TOLERANCE)
            for start in range(0, len(bad), _ROWS_AT_ONCE):
                some = bad[start:start + _ROWS_AT_ONCE]
                offers, chances = largest_accepted(ens, X[some], *known[some].T, threshold)
                none = np.isnan(offers)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("application_id").take(pa.array(some)), pa.array(known[some, 0]), pa.array(p[some]),
                     pa.array(np.where(none, 0, offers).astype(np.int64), mask=none), pa.array(chances, mask=none)],
                    names=["application_id", "credit_amount", "probability", "offer_amount", "offer_probability"])

    return inputs.mapInArrow(search, _OFFERS)
