"""Calibration curves: the non-decreasing function of a score that fits 0/1 outcomes best.

Neighbouring scores whose outcomes fall instead of rise are pooled into blocks with one mean (isotonic
regression). Pooling may be done in any order, so each range of scores is pooled by its own task first.
The blocks left have different means, and n outcomes of 0 or 1 can't form more than about n^(2/3) such
blocks, so one task per curve can join them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = ["low", "high", "n", "total"]
_CELLS = 4096


def pool(blocks: Iterable[tuple], pooled: list[tuple] | None = None) -> list[tuple]:
    """Blocks (low, high, n, total) in order of score, joined until their means rise; added to those in ``pooled``."""
    pooled = [] if pooled is None else pooled
    for low, high, n, total in blocks:
        while pooled and pooled[-1][3] * n >= total * pooled[-1][2]:
            low, _, more, sum_before = pooled.pop()
            n, total = n + more, total + sum_before
        pooled.append((low, high, n, total))
    return pooled


def _rows(part: pd.DataFrame) -> Iterator[tuple]:
    # Python integers: products of counts don't overflow, so means are compared exactly.
    return zip(*[part[c].tolist() for c in _BLOCK])


def _pieces(part: pd.DataFrame) -> pd.DataFrame:
    """The curve as straight pieces from minus to plus infinity, flat within blocks and at both ends."""
    low, high, n, total = (np.array(c, dtype=float) for c in zip(*pool(_rows(part.sort_values("low")))))
    points, values = np.column_stack([low, high]).ravel(), np.repeat(total / n, 2)
    pieces = pd.DataFrame({
        "start": [-np.inf, *points], "stop": [*points, np.inf],
        "start_value": [values[0], *values], "stop_value": [*values, values[-1]]})
    return pieces[pieces["start"] < pieces["stop"]]


def fit_curves(rows: DataFrame, group: str, score: str, outcome: str) -> DataFrame:
    """One calibration curve per value of the string column ``group``, as straight pieces.

    ``score`` must be neither null nor NaN, ``outcome`` 0 or 1. No rows give no curve.
    """
    counts = rows.groupBy(group, F.col(score).alias("low")).agg(
        F.count("*").alias("n"), F.sum(F.col(outcome).cast("bigint")).alias("total"))
    ordered = (counts.select(group, "low", F.col("low").alias("high"), "n", "total")
               .repartitionByRange(group, "low").sortWithinPartitions(group, "low"))

    def pool_ranges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, pooled = None, []
        for part in parts:
            for key, mine in part.groupby(group, sort=False, dropna=False):
                if key != name and pooled:
                    yield pd.DataFrame(pooled, columns=_BLOCK).assign(**{group: name})
                    pooled = []
                name, pooled = key, pool(_rows(mine), pooled)
        if pooled:
            yield pd.DataFrame(pooled, columns=_BLOCK).assign(**{group: name})

    blocks = ordered.mapInPandas(pool_ranges, f"low double, high double, n bigint, total bigint, {group} string")

    def join_ranges(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return _pieces(part).assign(**{group: key[0]})

    return blocks.groupBy(group).applyInPandas(
        join_ranges, f"{group} string, start double, stop double, start_value double, stop_value double")


def _cell(score: Column) -> Column:
    """Number of the equal-width cell between 0 and 1 that holds the score; scores outside are in the outermost."""
    return F.greatest(F.lit(0.0), F.least(F.lit(_CELLS - 1.0), score * _CELLS)).cast("int")


def apply_curves(rows: DataFrame, curves: DataFrame, group: str, score: str) -> DataFrame:
    """Add ``calibrated``, the value of the group's curve at the score; null without a curve or a score.

    Pieces are listed under each cell that they touch, so that a row meets only those near its score.
    """
    pieces = curves.select(F.col(group).alias("_group"), "start", "stop", "start_value", "stop_value",
                           F.explode(F.sequence(_cell(F.col("start")), _cell(F.col("stop")))).alias("_cell"))
    p = F.when(~F.isnan(score), F.col(score))
    near = (F.col(group) == F.col("_group")) & (_cell(F.col("_score")) == F.col("_cell"))
    inside = (F.col("_score") >= F.col("start")) & (F.col("_score") < F.col("stop"))
    rise = F.col("stop_value") - F.col("start_value")
    sloped = F.col("start_value") + rise * ((F.col("_score") - F.col("start")) / (F.col("stop") - F.col("start")))
    value = F.when(rise == 0, F.col("start_value")).otherwise(F.least(sloped, F.col("stop_value")))
    return rows.withColumn("_score", p).join(pieces, near & inside, "left").select(
        *[F.col(c) for c in rows.columns], value.alias("calibrated"))
