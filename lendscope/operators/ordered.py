"""Running totals in value order without a window over a whole group.

A window ordered by score and partitioned only by (run, model) or by a binary label sends
every row of a group to one task. ``running_totals`` instead cuts each group into
order-preserving buckets at approximate quantiles of the ordering value, totals each
bucket, runs the small window over the bucket totals, and finishes with a window inside
each (group, bucket). Each final window partition holds about rows / (groups x buckets)
rows, and the bucket tables hold groups x buckets rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BROADCAST_CELLS = 2_000_000


def _lower_bound(edges: Column, value: Column, n_edges: int) -> Column:
    """Number of entries of the ascending array ``edges`` that are below ``value``.

    Binary lifting in a higher-order ``aggregate``: log2(n_edges) steps per row.
    """
    steps = []
    step = 1
    while step * 2 <= n_edges:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda acc, s: F.when(
            (acc + s <= n_edges) & (F.try_element_at(edges, acc + s) < value), acc + s
        ).otherwise(acc),
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    *,
    tie_cols: Sequence[str] = (),
    buckets: int = 256,
    accuracy: int = 10000,
    neighbours: bool = False,
    max_groups: int | None = None,
) -> DataFrame:
    """Add running totals over ``order_col`` (ascending, then ``tie_cols``) within each group.

    For every column ``c`` in ``sum_cols`` adds ``cum_c`` (inclusive running total) and
    ``total_c`` (group total). With ``neighbours`` also adds ``prev_<order_col>``,
    ``next_<order_col>``, ``prev_c`` and ``next_c`` from the adjacent rows of the group
    (null at the ends). ``order_col`` must be non-null.

    ``max_groups`` is a caller-proven bound on the number of groups; when groups x buckets
    is small the bucket tables are broadcast, otherwise the joins are left to the planner
    (adaptive execution converts them once the real sizes are known).
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)
    tie_cols = list(tie_cols)
    added_group = False
    if not group_cols:
        df = df.withColumn("_grp", F.lit(0))
        group_cols = ["_grp"]
        added_group = True
        max_groups = 1
    small = max_groups is not None and max_groups * buckets <= _BROADCAST_CELLS

    def maybe_broadcast(t: DataFrame) -> DataFrame:
        return F.broadcast(t) if small else t

    x = F.col(order_col)
    n_edges = buckets - 1
    quantiles = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*group_cols).agg(
        F.percentile_approx(x, quantiles, accuracy).alias("_edges"))
    bucketed = (
        df.join(maybe_broadcast(edges), group_cols)
        .withColumn("_bucket", _lower_bound(F.col("_edges"), x, n_edges))
        .drop("_edges")
    )

    order_key = F.struct(x, *[F.col(t) for t in tie_cols])
    aggs = [F.sum(c).alias(f"_bs_{c}") for c in sum_cols]
    if neighbours:
        aggs += [F.min(x).alias("_bmin"), F.max(x).alias("_bmax")]
        for c in sum_cols:
            aggs += [F.min_by(F.col(c), order_key).alias(f"_bfirst_{c}"),
                     F.max_by(F.col(c), order_key).alias(f"_blast_{c}")]
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*aggs)
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    cols = [*group_cols, "_bucket"]
    for c in sum_cols:
        cols += [F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_off_{c}"),
                 F.sum(f"_bs_{c}").over(whole).alias(f"total_{c}")]
    if neighbours:
        cols += [F.lag("_bmax").over(wb).alias("_pmax"), F.lead("_bmin").over(wb).alias("_nmin")]
        for c in sum_cols:
            cols += [F.lag(f"_blast_{c}").over(wb).alias(f"_plast_{c}"),
                     F.lead(f"_bfirst_{c}").over(wb).alias(f"_nfirst_{c}")]
    offsets = totals.select(*cols)

    joined = bucketed.join(maybe_broadcast(offsets), [*group_cols, "_bucket"])
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(x, *[F.col(t) for t in tie_cols])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [F.col(c) for c in df.columns]
    for c in sum_cols:
        out.append((F.col(f"_off_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}"))
        out.append(F.col(f"total_{c}"))
    if neighbours:
        has_prev = F.lag(x).over(w).isNotNull()
        has_next = F.lead(x).over(w).isNotNull()
        out.append(F.when(has_prev, F.lag(x).over(w)).otherwise(F.col("_pmax"))
                   .alias(f"prev_{order_col}"))
        out.append(F.when(has_next, F.lead(x).over(w)).otherwise(F.col("_nmin"))
                   .alias(f"next_{order_col}"))
        for c in sum_cols:
            out.append(F.when(has_prev, F.lag(c).over(w)).otherwise(F.col(f"_plast_{c}"))
                       .alias(f"prev_{c}"))
            out.append(F.when(has_next, F.lead(c).over(w)).otherwise(F.col(f"_nfirst_{c}"))
                       .alias(f"next_{c}"))
    result = joined.select(*out)
    if added_group:
        result = result.drop("_grp")
    return result
