"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for edges (a, b).

    Every round gives each node the least label among its neighbours and then that label's own
    label, which halves the way to go. Rounds are written to the shared checkpoint folder, so
    a lost executor costs one round. Repeated edges and self-loops do no harm.
    """
    pairs = cut_lineage(
        edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct())
    labels = cut_lineage(pairs.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.col("node")).alias("label")))
    while True:
        near = (pairs.join(labels, F.col("b") == F.col("node"))
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        least = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("mid"))
        of_mid = labels.select(F.col("node").alias("mid"), F.col("label").alias("next"))
        step = cut_lineage(least.join(of_mid, "mid").select(
            "node", F.least("mid", "next").alias("label"),
            (F.least("mid", "next") != F.col("old")).alias("moved")))
        labels = step.select("node", "label")
        if step.where("moved").isEmpty():
            return labels
