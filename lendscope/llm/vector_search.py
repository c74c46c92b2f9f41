"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors are dealt into blocks. For a block, every dimension has a list of the vectors sorted
by that component. A query reads all lists from its favourable end at the same pace and scores each
vector it meets in full. No vector further down can score more than the sum of the components
that the lists have come to; once the k-th best score exceeds that sum, the query stops.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.session import cut_lineage

#: Vectors and queries in a block; a task compares one block of each.
BLOCK = 16_384
QUERY_BLOCK = 16_384


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= cut)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def threshold_search(barred: list[np.ndarray], queries: np.ndarray, ids: np.ndarray,
                     vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions of its k best vectors in this block, and their scores.

    ``barred`` has the positions that each query may not find.
    """
    order = np.argsort(-vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    n = len(ids)
    depths = [0, *(d for d in (32 << i for i in range(40)) if d < n), n]
    out = []
    for own, query in zip(barred, queries):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = np.zeros(n, bool)
        met[own] = True
        found, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        for before, depth in zip(depths, depths[1:]):
            if depth == n:
                new = np.flatnonzero(~met)
            else:
                fresh = np.zeros(n, bool)
                fresh[order[before:depth, up]] = True
                fresh[order[n - depth:n - before, down]] = True
                new = np.flatnonzero(fresh & ~met)
                met[new] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, vectors[new] @ query])
            top = _best(ids[found], scores, k)
            found, scores = found[top], scores[top]
            if depth < n and len(found) == k:
                bound = lists[depth, up] @ query[up] + lists[n - 1 - depth, down] @ query[down]
                if scores[-1] > bound:
                    break
        out.append((found, scores))
    return out


def _search(k: int):
    """A function that searches one block of vectors for one block of queries."""

    def search(table: pa.Table) -> pa.Table:
        parts = []
        for asks in (True, False):
            part = table.filter(pa.compute.equal(table["_asks"], asks)).combine_chunks()
            rows = part["_v"].to_pylist()
            wide = max(map(len, table["_v"].to_pylist()), default=0)
            matrix = np.zeros((len(rows), wide), np.int64)
            for i, row in enumerate(rows):
                matrix[i, :len(row)] = row
            parts += [part, matrix]
        asked, queries, held, vectors = parts
        most = [int(np.abs(m.astype(float)).max(initial=0)) for m in (queries, vectors)]
        exact = np.float64 if most[0] * most[1] * max(1, queries.shape[1]) < 2 ** 53 else object
        same: dict[tuple[str, int], list[int]] = defaultdict(list)
        for name in ("_id", "_row"):
            for i, value in enumerate(held[name].to_pylist()):
                same[name, value].append(i)
        barred = [np.array(same.get(("_row", row), []) if own is None else same.get(("_id", own), []), np.int64)
                  for own, row in zip(asked["_id"].to_pylist(), asked["_row"].to_pylist())]
        ids = held["_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        found = threshold_search(barred, queries.astype(exact), ids, vectors.astype(exact), k)
        asker = np.repeat(np.arange(len(found)), [len(at) for at, _ in found]).astype(np.int64)
        at = np.concatenate([at for at, _ in found] or [[]]).astype(np.int64)
        return pa.table({
            "_asker": asked["_row"].take(pa.array(asker)), "query_id": asked["_id"].take(pa.array(asker)),
            "vec_id": held["_id"].take(pa.array(at)),
            "score": pa.array([int(s) for _, scores in found for s in scores], pa.int64())})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components become floor(scale x value) and scores are integer inner products, ties to the smaller
    id, null ids last. Vectors that are null or hold null or non-finite components take no part.
    Every other row can be found, also with a null id, but not by queries with its own id. Several
    vectors of one id count and ask each; only rows alike in id and vector are one. Shorter vectors
    are taken to end in zeros. ``is_query`` is an expression over the id column. Other columns play
    no part.
    """
    finite = F.forall(embedding, lambda x: F.coalesce(
        (x == x) & (F.abs(x) != float("inf")) & ~F.isnan(x), F.lit(False)))
    whole = F.transform("_e", lambda x: F.floor(x.cast("double") * scale))
    lone = F.when(F.col(vec_id).isNull(), F.monotonically_increasing_id())
    distinct = (vectors.where(F.col(embedding).isNotNull() & finite)
                .select(F.col(vec_id).cast("bigint").alias("_id"), F.col(embedding).alias("_e"),
                        F.coalesce(is_query, F.lit(False)).alias("_asks"), lone.alias("_lone")).distinct())
    rows = cut_lineage(distinct.select("_id", whole.alias("_v"), "_asks",
                                       F.monotonically_increasing_id().alias("_row")))
    count, asking = rows.agg(F.count("*"), F.count_if("_asks")).first()
    blocks, query_blocks = -(-count // BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.hash("_row"), F.lit(n))

    asked = rows.where("_asks").select("_row", "_id", "_v", "_asks", own(query_blocks).alias("_q"),
                                       spread(blocks).alias("_b"))
    held = rows.select("_row", "_id", "_v", F.lit(False).alias("_asks"), spread(query_blocks).alias("_q"),
                       own(blocks).alias("_b"))
    found = asked.unionByName(held).groupBy("_q", "_b").applyInArrow(
        _search(k), "_asker bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("_asker").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
