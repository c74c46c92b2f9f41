"""Mix sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. A document of the source then enters the mix
target / size times on average: a whole number of copies for certain, and one more with the
fractional rest as its probability. The cube method decides these rests together: it takes
three undecided documents at a time and moves their probabilities along the one direction
that changes neither the number of documents nor the number of words, until one of them is 0
or 1. Sources are cut into groups that do this side by side; each leaves two undecided
documents at most, which the next pass gathers. The last two of a source are rounded to the
nearest total.
"""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.session import cut_lineage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Documents that one task decides together.
GROUP = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of (source, size).

    Sources in code-point order, null last, get the weights in turn. Targets share the total
    size by weight and stop at ``max_repeats`` times their source's size; what is left over is shared
    again. In order of the weight unit at which a source is full, it is full exactly when
    filling all sources up to that unit needs no more than the total. The windows see one
    row for each source, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    given = F.array(*[F.lit(float(w)) for w in weights])
    cap = (F.col("source_size") * max_repeats).cast("double")
    everything = Window.partitionBy()
    upto = Window.orderBy("_full_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        totals.withColumn("_turn", turn).withColumn("_cap", cap)
        .withColumn("_weight", F.get(given, F.col("_turn") % len(weights)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(upto))
        .withColumn("_full", F.sum("_cap").over(upto) + F.col("_full_at") * F.col("_open")
                    <= F.col("_total"))
    )
    rest = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(rest * F.col("_weight") / shared)
    return filled.select("source", "source_size", "n_docs", target.alias("target"))


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Probabilities after the flight: all but two at most are 0 or 1.

    Their sum, and their sum weighted by ``size``, stay what they were.
    """
    p = p.copy()
    undecided = np.flatnonzero((p > 0) & (p < 1))
    draws = rng.random(len(undecided) + 1).tolist()
    held: list[list[float]] = []
    for turn, at in enumerate(undecided.tolist()):
        held.append([at, float(p[at]), float(size[at])])
        if len(held) < 3:
            continue
        (_, p1, s1), (_, p2, s2), (_, p3, s3) = held
        way = (s2 - s3, s3 - s1, s1 - s2) if s1 != s2 or s2 != s3 else (1.0, -1.0, 0.0)
        up = min((1 - q if u > 0 else q) / abs(u) for q, u in zip((p1, p2, p3), way) if u)
        down = min((q if u > 0 else 1 - q) / abs(u) for q, u in zip((p1, p2, p3), way) if u)
        step = up if draws[turn] * (up + down) < down else -down
        left = []
        for one, u in zip(held, way):
            one[1] += step * u
            if one[1] < 1e-9 or one[1] > 1 - 1e-9:
                p[one[0]] = round(one[1])
            else:
                left.append(one)
        held = left
    for at, q, _ in held:
        p[int(at)] = q
    return p


def landing(p: np.ndarray, size: np.ndarray, total: float) -> np.ndarray:
    """Round the last probabilities to the nearest total size, then mend what is still off.

    One very long document may be among the last two and miss the total by half its size.
    Then single decisions are turned round, or a document taken is exchanged for one left out, whichever
    helps most, while any helps.
    """
    p = p.copy()
    open_ = np.flatnonzero((p > 0) & (p < 1))
    fixed = float((np.round(p) * size).sum() - (np.round(p[open_]) * size[open_]).sum())
    p[open_] = min(product((0.0, 1.0), repeat=len(open_)),
                   key=lambda c: abs(fixed + float((np.array(c) * size[open_]).sum()) - total))
    for _ in range(len(p)):
        off = total - float((p * size).sum())
        change = np.where(p == 0, size, -size)
        turned = [int(np.abs(off - change).argmin())]
        out, taken = np.flatnonzero(p == 0), np.flatnonzero(p == 1)
        if len(out) and len(taken):
            out = out[np.argsort(size[out], kind="stable")]
            above = np.searchsorted(size[out], size[taken] + off).clip(1, len(out) - 1) if len(out) > 1 else 0
            for partner in (out[above], out[above - 1]):
                gap = np.abs(off - size[partner] + size[taken])
                best = int(gap.argmin())
                if gap[best] < abs(off - change[turned].sum()) - 1e-6:
                    turned = [int(np.broadcast_to(partner, len(taken))[best]), int(taken[best])]
        if abs(off - change[turned].sum()) >= abs(off) - 1e-6:
            break
        p[turned] = 1 - p[turned]
    return p


def _decide(key: tuple, table: pa.Table) -> pa.Table:
    """One pass over a group; the only group of a source lands, too."""
    source, bucket, groups = (k.as_py() for k in key)
    order = np.lexsort((table["_h"].to_numpy(), -table["size"].to_numpy()))
    table = table.take(pa.array(order))
    size = table["size"].to_numpy().astype(float)
    seed = zlib.crc32(f"{source!r}/{bucket}/{groups}".encode("utf-8", "surrogatepass"))
    share = table["_p"].to_numpy()
    p = flight(share, size, np.random.default_rng(seed))
    if groups == 1 and ((share > 0) & (share < 1)).any():
        p = landing(p, size, float((share * size).sum()))
    return table.set_column(table.schema.get_field_index("_p"), "_p", pa.array(p))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """How often each row of ``docs`` enters the mix.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size`` (runs of characters other than
    white space; null texts have none), ``source_size``, ``target`` and ``copies``, at most
    ``max_repeats``. Equal inputs give equal results in any order of rows. A null source is a source
    of its own, empty texts have size 0 and repeated rows count each. Other columns play no part.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       F.xxhash64(text).alias("text_hash"), size.cast("bigint").alias("size"))
    targets = cut_lineage(source_targets(rows, weights, max_repeats))
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.least(share, F.lit(float(max_repeats)))
    known = targets.withColumnRenamed("source", "_source")
    left = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    left = (left.withColumn("_whole", F.floor(share)).withColumn("_p", share - F.floor(share))
            .withColumn("_h", F.xxhash64("doc_id", "text_hash")))
    decided = []
    while True:
        groups = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / GROUP)).cast("int")
        dealt = left.withColumn("_groups", groups).withColumn(
            "_bucket", F.pmod(F.hash("_h", F.lit(len(decided))), F.col("_groups")))
        done = cut_lineage(dealt.groupBy("source", "_bucket", "_groups")
                           .applyInArrow(_decide, dealt.schema))
        if most <= GROUP:
            decided.append(done)
            break
        decided.append(done.where("_p = 0 or _p = 1"))
        left = (done.where("_p > 0 and _p < 1").drop("_bucket")
                .withColumn("n_docs", F.col("_groups").cast("bigint") * 2).drop("_groups"))
        most = 2 * -(-most // GROUP)
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "text_hash", "source", "size", "source_size", "target",
                      (F.col("_whole") + F.col("_p").cast("bigint")).alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: ``docs`` with the number of ``copies`` to train on, 1 at least.

    Documents that the mix does not take are left out. Rows that repeat id, text and source
    come back as one, with their copies added up. A column ``copies`` of ``docs`` is replaced.
    """
    keys = ["_id", "_hash", "_from"]
    taken = (mix_sources(docs, weights, max_repeats)
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                      F.col("source").alias("_from"))
             .agg(F.sum("copies").alias("_copies")).where("_copies > 0"))
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
            & F.col("source").eqNullSafe(F.col("_from")))
    return (docs.join(taken, same).dropDuplicates(keys)
            .withColumn("copies", F.col("_copies")).drop(*keys, "_copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))
