"""Join texts whose word n-gram sets are similar, by MinHash banding and exact verification.

1. Equal texts are collapsed to one, with their number.
2. Each text gets MinHash band keys; texts that share a key are candidates. Of each key's
   texts, the least one is the head, and every text is sent to its heads. Copies of one
   original share most keys and have few distinct heads, so an n-gram set travels a few
   times instead of once a band.
3. At a head, all candidates are compared on their full n-gram sets by matrix products. A
   large group is cut into blocks, and each pair of blocks is a task of its own. Tasks return
   counts and one edge a text, never the pairs.
4. The edges' connected components are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.llm.components import connected_components
from lendscope.llm.shingles import band_keys, ngram_sets, plan_bands, slices
from lendscope.session import cut_lineage

#: Texts in a block; a task compares two blocks.
BLOCK = 1000
_SLAB = 4096


def _sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Band keys of each row; a text without words has none."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            for a, b in slices(texts):
                grams, offsets = ngram_sets(texts[a:b], size)
                keys = band_keys(grams, offsets, bands, rows).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)]) * bands
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_doc").slice(a, b - a), batch.column("_key").slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                    names=["_doc", "_key", "_bands"])

    schema = docs.select("_doc", "_key").withColumn("_bands", F.array().cast("array<bigint>")).schema
    return docs.mapInArrow(sketch, schema)


def _groups(texts: DataFrame) -> DataFrame:
    """Heads, and block pairs to be compared there, of every text that has candidates."""
    banded = texts.select("_key", F.explode("_bands").alias("_band"))
    heads = (banded.groupBy("_band").agg(F.min("_key").alias("_head"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    at = banded.join(heads, "_band").select("_key", "_head").distinct()
    sizes = at.groupBy("_head").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    block = F.pmod(F.hash("_key"), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = at.join(sizes, "_head").select("_key", "_head", block.alias("_block"), other.alias("_o"))
    return dealt.groupBy("_key").agg(F.collect_list(F.struct(
        "_head", F.least("_block", "_o").alias("_i"), F.greatest("_block", "_o").alias("_j"),
        "_block")).alias("_at"))


def _with_ngrams(rows: DataFrame, size: int) -> DataFrame:
    """Replace ``_text`` by its n-gram set ``_grams``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            rest = batch.drop_columns(["_text"])
            for a, b in slices(texts):
                grams, offsets = ngram_sets(texts[a:b], size)
                sets = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(grams.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*rest.slice(a, b - a).columns, sets], names=[*rest.schema.names, "_grams"])

    schema = rows.drop("_text").withColumn("_grams", F.array().cast("array<int>")).schema
    return rows.mapInArrow(extract, schema)


def _shared(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sizes of all intersections of n sets, a slab of n-grams at a time."""
    _, code, seen = np.unique(grams, return_inverse=True, return_counts=True)
    renumbered = np.cumsum(seen > 1) - 1
    common = seen[code] > 1
    code, owner = renumbered[code[common]], owner[common]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, _SLAB):
        a, b = np.searchsorted(code, [low, low + _SLAB])
        has = np.zeros((n, int(code[b - 1]) - low + 1), dtype=np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _compare(threshold: float):
    """A function that compares the texts of one group and returns counts and edges."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        head, i, j = (k.as_py() for k in key)
        table = table.combine_chunks()
        _, rows = np.unique(table["_key"].to_numpy(), return_index=True)
        table = table.take(pa.array(rows)).combine_chunks()
        n = table.num_rows
        keys, copies, block = (table[c].to_numpy() for c in ("_key", "_copies", "_block"))
        sets = table["_grams"].chunk(0)
        sizes = np.diff(sets.offsets.to_numpy())
        shared = _shared(sets.flatten().to_numpy(), np.repeat(np.arange(n), sizes), n)
        union = sizes[:, None] + sizes[None, :] - shared
        alike = shared >= threshold * union - 1e-3
        np.fill_diagonal(alike, False)
        if i != j:
            alike &= block[:, None] != block[None, :]
        # A pair that meets at several heads counts at the least of them.
        lists = table["_heads"].chunk(0)
        heads, who = lists.flatten().to_numpy(), np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
        earlier = heads < head
        names, code = np.unique(heads[earlier], return_inverse=True)
        met = np.zeros((n, max(1, len(names))), dtype=np.float32)
        met[who[earlier], code] = 1
        counted = alike & (met @ met.T == 0)
        links = counted @ copies.astype(np.float64)
        label = np.arange(n)
        while True:
            least = np.minimum(label, np.where(alike, label[None, :], n).min(axis=1, initial=n))
            least = least[least]
            if (least == label).all():
                break
            label = least
        linked = alike.any(axis=1)
        return pa.table({"a": keys[linked], "b": keys[label][linked],
                         "links": links[linked].astype(np.int64)})

    return compare


def join_similar(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Class, number of copies and number of links of every row of ``docs``.

    ``class_id`` is the least id among the texts that a chain of links connects; ``n_links``
    counts the other rows whose n-gram sets have a Jaccard similarity of ``threshold`` or
    more, equal texts included; ``n_copies`` those with an equal text, this one included.
    ``recall`` is the chance to find a pair exactly at the threshold; more similar pairs are
    missed less. Null counts as the empty text. Texts without words are linked only to equal
    ones. Repeated rows are copies of each other, null ids are kept, and other columns play
    no part.
    """
    bands, rows = plan_bands(threshold, recall)
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).alias("_doc"), F.xxhash64(body).alias("_key"),
                        body.alias("_text"))
    texts = cut_lineage(
        _sketches(keyed, size, bands, rows).groupBy("_key")
        .agg(F.min("_doc").alias("_least"), F.count("*").alias("_copies"),
             F.first("_bands").alias("_bands")))
    groups = texts.select("_key", "_least", "_copies").join(_groups(texts), "_key")
    placed = groups.withColumnRenamed("_key", "_k").join(
        keyed, (F.col("_k") == F.col("_key")) & F.col("_least").eqNullSafe(F.col("_doc")))
    placed = placed.select("_key", "_copies", "_at", F.array_distinct("_at._head").alias("_heads"),
                           "_text")
    sets = _with_ngrams(placed, size).select("*", F.explode("_at").alias("_g")).select(
        "_key", "_copies", "_heads", "_grams", "_g.*")
    found = cut_lineage(sets.groupBy("_head", "_i", "_j").applyInArrow(
        _compare(threshold), "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("_key")).agg(F.sum("links").alias("_links"))
    label = connected_components(found).withColumnRenamed("node", "_key")
    known = texts.select("_key", "_least", "_copies").join(links, "_key", "left").join(
        label, "_key", "left").withColumn("label", F.coalesce("label", "_key"))
    one = F.struct(F.col("_least").alias("doc"), F.col("_key").alias("key"))
    named = F.min(F.when(F.col("_least").isNotNull(), one))
    classes = known.groupBy("label").agg(F.coalesce(named, F.min(one)).alias("_first"))
    result = known.join(classes, "label").select(
        "_key", "_first", F.col("_copies").alias("n_copies"),
        (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"))
    first = F.col("_first.doc").eqNullSafe(F.col("_doc")) & (F.col("_first.key") == F.col("_key"))
    return keyed.select("_doc", "_key").join(result, "_key").select(
        F.col("_doc").alias(doc_id), F.col("_first.doc").alias("class_id"), "n_links", "n_copies",
        F.col("_key").alias("text_hash"), first.alias("is_first"))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of similar texts, that of the least id.

    All columns stay. If that row is itself repeated, one of the repeats stays.
    """
    kept = (join_similar(docs, threshold, doc_id=doc_id, text=text).where("is_first")
            .select(F.col(doc_id).alias("_kept"), F.col("text_hash").alias("_kept_hash")))
    rows = docs.withColumn("_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    same = F.col(doc_id).eqNullSafe(F.col("_kept")) & (F.col("_hash") == F.col("_kept_hash"))
    return (rows.join(kept, same, "left_semi").dropDuplicates([doc_id, "_hash"])
            .select(*docs.columns))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate texts and number of links for every document."""
    joined = join_similar(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "class_id", "n_links", "n_copies")
