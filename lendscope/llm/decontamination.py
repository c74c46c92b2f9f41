"""Find and remove passages of evaluation benchmarks in training documents.

Every run of ``window`` words of a benchmark item is looked for in every document. A first
pass tests each document window against a hash set of the benchmark windows, an array of
flags that Spark sends to the tasks once and whose size does not depend on the documents.
Only windows that pass are turned into text and joined with the benchmark windows, which
verifies them word by word. Everything runs as DataFrame expressions, one scan of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table, repeat_rows, words

#: Benchmark windows up to which they are broadcast: about 100 bytes each, so 20 MB.
BROADCAST_WINDOWS = 200_000
_MAX_FLAGS = 1 << 22


def item_windows(items: DataFrame, window: int = 10, item_id: str = "item_id",
                 text: str = "text") -> DataFrame:
    """Distinct windows of the items: ``gram``, its ``length`` in words and the ``items`` having it.

    An item of fewer words is one window; an item without words has none.
    """
    n = F.size("_w")
    length = F.least(n, F.lit(window))
    return (
        items.select(F.col(item_id).alias("_item"), words(F.col(text)).alias("_w"))
        .where(n > 0)
        .select("_item", length.alias("length"), F.explode(F.transform(
            F.sequence(F.lit(1), n - length + 1),
            lambda i: F.array_join(F.slice("_w", i, length), " "))).alias("gram"))
        .groupBy("gram", "length").agg(F.collect_set("_item").alias("items"))
    )


def _slot(tokens: str, start: Column, length: int, slots: int) -> Column:
    """Slot of the window at ``start`` (from 0), from every third of its words.

    Four of ten words tell windows apart nearly as well as all ten, at half the cost; the
    join compares whole windows.
    """
    picked = [F.get(tokens, start + F.lit(k)) for k in range(0, length, 3)]
    return F.pmod(F.xxhash64(*picked), F.lit(slots))


def _flags(grams: DataFrame, lengths: list[int], slots: int) -> DataFrame:
    """One row: an array that is true at the slot of each benchmark window."""
    slot = F.coalesce(*[F.when(F.col("length") == k, _slot("_g", F.lit(0), k, slots))
                        for k in lengths], F.lit(0))
    used = grams.withColumn("_g", F.split("gram", " ")).select(slot.alias("slot")).distinct()
    cells = grams.sparkSession.range(slots).join(used, F.col("id") == F.col("slot"), "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.col("slot").isNotNull().alias("hit"))))
    return cells.agg(F.transform(ordered, lambda x: x["hit"]))


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted (start, end) spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"])))
            .alias("n"),
            F.greatest(acc["upto"], s["end"]).alias("upto")),
        lambda acc: acc["n"])


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per distinct (id, text): the id, ``text_hash``, ``n_words``, ``spans``
    (sorted word ranges, start from 0, end exclusive), ``n_hit`` (words inside any span),
    ``items`` (ids of the items found) and ``n_rows``, how often the row occurs. Null and empty texts have no words and no spans, null
    ids are kept, and other columns play no part. Without items nothing is found.
    """
    grams = item_windows(items, window, item_id, item_text)
    counts = {r["length"]: r["count"] for r in grams.groupBy("length").count().collect()}
    total = sum(counts.values())
    slots = min(_MAX_FLAGS, max(1024, 1 << (128 * total).bit_length()))
    known = F.broadcast(grams) if total <= BROADCAST_WINDOWS else grams

    tokens = docs.select(
        F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("text_hash"),
        words(F.col(text)).alias("_w"),
    ).withColumn("_flags", _flags(grams, sorted(counts), slots).scalar())
    n = F.size("_w")

    def candidates(length: int) -> Column:
        starts = F.when(n >= length, F.sequence(F.lit(0), n - length))
        passing = F.filter(starts, lambda i: F.get(
            "_flags", _slot("_w", i, length, slots).cast("int")))
        found = F.transform(passing, lambda i: F.struct(
            i.alias("start"), (i + length).alias("end"),
            F.array_join(F.slice("_w", i + 1, length), " ").alias("gram")))
        return F.coalesce(found, F.array().cast("array<struct<start:int,end:int,gram:string>>"))

    windows = F.concat(*[candidates(k) for k in sorted(counts) or [window]])
    rows = tokens.select("_doc", "text_hash", n.cast("bigint").alias("n_words"),
                         F.posexplode_outer(windows).alias("_pos", "_c"))
    # Documents without a candidate get a key of their own, so that they spread over all tasks.
    first = F.coalesce(F.col("_pos") == 0, F.lit(True)).alias("_first")
    rows = rows.select("_doc", "text_hash", "n_words", first, "_c.start", "_c.end", F.coalesce(
        "_c.gram", F.concat(F.lit("\x00"), F.col("text_hash").cast("string"))).alias("gram"))
    checked = rows.join(known, "gram", "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", "end"))
    found = checked.groupBy("_doc", "text_hash", "n_words").agg(
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.count_if("_first").alias("n_rows"))
    return found.select(F.col("_doc").alias(doc_id), "text_hash", "n_words", "spans",
                        _covered(F.col("spans")).alias("n_hit"), "items", "n_rows")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns as they are."""
    hit = (find_overlaps(docs, items, window, doc_id, text).where("n_hit > 0")
           .select(F.col(doc_id).alias("_hit_id"), F.col("text_hash").alias("_hit_hash")))
    same = F.col(doc_id).eqNullSafe(F.col("_hit_id")) & (F.xxhash64(text) == F.col("_hit_hash"))
    return docs.join(hit, same, "left_anti")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    found = find_overlaps(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    ids = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return repeat_rows(found, "n_rows").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
