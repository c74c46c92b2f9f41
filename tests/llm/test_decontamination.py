import re

from lendscope.llm.common import repeat_rows
from lendscope.llm.decontamination import benchmark_overlaps, drop_contaminated, find_overlaps

LONG = "one two three four five six seven eight nine ten eleven twelve"
DOCS = [(1, f"Start. {LONG.upper()} end", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"),
        (4, "é Tiny item! and é tiny, item", "x"), (5, "one two three four five six seven eight nine TEN", "x"),
        (6, "one two three four five six seven eight nine", "x"), (None, LONG, "x"), (7, " ".join(["a"] * 3000), "x")]
ITEMS = [(10, LONG), (11, "é tiny item"), (12, None), (13, "?!"), (14, "zero " + LONG[:50]), (10, LONG)]


def _brute(text, window=10):
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: cut.findall((t or "").lower())  # ASCII capitals only in these rows
    mine, hit, items = words(text), set(), set()
    for item, its in ITEMS:
        its = words(its)
        k = min(window, len(its))
        grams = {tuple(its[i:i + k]) for i in range(len(its) - k + 1)} if k else set()
        for i in range(len(mine) - k + 1):
            if tuple(mine[i:i + k]) in grams:
                hit.update(range(i, i + k))
                items.add(item)
    return len(mine), len(hit), items


def test_overlaps_match_a_plain_search(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, items string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r.doc_id: r for r in find_overlaps(docs, items).collect()}
    assert len(got) == 8
    for doc_id, text, _ in DOCS:
        r = got[doc_id]
        assert (r.n_words, r.n_hit, set(r["items"])) == _brute(text), doc_id
        assert r.n_rows == (2 if doc_id == 3 else 1)
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 3, 6, 7}
    assert drop_contaminated(docs, items).columns == docs.columns


def test_every_repeated_row_has_a_result(spark, tmp_path):
    rows = [*DOCS, DOCS[0], DOCS[0]]
    spark.createDataFrame(rows, "doc_id long, text string, items string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [r.doc_id for r in benchmark_overlaps(spark, str(tmp_path)).collect()]
    assert len(got) == len(rows) and got.count(1) == 3 and got.count(3) == 2


def test_long_repeats_come_back_whole(spark):
    counted = spark.createDataFrame([("a", 150_000), ("b", 1)], "name string, n long")
    assert {r.name: r["count"] for r in repeat_rows(counted, "n").groupBy("name").count().collect()} == {
        "a": 150_000, "b": 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, items string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_overlaps(docs, items).where("n_hit > 0").count() == 0
    assert find_overlaps(docs.limit(0), items).count() == 0
