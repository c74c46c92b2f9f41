import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies int, spans string, class_id string"
GOOD = "The quiet river ran slowly under the old bridge while we walked home."
LEAK = "Which of these seven rivers carries the most water into the northern sea every spring"
# Made up for the test, the password too.
ROWS = [(1, None, "n"), (2, "", "n"), (3, GOOD, "a"), (3, GOOD, "a"), (4, "Dear Ann, my password=hunter22222 works again.", "a"),
        (5, f"Somebody asked me. {LEAK} came up.", "b"), (None, "A row without an id, but with some words of its own.", None),
        (6, " ".join(f"word{i}" for i in range(60_000)), "b"), (7, f"Dear Ann! {GOOD} {GOOD.upper()}", None)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, None, s, None if t is None else len(t), 7, "x", "y") for i, t, s in ROWS], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def _ids(rows):
    return sorted((r.doc_id for r in rows), key=str)


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf001)
    assert set(out.columns) == {*docs.columns, "copies"}
    assert 0 < out.count() <= docs.count() and out.where("copies < 1 or copies > 3").isEmpty()
    assert len(corpus_pipeline.STAGES) == 5


def test_each_stage_on_odd_rows(spark, corpus):
    folder, docs = corpus
    out = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    assert all(set(rows.columns) == set(docs.columns) for rows in out.values())
    rows = {name: table.collect() for name, table in out.items()}
    everything = sorted([i for i, *_ in ROWS], key=str)
    assert _ids(rows["quality"]) == everything  # nothing is known to be bad
    assert _ids(rows["near_copies"]) == sorted([1, 3, 4, 5, None, 6, 7], key=str)
    assert _ids(rows["benchmark_leaks"]) == sorted([1, 2, 3, 3, 4, None, 6, 7], key=str)
    assert _ids(rows["credentials"]) == everything
    masked = {r.doc_id: r for r in rows["credentials"]}
    for i, text, _ in ROWS:
        want = text if i != 4 else "Dear Ann, my [secret] works again."
        assert masked[i].text == want and masked[i].n_chars == (None if want is None else len(want))
    mixed = rows["mix"]
    assert {r.doc_id for r in mixed} <= set(everything) and all(r.copies >= 1 for r in mixed)
    assert len({(r.doc_id, r.text) for r in mixed}) == len(mixed)


def test_empty_tables(spark, corpus):
    folder, docs = corpus
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.limit(0), folder)
        assert none.count() == 0 and set(none.columns) == set(docs.columns), name
