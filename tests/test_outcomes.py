"""Labelled scores don't depend on the order of arrival, the batches or restarts."""

import os

import pandas as pd
import pytest

from lendscope.streaming.outcomes import collect_outcomes_stream, labelled_scores, start_pairing

COLUMNS = ["score_id", "application_id", "model_id", "scored_at", "probability", "target", "known_at"]


def _expected(live, apps):
    known = apps.dropna(subset="target").sort_values("loaded_at").drop_duplicates("application_id")
    known = known[["application_id", "target", "loaded_at"]].rename(columns={"loaded_at": "known_at"})
    rows = live.dropna(subset="probability").drop_duplicates("score_id").merge(known, on="application_id")
    return rows[COLUMNS].sort_values("score_id").reset_index(drop=True)


def _same(got, want):
    got = got.toPandas()[COLUMNS].sort_values("score_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, size):
    folder = os.path.join(data_root, size)
    live, apps = (pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in ("live_scores", "loan_applications"))
    for _ in range(2):  # the second call finds nothing new
        _same(collect_outcomes_stream(spark, folder), _expected(live, apps))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2)])
def test_any_order_with_restarts(spark, tmp_path, order):
    day = pd.Timestamp("2024-01-01")
    # Made-up scores and versions: one scored before, one after its outcome, repeated, failed and unknown ones.
    scores = [[(1, 10, 0.5), (2, 11, 0.25)], [(3, 10, 0.75), (4, 12, None)], [(1, 10, 0.5), (5, 13, 0.1)], [(6, 12, float("nan"))]]
    versions = [[(10, None, 1), (11, 0, 5)], [(10, 0, 9), (12, 1, 2)], [(10, 1, 4), (11, 1, 7)], [(10, 1, 4), (13, None, 3)]]
    root, query = str(tmp_path / "out"), None
    schemas = {"scores": "score_id bigint, application_id bigint, probability double, model_id string, scored_at timestamp",
               "apps": "application_id bigint, target int, loaded_at timestamp"}
    for part, (i, j) in enumerate(zip(order, reversed(order))):
        rows = {"scores": [(*s, "m", day.to_pydatetime()) for s in scores[i]],
                "apps": [(a, y, (day + pd.Timedelta(days=d)).to_pydatetime()) for a, y, d in versions[j]]}
        for name, schema in schemas.items():
            spark.createDataFrame(rows[name], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1 + part % 2).parquet(str(tmp_path / name))
                   for name, schema in schemas.items()]
        query = start_pairing(*streams, root)
        query.awaitTermination()
    got = sorted((r.score_id, r.target, (pd.Timestamp(r.known_at) - day).days) for r in labelled_scores(spark, root).collect())
    assert got == [(1, 1, 4), (2, 0, 5), (3, 1, 4)]


def test_nothing_arrived(spark, tmp_path):
    assert labelled_scores(spark, str(tmp_path / "none")).collect() == []
