"""Reports checked against pandas on the same records."""

import os

import numpy as np
import pandas as pd
import pytest

from lendscope.plans import applicants, ingest, monitoring
from lendscope.schema import APPLICANT_FIELDS
from lendscope.sources.applications import current_applications, load_applications


@pytest.fixture(scope="module")
def current(sf001):
    rows = pd.read_parquet(os.path.join(sf001, "loan_applications.parquet"))
    rows = rows.sort_values("loaded_at").drop_duplicates("application_id", keep="last")
    return rows.assign(side=np.where(rows.applied_at < pd.Timestamp("2024-01-01", tz="UTC"), "baseline", "current"))


def test_current_view_reads_only_what_a_job_uses(spark, sf001, current):
    view = current_applications(spark, sf001)
    plan = view.select("application_id", "age")._jdf.queryExecution().executedPlan().toString()
    assert "purpose" not in plan and "SortAggregate" not in plan
    got = view.toPandas().set_index("application_id").sort_index()
    want = current.set_index("application_id").sort_index()
    for c in ("age", "purpose", "credit_amount", "target", "branch_code"):
        pd.testing.assert_series_equal(got[c], want[c], check_dtype=False)


def test_target_drift(spark, sf001, current):
    known = current[current.target.notna()]
    r = monitoring.target_drift(spark, sf001).collect()
    assert len(r) == 1 and len(r[0]) == 8
    sides = [known[known.side == s].target for s in ("baseline", "current")]
    assert (r[0].baseline_n, r[0].current_n) == tuple(map(len, sides))
    p, q = (s.mean() for s in sides)
    assert (r[0].baseline_bad_share, r[0].current_bad_share) == (pytest.approx(p), pytest.approx(q))
    if len(sides[0]) > 1000:
        kl = lambda a, b: a * np.log(a / b)
        m = (p + q) / 2
        js = (kl(p, m) + kl(1 - p, 1 - m) + kl(q, m) + kl(1 - q, 1 - m)) / 2
        assert r[0].method == "jensenshannon" and r[0].statistic == pytest.approx(np.sqrt(js))
    else:
        pool = np.concatenate(sides).mean()
        z = abs(p - q) / np.sqrt(pool * (1 - pool) * (1 / len(sides[0]) + 1 / len(sides[1])))
        assert r[0].method == "z" and r[0].statistic == pytest.approx(z)


def test_validation_lists_errors_in_field_order(spark, sf001, current):
    limits = {"duration": (1, np.inf), "installment_rate": (1, 4), "residence_since": (1, 4), "age": (18, 100),
              "existing_credits": (1, np.inf), "num_dependents": (0, np.inf)}
    # pandas reads both null and NaN amounts as NaN, so amounts are compared by validity alone.
    got = applicants.validate_applications(spark, sf001)
    assert got.columns == ["application_id", "valid", "errors"]
    got = {r.application_id: r for r in got.collect()}
    assert len(got) == len(current)
    for row in current.itertuples():
        want = []
        for c in APPLICANT_FIELDS:
            x = getattr(row, c)
            if c == "credit_amount":
                want += [c] if pd.isna(x) or x <= 0 else []
            elif pd.isna(x):
                want.append(f"{c}:missing")
            elif c in limits and not limits[c][0] <= x <= limits[c][1]:
                want.append(f"{c}:range")
        r = got[row.application_id]
        assert [e.partition(":")[0] if e.startswith("credit_amount:") else e for e in r.errors] == want
        assert r.valid == (not want)


def test_upsert_replaces_an_unfinished_version(spark, sf001, tmp_path):
    records = load_applications(spark, sf001)
    table = str(tmp_path / "curated")
    ingest.upsert_applications(spark, table, records.where("loaded_at < '2023-01-01'"))
    (tmp_path / "curated" / "v=000002").mkdir()
    merged = ingest.upsert_applications(spark, table, records)
    assert merged.count() == current_applications(spark, sf001).count()


def test_upsert_remembers_increments(spark, sf001, tmp_path):
    records = load_applications(spark, sf001)
    table = str(tmp_path / "curated")
    early = records.where("loaded_at < '2023-01-01'")
    first = ingest.upsert_applications(spark, table, early, increment="2022").count()
    assert ingest.upsert_applications(spark, table, records, increment="2022").count() == first
    merged = ingest.upsert_applications(spark, table, records, increment="2023")
    assert merged.count() == current_applications(spark, sf001).count() > first
