import math

import pytest


def test_ks_and_wasserstein_queries_match_numpy(spark, sf01):
    import duckdb
    import numpy as np
    import pandas as pd
    from lendscope.plans import monitoring
    cur = duckdb.sql(f"SELECT * FROM '{sf01}/loan_applications.parquet' QUALIFY row_number() OVER "
                     "(PARTITION BY application_id ORDER BY loaded_at DESC) = 1").df()
    cut = pd.Timestamp("2024-01-01", tz="UTC")
    ks = {r.column_name: r for r in monitoring.drift_ks(spark, sf01).collect()}
    ws = {r.column_name: r for r in monitoring.drift_wasserstein(spark, sf01).collect()}
    for col in ("duration", "credit_amount", "age"):
        b = cur.loc[cur.applied_at < cut, col].astype(float).to_numpy()
        c = cur.loc[cur.applied_at >= cut, col].astype(float).to_numpy()
        b, c = b[np.isfinite(b)], c[np.isfinite(c)]
        xs = np.unique(np.concatenate([b, c]))
        fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
        fc = np.searchsorted(np.sort(c), xs, side="right") / len(c)
        assert ks[col].statistic == pytest.approx(np.abs(fb - fc).max(), abs=1e-12)
        dist = (np.abs(fb - fc)[:-1] * np.diff(xs)).sum()
        assert ws[col].distance == pytest.approx(dist, rel=1e-9)
        assert ws[col].statistic == pytest.approx(dist / max(b.std(), 0.001), rel=1e-9)
