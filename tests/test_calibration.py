import numpy as np
import pandas as pd
import pytest
from retention.plans import metric_jobs as jobs


def _newton(x, y, iters=100):
    a = b = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a * x + b)))
        g = np.array([np.sum((p - y) * x) + a, np.sum(p - y)])
        w = p * (1 - p)
        h = np.array([[np.sum(w * x * x) + 1, np.sum(w * x)], [np.sum(w * x), np.sum(w)]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
    return a, b


def test_platt_matches_exact_optimum(spark, base):
    out = jobs.platt_calibration(spark, base).toPandas()
    risk = spark.read.parquet(f"{base}/risk_scores.parquet").toPandas()
    for run, g in out.groupby("run_id"):
        v = risk[(risk.run_id == run) & (risk.split == "val")]
        a, b = _newton(v.p_churn.to_numpy(), v.is_churn.to_numpy().astype(float))
        assert g.slope.iloc[0] == pytest.approx(a, rel=1e-4, abs=1e-6)
        assert g.intercept.iloc[0] == pytest.approx(b, rel=1e-4, abs=1e-6)
