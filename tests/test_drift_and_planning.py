"""Derived labels, drift, experiment preparation and campaign planning."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from retention.operators import drift
from retention.plans import feature_jobs, model_jobs


def test_distribution_shift_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 9, 200).astype(float), rng.integers(2, 12, 150).astype(float)

    def cells(xs):
        return spark.createDataFrame([("x", float(v)) for v in xs] + [("x", None), ("empty", None)], "column_name string, value double")

    got = {r.feature: r for r in drift.distribution_shift(cells(a), cells(b)).collect()}
    want = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.concatenate([a, b]))
    assert (got["x"].n_baseline, got["x"].n_current) == (200, 150) and abs(got["x"].ks - want) < 1e-12
    assert got["empty"].ks is None and got["empty"].n_baseline == 0


def test_distribution_shift_ranks_only_values_that_may_decide(spark, monkeypatch):
    rng = np.random.default_rng(8)
    a, b = rng.normal(0, 50, 3_000), np.append(rng.normal(20, 50, 2_000), [np.inf, -np.inf, 0.0])
    ranked, rank_rows = [], drift.rank_rows
    monkeypatch.setattr(drift, "rank_rows", lambda df, *args, **more: ranked.append(df.count()) or rank_rows(df, *args, **more))
    cells = lambda xs: spark.createDataFrame([("x", float(v)) for v in xs], "column_name string, value double")
    got = drift.distribution_shift(cells(a), cells(b)).first()
    assert got.ks == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in np.concatenate([a, b])), abs=1e-12)
    assert (got.n_baseline, got.n_current) == (3_000, 2_003) and sum(ranked) < 1_000


def test_feature_drift_covers_every_feature(spark, base):
    rows = feature_jobs.feature_drift_report(spark, base).collect()
    assert len(rows) == len({r.feature for r in rows}) == 29
    assert all(0 <= r.ks <= 1 for r in rows)
    same = feature_jobs.feature_drift_report(spark, base, "2017-02-28").collect()
    assert all(r.ks <= 1 / min(r.n_baseline, r.n_current) for r in same)


def test_cancel_outlook_rises_with_the_day(spark, base):
    out = model_jobs.member_cancel_outlook(spark, base, (30, 50, 90))
    wide = out.groupBy("msno").pivot("day", [30, 50, 90]).agg(F.first("p_cancel"))
    assert wide.where("`30` > `50` + 1e-12 OR `50` > `90` + 1e-12 OR `30` < 0 OR `90` > 1").isEmpty()
    assert wide.count() == spark.read.parquet(f"{base}/members.parquet").select("msno").distinct().count()
    with pytest.raises(ValueError):
        model_jobs.member_cancel_outlook(spark, base, ())
