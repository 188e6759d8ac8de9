import pytest
from retention.plans import metric_jobs as jobs


def _uplift_fixture(spark):
    return spark.createDataFrame(
        [("r", 1, .9, 1, 1), ("r", 2, .8, 0, 0), ("r", 3, .8, 1, 1), ("r", 4, .4, 0, 1), ("r", 5, .3, 1, 0),
         ("r", 6, .1, 0, 0)], "run_id string, trial_id long, uplift double, treatment long, outcome long")


def test_binned_concordance_close(spark, base):
    exact = {r.run_id: r for r in jobs.concordance_index(spark, base).collect()}
    approx = {r.run_id: r for r in jobs.binned_concordance_index(spark, base).collect()}
    for k, r in exact.items():
        assert approx[k].n_comparable == r.n_comparable
        assert abs(approx[k].c_index_approx - r.c_index) <= 0.005
