import pytest
from pyspark.sql import functions as F
from retention.plans import model_jobs as mj


def test_unknown_estimators_raise(spark, base):
    with pytest.raises(ValueError):
        mj.fitted_risk_model(spark, base, estimator="bogus")
    with pytest.raises(ValueError):
        mj.fitted_survival_model(spark, base, estimator="bogus")
    with pytest.raises(ValueError):
        mj.fitted_uplift_model(spark, base, learner="bogus")


@pytest.mark.parametrize("learner", ["t", "x", "dr", "forest"])
def test_uplift_learners_score_test_fold(spark, base, learner):
    out = mj.train_uplift_model(spark, base, learner)
    assert out.columns == ["trial_id", "uplift", "treatment", "outcome"]
    lo, hi = out.agg(F.min("uplift"), F.max("uplift")).collect()[0]
    assert -1 <= lo <= hi <= 1
    folds = mj.experiment_rows(spark, base).where("fold = 0").count()
    assert out.count() == folds


def test_batch_scoring_tracks(spark, base):
    out = mj.batch_scoring(spark, base)
    tracks = {r.track: r["count"] for r in out.groupBy("track").count().collect()}
    assert set(tracks) == {"risk", "uplift", "survival"}
    assert out.where(F.col("score").isNull()).count() == 0
    with pytest.raises(ValueError):
        mj.score_batch(out, None, "survival", "customer_id")
