import pytest
from pyspark.sql import functions as F
from retention.operators import  splits
from retention.plans import prep_jobs, quality_jobs


def test_missing_path_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        quality_jobs.validate_subscription_tables(spark, str(tmp_path)).collect()


def test_trial_validation(spark, base, duck):
    rep = {(r.column_name, r.check_name): r for r in quality_jobs.validate_trial_table(spark, base).collect()}
    bad = duck.execute("SELECT count(*) FROM trial_customers WHERE treatment NOT IN (0, 1)").fetchone()[0]
    share = duck.execute("SELECT avg(treatment) FROM trial_customers WHERE treatment IN (0, 1)").fetchone()[0]
    assert rep[("treatment", "isin")].n_failed == bad
    assert rep[("*", "treated_share")].value == pytest.approx(share)
    assert all(r.value is None for k, r in rep.items() if k[1] != "treated_share")


def test_sample_consistency(spark, base):
    out = quality_jobs.entity_consistent_sample(spark, base, frac=0.34)
    ids = {r.msno for r in out.where("table_name = 'members'").collect()}
    for t in ("transactions", "user_logs", "churn_labels"):
        assert {r.msno for r in out.where(f"table_name = '{t}'").collect()} <= ids
    full = quality_jobs.entity_consistent_sample(spark, base, frac=1.0)
    n = {r.table_name: r.n for r in full.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    assert n["members"] == spark.read.parquet(f"{base}/members.parquet").count()
    with pytest.raises(ValueError):
        quality_jobs.entity_consistent_sample(spark, base, frac=1.5)


def test_random_split_sizes(spark, base):
    s = prep_jobs.random_split(spark, base)
    n = s.count()
    sizes = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert sizes["train"] == int(0.7 * n) and sizes["val"] == int(0.85 * n) - int(0.7 * n)
    assert s.select("msno").distinct().count() == n
    assert sorted(s.collect()) == sorted(prep_jobs.random_split(spark, base).collect())


def test_random_split_bucketed_equals_single(spark, base):
    labels = spark.read.parquet(f"{base}/churn_labels.parquet")
    a = splits.random_split(labels, "msno", rows_per_bucket=50).collect()
    b = splits.random_split(labels, "msno").collect()
    assert sorted(a) == sorted(b)


def test_stratified_folds(spark, base):
    f = prep_jobs.rct_stratified_folds(spark, base)
    sizes = f.groupBy("cell", "fold").count().groupBy("cell").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in sizes)
    assert f.select("fold").distinct().count() == 5


def test_approx_medians_rank(spark, base):
    t = spark.read.parquet(f"{base}/trial_customers.parquet")
    rows = prep_jobs.approx_feature_medians(spark, base).collect()
    pdf = t.toPandas()
    for r in rows:
        vals = sorted(pdf[r.column_name].dropna())
        assert r.n_non_null == len(vals)
        if vals:
            assert r.approx_median in vals
            lo = sum(v < r.approx_median for v in vals)
            hi = sum(v <= r.approx_median for v in vals)
            m = len(vals)
            assert lo - 0.001 * m - 1 <= m / 2 <= hi + 0.001 * m + 1


def test_temporal_split_errors(spark, base):
    with pytest.raises(ValueError):
        prep_jobs.temporal_split(spark, base, "2017-01-01", "2016-01-01")
