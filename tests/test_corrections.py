"""Hand-built cases for ranking, splits, fingerprints, registrations and run comparison."""

from __future__ import annotations
from retention.operators.ranking import rank_rows
from retention.operators.splits import random_split
from retention.plans import quality_jobs
from retention.sources.tables import DECLARED, SUBSCRIPTION_TABLES


def test_ranks_do_not_depend_on_bucket_size(spark):
    # Made-up scores with ties and a group without a name.
    rows = [(None if i % 5 == 0 else f"g{i % 3}", i, (i * 7) % 4) for i in range(120)]
    df = spark.createDataFrame(rows, "g string, id bigint, s bigint")
    order = [("s", True), ("id", False)]
    ranks = lambda size: sorted((r.id, r["rank"], r.cum_s) for r in rank_rows(df, ["g"], order, ["s"], rows_per_bucket=size).collect())
    assert ranks(7) == ranks(1_000) and len(ranks(7)) == 120
    assert all(r[1] is not None for r in ranks(7))


def test_split_sizes_are_exact(spark):
    for n in (90, 170, 180):
        ids = spark.range(n).selectExpr("cast(id as string) AS msno")
        sizes = {r.split: r["count"] for r in random_split(ids, "msno").groupBy("split").count().collect()}
        assert sizes == {"train": n * 7 // 10, "val": n * 17 // 20 - n * 7 // 10, "test": n - n * 17 // 20}


def test_text_in_a_numeric_column_is_reported(spark, tmp_path):
    # Made-up experiment file with words where numbers belong.
    (tmp_path / "trial_customers.csv").write_text("trial_id,f0,treatment,outcome\n1,abc,1,0\n2,0.5,x,1\n3,,0,\n")
    got = {(r.column_name, r.check_name): r.n_failed for r in quality_jobs.validate_trial_table(spark, str(tmp_path)).collect()}
    assert got == {("f0", "numeric"): 1, ("treatment", "isin"): 1, ("treatment", "not_null"): 0, ("outcome", "isin"): 0,
                   ("outcome", "not_null"): 1, ("*", "treated_share"): 0}


def test_text_in_a_numeric_column_of_members_is_reported(spark, tmp_path):
    # Made-up tables with words where numbers belong.
    header = {t: ",".join(c for c, _ in DECLARED[t]) for t in SUBSCRIPTION_TABLES}
    rows = {"members": "a,1,old,male,3,20150101\nb,1,,male,3,soon\nc,1,40,male,3,20150101\n", "churn_labels": "a,yes\n"}
    for t in SUBSCRIPTION_TABLES:
        (tmp_path / f"{t}.csv").write_text(f"{header[t]}\n{rows.get(t, '')}")
    failed = {(r.table_name, r.column_name, r.check_name): r.n_failed for r in quality_jobs.validate_subscription_tables(spark, str(tmp_path)).collect()
              if r.n_failed}
    assert failed == {("members", "bd", "in_range"): 1, ("members", "registration_init_time", "not_null"): 1, ("churn_labels", "is_churn", "not_null"): 1}
