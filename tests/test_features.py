import datetime as dt

import pytest

from comparing import assert_same_rows
from retention.operators import features as feat
from retention.plans import feature_jobs as jobs


@pytest.mark.parametrize("name,sql", [
    ("member_features", feat.MEMBER_FEATURES_SQL),
    ("transaction_features", feat.TRANSACTION_FEATURES_SQL),
    ("listening_features", feat.LISTENING_FEATURES_SQL),
    ("last_login_recency", feat.LAST_LOGIN_RECENCY_SQL),
    ("derived_engagement_features", feat.DERIVED_ENGAGEMENT_FEATURES_SQL),
    ("labelled_feature_rows", feat.LABELLED_FEATURE_ROWS_SQL),
    ("survival_labels", feat.SURVIVAL_LABELS_SQL),
])
def test_feature_job_matches_sql(spark, base, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, base), duck, sql)


def _fixture_tables(spark):
    members = spark.createDataFrame(
        [("a", 1, 25, "male", 3, 20160101), ("b", 2, 75, None, 7, 20161201)],
        "msno string, city bigint, bd bigint, gender string, registered_via bigint, registration_init_time bigint")
    txns = spark.createDataFrame(
        [("a", 41, 30, 149, 149, 1, 20170101, 20170131, 0), ("a", 41, 30, 149, 0, 0, 20170201, 20170228, 1),
         ("b", 36, 30, 149, 149, 1, 20170105, 20170204, 0), ("b", 36, 30, 149, 149, 1, 20170220, 20170322, 0)],
        "msno string, payment_method_id bigint, payment_plan_days bigint, plan_list_price bigint, "
        "actual_amount_paid bigint, is_auto_renew bigint, transaction_date bigint, "
        "membership_expire_date bigint, is_cancel bigint")
    logs = spark.createDataFrame(
        [("a", 20170105, 5, 3, 2, 1, 40, 30, 12000.0), ("a", 20170120, 3, 2, 1, 0, 30, 25, 10000.0),
         ("a", 20170215, 0, 0, 0, 0, 0, 0, 0.0), ("b", 20170210, 1, 0, 0, 0, 5, 5, 800.0),
         ("b", 20170225, 0, 0, 0, 0, 2, 2, 300.0)],
        "msno string, date bigint, num_25 bigint, num_50 bigint, num_75 bigint, num_985 bigint, "
        "num_100 bigint, num_unq bigint, total_secs double")
    return members, txns, logs


@pytest.mark.parametrize("cutoff,expect", [
    ("2017-02-28", {"a": (2, 149, 0, .5, .5, 1, 27, 0, 74.5, 149, 1), "b": (2, 149, 149, 1, 0, 1, 8, 22, 0, 0, 0)}),
    ("2017-02-15", {"a": (2, 149, 0, .5, .5, 1, 14, 13, 74.5, 149, 1), "b": (1, 149, 149, 1, 0, 1, 41, -11, 0, 0, 0)}),
    ("2017-01-15", {"a": (1, 149, 149, 1, 0, 1, 14, 16, 0, 0, 0), "b": (1, 149, 149, 1, 0, 1, 10, 20, 0, 0, 0)}),
])
def test_transaction_features_micro(spark, cutoff, expect):
    _, txns, _ = _fixture_tables(spark)
    got = {r[0]: tuple(r[1:]) for r in feat.transaction_features(txns, cutoff).collect()}
    assert got == expect


def test_listening_micro(spark):
    _, _, logs = _fixture_tables(spark)
    rows = {(r.msno, r.window_days): r for r in feat.listening_features(logs, "2017-02-28").collect()}
    assert rows[("a", 7)].plays == 0 and rows[("a", 7)].completion_ratio is None
    assert rows[("a", 30)].active_days == 1 and rows[("a", 30)].avg_secs_per_active_day == 0
    assert rows[("b", 30)].plays == 7 and rows[("b", 30)].completion_ratio == pytest.approx(0.875)
    assert rows[("a", 90)].completion_ratio == pytest.approx(0.804598, abs=1e-6)
    assert rows[("a", 90)].avg_secs_per_active_day == pytest.approx(7333.3333, abs=1e-3)
    for m in "ab":
        assert rows[(m, 7)].plays <= rows[(m, 30)].plays <= rows[(m, 90)].plays
    rec = {r.msno: r.days_since_last_login for r in feat.last_login_recency(logs, "2017-02-28").collect()}
    assert rec == {"a": 13, "b": 3}


def test_member_micro(spark):
    members, _, _ = _fixture_tables(spark)
    got = {r.msno: (r.tenure_days, r.gender) for r in feat.member_features(members, "2017-02-28").collect()}
    assert got == {"a": (424, "male"), "b": (89, "unknown")}


def test_survival_labels_micro(spark):
    t = spark.createDataFrame([("a", 20170201, 0), ("a", 20170310, 1), ("b", 20170215, 0),
                               ("b", 20170401, 1), ("c", 20170220, 0)],
                              "msno string, transaction_date bigint, is_cancel bigint")
    got = {r[0]: (r[1], r[2]) for r in feat.survival_labels(t, dt.date(2017, 2, 28), 90).collect()}
    assert got == {"a": (10, 1), "b": (32, 1), "c": (90, 0)}
    got5 = {r[0]: (r[1], r[2]) for r in feat.survival_labels(t, "2017-02-28", 5).collect()}
    assert got5 == {"a": (5, 0), "b": (5, 0), "c": (5, 0)}
    with pytest.raises(ValueError):
        feat.survival_labels(t, "2017-02-28", 0)
