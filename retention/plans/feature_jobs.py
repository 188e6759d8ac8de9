"""Feature-building jobs over a folder of raw tables: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.functions.dates import DEFAULT_CUTOFF
from retention.operators import cohorts, drift
from retention.operators import features as feat
from retention.sources.tables import read_table


def member_features(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return feat.member_features(read_table(spark, base, "members"), cutoff)


def transaction_features(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return feat.transaction_features(read_table(spark, base, "transactions"), cutoff)


def listening_features(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return feat.listening_features(read_table(spark, base, "user_logs"), cutoff)


def last_login_recency(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return feat.last_login_recency(read_table(spark, base, "user_logs"), cutoff)


def derived_engagement_features(spark: SparkSession, base: str,
                                cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return feat.derived_engagement_features(read_table(spark, base, "members"),
                                            read_table(spark, base, "transactions"),
                                            read_table(spark, base, "user_logs"), cutoff)


def labelled_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    return feat.labelled_feature_rows(read_table(spark, base, "members"),
                                      read_table(spark, base, "churn_labels"))


def survival_labels(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                    horizon_days: int = 90) -> DataFrame:
    return feat.survival_labels(read_table(spark, base, "transactions"), cutoff, horizon_days)


def renewal_churn_labels(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = 30) -> DataFrame:
    return feat.renewal_churn_labels(read_table(spark, base, "transactions"), cutoff, horizon_days)


def feature_drift_report(spark: SparkSession, base: str, baseline: str = "2016-12-31",
                         current: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far each payment and listening feature moved between two cutoffs."""
    payments, logs = read_table(spark, base, "transactions"), read_table(spark, base, "user_logs")
    return drift.distribution_shift(drift.feature_values(payments, logs, baseline), drift.feature_values(payments, logs, current))


def cohort_retention(spark: SparkSession, base: str, last_month: str = "2017-06") -> DataFrame:
    """Members still subscribed, and what they pay, by month of first payment and months since."""
    return cohorts.cohort_retention(read_table(spark, base, "transactions"), last_month)
